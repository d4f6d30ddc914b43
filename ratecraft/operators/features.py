"""Word-pair TF-IDF features with a small fitted vocabulary.

Fitting counts each term's document frequency over the fitted reviews, drops
terms found in more than 90% of them, keeps the 500 most frequent of the rest
and gives each a smoothed IDF, ``ln((1 + N) / (1 + df)) + 1``. Transforming
weights each review's vocabulary terms by count times IDF and scales the
review to unit length. The vocabulary is at most ``max_features`` rows, so it
travels with the tasks; the fitted tables are kept, so new reviews are transformed
without refitting. Terms are found on whole columns of texts as pairs of word
numbers; only counts by term and the vocabulary terms of a review are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions import text as X

MAX_DF = 0.9
MAX_FEATURES = 500


def ngram_terms(docs: DataFrame, stop_words: list[str], ngram: tuple[int, int] = (2, 2),
                text_col: str = "clean_text", id_col: str = "review_id") -> DataFrame:
    """``(id, terms)``: single words and/or adjacent pairs after a second stop-word pass."""
    df = docs.select(id_col, X.words_of(text_col).alias("_w"))
    df = X.remove_stop_words(df, "_w", "_kept", stop_words)
    pieces = []
    if ngram[0] <= 1 <= ngram[1]:
        pieces.append(F.col("_kept"))
    if ngram[0] <= 2 <= ngram[1]:
        df = X.with_adjacent_pairs(df, "_kept", "_pairs")
        pieces.append(F.col("_pairs"))
    terms = pieces[0] if len(pieces) == 1 else F.concat(*pieces)
    return df.select(id_col, terms.alias("terms"))


def ngram_counts(terms: DataFrame, id_col: str = "review_id") -> DataFrame:
    """``(id, term, n)``: occurrences of each term in each review, for one row a review.

    A review's terms lie in its row, so they are counted there and nothing is shuffled.
    """
    def counted(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                pairs = pa.table({"row": pc.list_parent_indices(some.column(1)), "term": pc.list_flatten(some.column(1))})
                found = pairs.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
                for part in found.to_batches():
                    yield pa.RecordBatch.from_arrays([some.column(0).take(part.column("row")), part.column("term"), part.column("count_all")],
                                                     [id_col, "term", "n"])

    schema = T.StructType([terms.schema[id_col], T.StructField("term", T.StringType()), T.StructField("n", T.LongType())])
    return terms.select(id_col, "terms").mapInArrow(counted, schema)


def _term_numbers(texts: pa.Array, stop_words: list[str], ngram: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(rows, terms, words)``: the row and the number of every term of :func:`ngram_terms`.

    With ``W`` distinct ``words``, the term of words ``a`` and ``b`` has the number
    ``a * (W + 1) + b + 1``, and the word ``a`` alone ``a * (W + 1)``.
    """
    lists = pc.split_pattern(texts, " ")
    found = lists.flatten().dictionary_encode()
    words = found.dictionary
    dropped = pc.is_in(words, value_set=pa.array(["", *stop_words], words.type)).to_numpy(zero_copy_only=False)
    places = found.indices.to_numpy().astype(np.int64)
    kept = ~dropped[places]
    rows, places = pc.list_parent_indices(lists).to_numpy()[kept].astype(np.int64), places[kept]
    numbers = places * (len(words) + 1)
    parts = []
    if ngram[0] <= 1 <= ngram[1]:
        parts.append((rows, numbers))
    if ngram[0] <= 2 <= ngram[1]:
        adjacent = rows[1:] == rows[:-1]
        parts.append((rows[1:][adjacent], (numbers[:-1] + places[1:] + 1)[adjacent]))
    return np.concatenate([r for r, _ in parts]), np.concatenate([n for _, n in parts]), words


def term_frequencies(docs: DataFrame, stop_words: list[str], ngram: tuple[int, int] = (2, 2),
                     text_col: str = "clean_text") -> DataFrame:
    """``(term, df, total)``: the reviews that hold each term of :func:`ngram_terms`, and its occurrences.

    ``docs`` has one row per review. Terms are counted within each batch of rows, so
    neither terms nor (review, term) pairs are shuffled, only these counts.
    """
    def counted(batches):
        for batch in batches:
            rows, numbers, words = _term_numbers(batch.column(0), stop_words, ngram)
            every = (len(words) + 1) ** 2
            pairs, n = np.unique(rows * every + numbers, return_counts=True)
            terms, place = np.unique(pairs % every, return_inverse=True)
            first, second = np.divmod(terms, len(words) + 1)
            names = pc.binary_join_element_wise(words.take(pa.array(first)), words.take(pa.array(second - 1, mask=second == 0)), " ",
                                                null_handling="skip")
            yield pa.RecordBatch.from_arrays([names, pa.array(np.bincount(place, minlength=len(terms))),
                                              pa.array(np.bincount(place, n, len(terms)).astype(np.int64))], ["term", "df", "total"])

    return (docs.select(text_col).mapInArrow(counted, "term string, df long, total long")
            .groupBy("term").agg(F.sum("df").alias("df"), F.sum("total").alias("total")))


def prune_frequent(freqs: DataFrame, n_docs: int, max_df: float = MAX_DF) -> DataFrame:
    """Terms found in at most ``max_df`` of the ``n_docs`` fitted reviews."""
    return freqs.where(F.col("df") <= F.lit(max_df) * F.lit(n_docs))


def top_terms(pruned: DataFrame, n_docs: int, max_features: int = MAX_FEATURES) -> DataFrame:
    """``(term, place, df, total, idf)`` for the ``max_features`` most frequent terms.

    ``orderBy(...).limit`` keeps only the top rows of each partition before
    they meet, so the cut never sorts all terms in one task.
    """
    top = pruned.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    w = Window.orderBy(F.col("total").desc(), F.col("term").asc())
    idf = F.log((F.lit(1.0) + F.lit(n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return top.select("term", F.row_number().over(w).cast("int").alias("place"), "df", "total", idf.alias("idf"))


@dataclass
class TfidfModel:
    """The fitted vocabulary ``(term, place, df, total, idf)`` and its fitting size."""

    vocabulary: DataFrame
    n_docs: int
    stop_words: list[str]
    ngram: tuple[int, int]


def fit(docs: DataFrame, stop_words: list[str], ngram: tuple[int, int] = (2, 2),
        max_df: float = MAX_DF, max_features: int = MAX_FEATURES) -> TfidfModel:
    """Fit the vocabulary on ``docs`` (one row per review, reviews without terms included)."""
    n_docs = docs.count()
    freqs = term_frequencies(docs, stop_words, ngram)
    vocab = top_terms(prune_frequent(freqs, n_docs, max_df), n_docs, max_features)
    vocab = vocab.cache()
    return TfidfModel(vocabulary=vocab, n_docs=n_docs, stop_words=stop_words, ngram=ngram)


def _lists(rows: np.ndarray, n_rows: int, values: np.ndarray) -> pa.ListArray:
    """The values of each row as a list; ``rows`` is in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n_rows + 1)), pa.int32()), pa.array(values))


def vectors(model: TfidfModel, docs: DataFrame, id_col: str = "review_id", text_col: str = "clean_text") -> DataFrame:
    """``(id, places, weights)``: every id once, with the places in order and the weights of its vocabulary terms.

    Both arrays are empty if there are none. Rows of the same id count as one review.
    """
    vocabulary = model.vocabulary.select("term", "place", "idf").collect()  # at most max_features rows
    firsts = pa.array([r["term"].split(" ")[0] for r in vocabulary], pa.string())
    seconds = pa.array([(r["term"].split(" ") + [None])[1] for r in vocabulary], pa.string())
    places = np.array([r["place"] for r in vocabulary], np.int32)
    idf = np.zeros(len(vocabulary) + 1)
    idf[places] = [r["idf"] for r in vocabulary]
    stop_words, ngram = model.stop_words, model.ngram

    def found(batches):
        for batch in batches:
            rows, numbers, words = _term_numbers(batch.column(1), stop_words, ngram)
            first, second = (pc.fill_null(pc.index_in(part, value_set=words), -1).to_numpy().astype(np.int64) for part in (firsts, seconds))
            single = seconds.is_null().to_numpy(zero_copy_only=False)
            here = (first >= 0) & (single | (second >= 0))
            wanted = (first * (len(words) + 1) + np.where(single, 0, second + 1))[here]
            order = np.argsort(wanted)
            wanted, place = np.append(wanted[order], -1), np.append(places[here][order], np.int32(0))
            at = np.searchsorted(wanted[:-1], numbers)
            known = np.flatnonzero(wanted[at] == numbers)
            known = known[np.argsort(rows[known], kind="stable")]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(rows[known], batch.num_rows, place[at[known]])], [id_col, "places"])

    def weighted(batches):
        for batch in batches:
            lists = batch.column(1)
            pairs, n = np.unique(pc.list_parent_indices(lists).to_numpy().astype(np.int64) * len(idf) + lists.flatten().to_numpy(),
                                 return_counts=True)
            row, place = np.divmod(pairs, len(idf))
            raw = n * idf[place]
            weight = raw / np.sqrt(np.bincount(row, raw * raw, batch.num_rows))[row]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(row, batch.num_rows, place.astype(np.int32)),
                                              _lists(row, batch.num_rows, weight)], [id_col, "places", "weights"])

    kind = docs.schema[id_col].dataType.simpleString()
    terms = docs.select(id_col, text_col).mapInArrow(found, f"{id_col} {kind}, places array<int>")
    return (terms.groupBy(id_col).agg(F.flatten(F.collect_list("places")).alias("places"))
            .mapInArrow(weighted, f"{id_col} {kind}, places array<int>, weights array<double>"))


def transform(model: TfidfModel, docs: DataFrame, id_col: str = "review_id", text_col: str = "clean_text") -> DataFrame:
    """``(id, term, place, weight)`` with weight > 0; a review without vocabulary terms has no rows."""
    found = vectors(model, docs, id_col, text_col).select(id_col, F.explode(F.arrays_zip("places", "weights")).alias("_f"))
    return (found.select(id_col, F.col("_f.places").alias("place"), F.col("_f.weights").alias("weight"))
            .join(F.broadcast(model.vocabulary.select("place", "term")), "place").select(id_col, "term", "place", "weight"))
