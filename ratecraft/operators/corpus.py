"""Corpus text processing: tokens, stop words, stems, lemmas and word statistics.

Cleaning is a narrow map over whole columns, so it
streams through the scan without shuffling text. Repeated reviews are removed
after cleaning, on the shorter cleaned rows. Rows with equal ``review_id`` are
exact copies, so ``distinct()`` over the selected columns removes them; it runs
as a hash aggregate, where a dedup on the id alone would keep the other
columns with a slower sort-based ``first()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions import labels as L
from ratecraft.functions import text as X

STOP_FREE = "stop_free"


def tokenized(review: DataFrame) -> DataFrame:
    """``(review_id, tokens)``: lower-case ASCII letter runs of each distinct review."""
    return review.select("review_id", X.letter_tokens("text").alias("tokens")).distinct()


def stop_free(review: DataFrame, stop_words: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """``(review_id, *keep, tokens)`` with stop words removed, before dedup."""
    df = review.select("review_id", *keep, X.letter_tokens("text").alias("_letters"))
    df = X.remove_stop_words(df, "_letters", "tokens", stop_words)
    return df.drop("_letters")


def without_stop_words(review: DataFrame, stop_words: list[str]) -> DataFrame:
    """``(review_id, tokens)``: letter tokens of each distinct review minus stop words."""
    return stop_free(review, stop_words).distinct()


def clean_text(df: DataFrame, text_col: str, stop_words: list[str], out_col: str = "clean_text") -> DataFrame:
    """Add ``out_col``: letter runs, lower-cased, stop words dropped, Porter-stemmed, space-joined.

    Null or letterless text gives ``''``.
    """
    return df.withColumn(out_col, X.cleaned(text_col, stop_words))


def clean_corpus(review: DataFrame, stop_words: list[str]) -> DataFrame:
    """``(review_id, stars, clean_text)``, one row per distinct review."""
    cleaned = clean_text(review.select("review_id", "stars", "text"), "text", stop_words)
    return cleaned.select("review_id", "stars", "clean_text").distinct()


def with_labels(corpus: DataFrame) -> DataFrame:
    """Add ``label5``, ``label3`` and the split fraction ``u``."""
    return corpus.select("*", L.label5("stars").alias("label5"), L.label3("stars").alias("label3"),
                         L.split_u("review_id").alias("u"))


def word_counts(corpus: DataFrame, text_col: str = "clean_text") -> DataFrame:
    """``(word, occurrences, reviews)`` over the non-empty words of a corpus with one row per review.

    Each row gives its words and its distinct words. Both are counted in one aggregate
    by word, combined before the shuffle, so that no pair of review and word is shuffled.
    """
    words = corpus.select(X.words_of(text_col).alias("words"))
    lists = words.select(F.posexplode(F.array("words", F.array_distinct("words"))).alias("distinct", "words"))
    return (lists.select("distinct", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count_if(F.col("distinct") == 0).alias("occurrences"), F.count_if(F.col("distinct") == 1).alias("reviews")))


def vocabulary_size(counts: DataFrame) -> DataFrame:
    """``(vocabulary, tokens)`` from word counts."""
    return counts.agg(F.count("*").cast("bigint").alias("vocabulary"),
                      F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("tokens"))


def approx_vocabulary_size(corpus: DataFrame, text_col: str = "clean_text", rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the distinct words; only sketches are shuffled."""
    words = corpus.select(F.explode(X.words_of(text_col)).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("vocabulary_estimate"))


def class_top_words(corpus: DataFrame, n: int = 20, text_col: str = "clean_text") -> DataFrame:
    """The ``n`` most frequent words of each star value, ties by word ascending.

    ``row_number() <= n`` lets Spark cut each partition to ``n`` rows per star
    before the shuffle that gathers a star's candidates.
    """
    from pyspark.sql import Window

    counts = (corpus.select("stars", F.explode(X.words_of(text_col)).alias("word"))
              .groupBy("stars", "word").agg(F.count("*").cast("bigint").alias("occurrences")))
    w = Window.partitionBy("stars").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return (counts.withColumn("place", F.row_number().over(w)).where(F.col("place") <= n)
            .select("stars", "place", "word", "occurrences"))


def stem_vocabulary(stop_free_tokens: DataFrame) -> DataFrame:
    """``(word, stem, occurrences)``: each distinct token stemmed once."""
    counts = (stop_free_tokens.select(F.explode("tokens").alias("word"))
              .groupBy("word").agg(F.count("*").cast("bigint").alias("occurrences")))
    return counts.select("word", X.stem_word(F.col("word")).alias("stem"), "occurrences")


def with_lemmas(rows: DataFrame, lemma: DataFrame) -> DataFrame:
    """Add ``lemmas``: each of ``tokens`` replaced by its lemma when the table has it, else kept.

    The table is a dictionary, whose size depends on the language and not on the
    reviews. It travels to the workers once; each looks up the distinct words of a
    batch, so tokens aren't shuffled and frequent words cost no more than rare ones.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    known = lemma.select("word", F.coalesce("lemma", "word").alias("lemma")).where(F.col("word").isNotNull()).dropDuplicates(["word"])
    table = known.toArrow()
    words = rows.sparkSession.sparkContext.broadcast((table.column(0).combine_chunks(), table.column(1).combine_chunks()))

    def replaced(batches):
        word, lemmas = words.value
        for batch in batches:
            lists = batch.column("tokens")
            distinct = lists.flatten().dictionary_encode()
            found = pc.coalesce(lemmas.take(pc.index_in(distinct.dictionary, word)), distinct.dictionary)
            changed = pa.ListArray.from_arrays(pc.subtract(lists.offsets, lists.offsets[0]), found.take(distinct.indices))
            yield pa.RecordBatch.from_arrays([*batch.columns, changed], [*batch.schema.names, "lemmas"])

    schema = T.StructType([*rows.schema.fields, T.StructField("lemmas", T.ArrayType(T.StringType()))])
    return rows.mapInArrow(replaced, schema)


VARIANTS = ["stop", "stop_lemma", "stop_lemma_stem", "stop_stem"]


def variant_texts(review: DataFrame, stop_words: list[str], lemma: DataFrame) -> DataFrame:
    """``(review_id, stars, stop, stop_lemma, stop_lemma_stem, stop_stem)``, one row per distinct review.

    Tokens are computed once and the four texts are built side by side. Repeated
    reviews are removed while their tokens are one text, which is smaller than a list.
    """
    kept = stop_free(review, stop_words, keep=("stars",)).select("review_id", "stars", F.array_join("tokens", " ").alias("stop"))
    base = with_lemmas(kept.distinct().withColumn("tokens", X.words_of("stop")), lemma)
    return base.select(
        "review_id", "stars", "stop",
        F.array_join("lemmas", " ").alias("stop_lemma"),
        X.stem_and_join(F.col("lemmas")).alias("stop_lemma_stem"),
        X.stem_and_join(F.col("tokens")).alias("stop_stem"),
    )


def preprocessing_variants(review: DataFrame, stop_words: list[str], lemma: DataFrame) -> DataFrame:
    """``(review_id, variant, text, stars)``: the texts of :func:`variant_texts`, a row each."""
    return variant_texts(review, stop_words, lemma).unpivot(["review_id", "stars"], VARIANTS, "variant", "text") \
        .select("review_id", "variant", "text", "stars")


def length_quantiles(review: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate length quantiles per star over distinct reviews with text.

    ``percentile_approx`` merges per-partition summaries, so a large star does
    not gather its rows in one task; rank error is at most rows / accuracy.
    """
    rows = (review.where(F.col("text").isNotNull())
            .select("review_id", "stars", F.length("text").alias("len")).distinct())
    agg = rows.groupBy("stars").agg(F.count("*").cast("bigint").alias("rows"),
                                   F.percentile_approx("len", list(quantiles), accuracy).alias("est"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (agg.select("stars", "rows", F.explode(F.arrays_zip(qs.alias("q"), F.col("est").alias("e"))).alias("z"))
            .select("stars", F.col("z.q").alias("q"), "rows", F.col("z.e").cast("int").alias("length_estimate")))
