"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

A bounded sample of labelled documents forms an inverted index over the terms
that set toxic examples apart. Every document votes with its nearest examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.tables import read, stored
from ratecraft.llm.words import NOT_ALPHANUMERIC, Words, mix, words_of
from ratecraft.session import ship_package

#: Labelled examples drawn per class, terms kept, and the least z score of a term. They bound the index.
EXAMPLES_PER_CLASS, MOST_TERMS, LEAST_Z = 3000, 2000, 5.0
NEIGHBOURS = 15
#: Examples per block of a posting list, and blocks of each document that are searched first.
BLOCK, FIRST_BLOCKS = 64, 8
#: Cosines of documents and examples that are held at once.
MOST_COSINES = 1 << 20


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, word hash, count) of the distinct words in each document of a slice, in this order."""
    doc = np.repeat(np.arange(words.n_docs), np.diff(words.bounds))
    order = np.lexsort((words.hashes, doc))
    doc, hashes = doc[order], words.hashes[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1]))[:len(doc)])
    return doc[first], hashes[first], np.diff(np.append(first, len(doc)))


def places(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each hash stands in the sorted hashes ``known``; -1: nowhere."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


class BlockMaxIndex:
    """Exact cosine search over examples, for many documents at once.

    The blocks with the best possible scores are searched first. Others follow only
    where their best possible score reaches the cosines found so far.
    """

    def __init__(self, example: np.ndarray, term: np.ndarray, count: np.ndarray, label: np.ndarray, weight: np.ndarray,
                 terms: np.ndarray, idf: np.ndarray, prior: float, norm: np.ndarray | None = None,
                 vocabulary: np.ndarray | None = None, word_idf: np.ndarray | None = None) -> None:
        """``example``, ``term``, ``count``: the postings; ``label``, ``weight`` and ``norm``: of each example.

        ``word_idf`` belongs to the words of ``vocabulary``, its last value to
        all others. Without ``norm`` and these, only ``terms`` count.
        """
        self.terms, self.idf, self.label, self.weight, self.prior = terms, idf, label, weight, prior
        self.vocabulary, self.word_idf = (terms, np.append(idf, 0.0)) if vocabulary is None else (vocabulary, word_idf)
        value = (1 + np.log(count)) * idf[term]
        norm = np.sqrt(np.bincount(example, value ** 2, len(label))) if norm is None else norm
        value = value / np.maximum(norm, 1e-9)[example]
        order = np.lexsort((example, term))
        self.example, self.value = example[order], value[order]
        self.blocks = max(1, -(-len(label) // BLOCK))
        #: Where the postings of each term's blocks start.
        self.starts = np.searchsorted(term[order] * self.blocks + self.example // BLOCK, np.arange(len(terms) * self.blocks + 1))
        self.block_max = np.zeros((len(terms), self.blocks))
        np.maximum.at(self.block_max, (term, example // BLOCK), value)

    def _add(self, cosine: np.ndarray, wanted: np.ndarray, doc: np.ndarray, term: np.ndarray, query: np.ndarray) -> None:
        """Add up the postings of every document's terms in its ``wanted`` blocks."""
        pair, block = np.nonzero(wanted[doc])
        at = term[pair] * self.blocks + block
        lengths = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(lengths)
        posting = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[at] - ends + lengths, lengths)
        pair = np.repeat(pair, lengths)
        cosine += np.bincount(doc[pair] * cosine.shape[1] + self.example[posting], query[pair] * self.value[posting],
                              cosine.size).reshape(cosine.shape)

    def nearest(self, doc: np.ndarray, term: np.ndarray, count: np.ndarray, k: int, norm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cosines of documents (rows) and examples, and which of them are the ``k`` nearest.

        ``doc``, ``term`` and ``count`` hold the indexed terms of each document, in
        order; ``norm`` the length of its vector. The first examples win ties;
        examples without a common term are never near.
        """
        query = (1 + np.log(count)) * self.idf[term] / np.maximum(norm, 1e-9)[doc]
        bound = np.zeros((len(norm), self.blocks))
        some = np.flatnonzero(np.diff(doc, prepend=-1))
        if len(some):
            bound[doc[some]] = np.add.reduceat(query[:, None] * self.block_max[term], some)
        cosine = np.zeros((len(norm), max(len(self.label), k)))

        def kth() -> np.ndarray:
            return np.partition(cosine, -k, axis=1)[:, -k, None]

        wanted = bound > 0
        if self.blocks > FIRST_BLOCKS:
            first = wanted & (bound >= np.partition(bound, -FIRST_BLOCKS, axis=1)[:, -FIRST_BLOCKS, None])
            self._add(cosine, first, doc, term, query)
            wanted &= ~first & (bound >= kth() - 1e-12)
        self._add(cosine, wanted, doc, term, query)
        cosine = np.round(cosine, 12)
        least = kth()
        tied = cosine == least
        room = k - (cosine > least).sum(1, keepdims=True)
        return cosine, ((cosine > least) | tied & (np.cumsum(tied, axis=1) <= room)) & (cosine > 0)

    def scores(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The score of each document of a slice, and its nearest examples as (document, example), best first."""
        doc, hashes, count = distinct_words(words)
        norm = np.sqrt(np.bincount(doc, ((1 + np.log(count)) * self.word_idf[places(hashes, self.vocabulary)]) ** 2, words.n_docs))
        term = places(hashes, self.terms)
        doc, term, count = doc[term >= 0], term[term >= 0], count[term >= 0]
        score, found = np.full(words.n_docs, self.prior), []
        rows = np.unique(doc)  # all others have no indexed term
        step = max(1, MOST_COSINES // max(len(self.label), 1))
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            part = slice(*np.searchsorted(doc, [some[0], some[-1] + 1]))
            cosine, near = self.nearest(np.searchsorted(some, doc[part]), term[part], count[part], NEIGHBOURS, norm[some])
            row, example = np.nonzero(near)
            near = cosine[row, example]
            votes = near * self.weight[example]
            # The share of similarity on toxic examples, drawn towards the prior.
            toxic, total = (np.bincount(row, v, len(some)) for v in (votes * self.label[example], votes))
            score[some] = (toxic + 0.1 * self.prior) / (total + 0.1)
            best = np.lexsort((example, -near, row))
            found.append((some[row[best]], example[best]))
        document, example = (np.concatenate([f[side] for f in found]) if found else np.zeros(0, np.int64) for side in (0, 1))
        return score, document, example


def _word_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(term, n): how many of all documents contain each word of ``vocabulary``. A null term: all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, total = shared.value, 0
        seen = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            total += len(batch)
            for words in words_of(batch.column(0), lower=True, between=NOT_ALPHANUMERIC):
                seen += np.bincount(places(distinct_words(words)[1], vocabulary) + 1, minlength=len(seen))
        found = np.flatnonzero(seen[1:])
        terms = pa.array([None], pa.int64()), pa.array(vocabulary[found].view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.concat_arrays(terms), pa.array(np.append(total, seen[1:][found]))], ["term", "n"])

    return docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _example_words(examples: DataFrame) -> DataFrame:
    """(id, toxic, sketch, term, count) for the distinct words of each example; ``sketch`` is a hash of all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(2), lower=True, between=NOT_ALPHANUMERIC):
                doc, hashes, count = distinct_words(words)
                if len(doc):
                    first = np.flatnonzero(np.diff(doc, prepend=-1))
                    sketch = np.repeat(np.add.reduceat(mix(hashes), first), np.diff(np.append(first, len(doc))))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(words.first + doc)), batch.column(1).take(pa.array(words.first + doc)),
                         pa.array(sketch.view(np.int64)), pa.array(hashes.view(np.int64)), pa.array(count)], ["id", "toxic", "sketch", "term", "count"])

    return examples.select("id", "toxic", "text").mapInArrow(run, "id long, toxic int, sketch long, term long, count long")


def fit(docs: DataFrame, labels: DataFrame) -> BlockMaxIndex:
    """Index a bounded sample of the labelled documents (id, text) and (id, toxic).

    At most ``EXAMPLES_PER_CLASS`` documents of each class are drawn by the hash
    of their id; examples of a class with the same set of words count once.
    Examples are found by terms that are commoner among toxic ones with a z
    score of at least ``LEAST_Z``; all words count in the length of a text's
    vector. Document frequencies cover all of ``docs``; words that no example
    has count as if found in one document.
    """
    ship_package(docs.sparkSession)
    known = labels.filter(F.col("id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("id").agg(F.max("toxic").alias("toxic"))
    totals = dict(known.groupBy("toxic").count().collect())
    drawn = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("id"), "id").limit(EXAMPLES_PER_CLASS) for y in (0, 1)]
    # At most two ids per example allowed above, so this side has a fixed size.
    sample = F.broadcast(stored(drawn[0].union(drawn[1]), "toxicity_sample"))
    found = stored(_example_words(docs.select("id", "text").join(sample, "id")), "toxicity_examples")

    once = found.groupBy("toxic", "sketch").agg(F.min("id").alias("id")).select("id")
    found = found.join(F.broadcast(once), "id")
    sizes = dict(found.groupBy("toxic").agg(F.countDistinct("id")).collect())
    n0, n1 = max(sizes.get(0, 0), 1), max(sizes.get(1, 0), 1)
    rates = found.groupBy("term").agg((F.sum("toxic") / n1).alias("p1"), (F.sum(1 - F.col("toxic")) / n0).alias("p0"), F.sum("toxic").alias("seen"))
    pooled = (F.col("p1") * n1 + F.col("p0") * n0) / (n0 + n1)
    z = (F.col("p1") - F.col("p0")) / F.sqrt(F.greatest(pooled * (1 - pooled), F.lit(1e-9)) * (1 / n0 + 1 / n1))
    chosen = rates.withColumn("z", z).filter(f"z >= {LEAST_Z} and seen >= 3").orderBy(F.desc("z"), "term").limit(MOST_TERMS)
    terms = np.sort(np.array([r.term for r in chosen.select("term").collect()], np.int64).view(np.uint64))
    vocabulary = np.sort(found.select("term").distinct().toArrow()["term"].to_numpy().view(np.uint64))
    frequency = stored(_word_frequencies(docs, vocabulary), "toxicity_frequencies")
    n_docs = frequency.filter("term is null").agg(F.sum("n")).first()[0] or 0
    counted = frequency.filter("term is not null").toArrow()
    idf = np.zeros(len(vocabulary))
    idf[places(counted["term"].to_numpy().view(np.uint64), vocabulary)] = np.log((1 + n_docs) / (1 + counted["n"].to_numpy()))
    value = (1 + F.log("count")) * F.log((1 + n_docs) / (1 + F.col("n")))
    norms = dict(found.join(frequency, "term").groupBy("id").agg(F.sqrt(F.sum(value * value))).collect())

    row = {t: k for k, t in enumerate(terms.view(np.int64).tolist())}
    picked = found.join(F.broadcast(chosen.select("term")), "term").select("id", "toxic", "term", "count").collect()
    ids = {key: k for k, key in enumerate(sorted({(r.id, r.toxic) for r in picked}))}
    label = np.array([y for _, y in ids], float)
    # The sample holds the classes in other shares than the labels do.
    weight = np.where(label == 1, totals.get(1, 0) / n1, totals.get(0, 0) / n0)
    # Documents without any of the terms: how many of the drawn ones were toxic all the same.
    without = [(n - int((label == y).sum())) * totals.get(y, 0) / n for y, n in ((0, n0), (1, n1))]
    prior = (without[1] + 0.5) / (sum(without) + 1 + 0.5)
    index = ([ids[r.id, r.toxic] for r in picked], [row[r.term] for r in picked], [r["count"] for r in picked])
    norm = np.array([norms[key] for key, _ in ids], float)
    word_idf = np.append(idf, max(np.log((1 + n_docs) / 2), 0.0))
    return BlockMaxIndex(*(np.array(x, np.int64) for x in index), label, weight, terms, idf[places(terms, vocabulary)], min(prior, 0.49),
                         norm, vocabulary, word_idf)


def score_toxicity(docs: DataFrame, index: BlockMaxIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence``, the examples that voted, to every document's id.

    Only the text counts. Null and empty texts, and texts without any indexed
    term, get the share of toxic ones among such examples. Repeated rows are
    scored each; other columns pass through unchanged, ``score`` and
    ``evidence`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    others = [c for c in docs.columns if c not in ("score", "evidence")]
    place = others.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            scores, evidence = [np.zeros(0)], [pa.array([], pa.list_(pa.int32()))]
            for words in words_of(batch.column(place), lower=True, between=NOT_ALPHANUMERIC):
                score, document, example = index.scores(words)
                bounds = np.searchsorted(document, np.arange(words.n_docs + 1)).astype(np.int32)
                scores.append(score)
                evidence.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(example.astype(np.int32))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores)), pa.concat_arrays(evidence)],
                                             [*batch.schema.names, "score", "evidence"])

    source = docs.select(*others)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    return source.mapInArrow(run, f"{fields}, score double, evidence array<int>")


def fitted_index(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> BlockMaxIndex:
    """The index over the labelled documents that are not held out for testing."""
    docs = read(spark, folder, "documents") if docs is None else docs
    labels = read(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    return fit(docs.select(F.col("doc_id").alias("id"), "text"), labels.select(F.col("doc_id").alias("id"), "toxic"))


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id's CRC-32, is kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fitted_index(spark, folder, docs))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
