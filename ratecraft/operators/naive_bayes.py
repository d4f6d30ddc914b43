"""Multinomial Naive Bayes over cleaned text, as joins and aggregates.

Notation, over the training rows of one class count (3 or 5): ``n(c, w)``
occurrences of word ``w`` in class ``c``; ``D(c)`` distinct words of ``c``;
``T(c)`` tokens of ``c``; ``V`` distinct words of all classes. Tokens are the
cleaned text split on single spaces, so an empty text is one token ``''``.

Two likelihoods are supported:

* ``reference``: ``p = (n + a) / (D + a V)``, whose denominator counts the
  class's distinct words; a token unseen in the class adds nothing to that
  class's score;
* ``standard``: ``p = (n + a) / (T + a V)``; tokens outside V are dropped, or,
  with unseen-word smoothing (``smooth``), scored with ``n = 0``.

The model is stored sparsely: only pairs with ``n > 0``. The standard score is
rewritten so that unseen words need no row:

    sum_{w in d, w in V} k_w log10((n + a) / (T + a V))
      = sum_{w in d, n > 0} k_w (log10(n + a) - log10 a)
        + K_V(d) (log10 a - log10(T + a V))

with ``k_w`` the word's count in document ``d`` and ``K_V(d)`` the number of
its tokens in V. One join of document tokens to a table with one row a word, and one
aggregate by document, give every score for all smoothing values at once. The table's
common words are broadcast, so only sums by document and tokens of rare words are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions import text as X

MODES = ("reference", "standard", "smooth")
ALPHAS = (1.0, 2.0, 3.0, 4.0, 5.0)
SCORE_DIGITS = 9
COMMON_WORDS = 1 << 17  # about how many words are broadcast


def long_labels(corpus: DataFrame, classes=(5, 3), text_col: str = "clean_text",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (review, class count) with its label; rows with a null label are left out."""
    pairs = []
    for c in classes:
        col = "label5" if c == 5 else "label3"
        pairs.append(F.struct(F.lit(c).alias("classes"), F.col(col).alias("label")))
    df = corpus.select("review_id", text_col, *keep, F.explode(F.array(*pairs)).alias("_p"))
    return (df.select("review_id", F.col("_p.classes").alias("classes"), F.col("_p.label").alias("label"),
                      text_col, *keep)
            .where(F.col("label").isNotNull()))


@dataclass
class NaiveBayesModel:
    """Class table ``(classes, label, rows, prior, distinct_words, tokens, vocabulary)``
    and sparse word table ``(classes, label, word, n)``."""

    classes: DataFrame
    words: DataFrame
    vocabulary: DataFrame
    _by_word: DataFrame | None = None

    def by_word(self) -> DataFrame:
        """``(word, n, total)``: each word's counts as a map from ``10 * classes + label``, kept for all later scoring."""
        if self._by_word is None:
            key = (F.col("classes") * 10 + F.col("label")).cast("int")
            self._by_word = self.words.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct(key, "n"))).alias("n"),
                                                           F.sum("n").alias("total")).cache()
        return self._by_word

    def rare_below(self) -> int:
        """The total from which a word is common, so that at most ``COMMON_WORDS`` are; 0 if all words are."""
        words, tokens = self.by_word().agg(F.count("*"), F.sum("total")).first()
        return 0 if words <= COMMON_WORDS else -(-tokens // COMMON_WORDS)

    def unpersist(self) -> None:
        for df in (self.classes, self.words, self.vocabulary, self._by_word):
            if df is not None:
                df.unpersist()


def fit(train: DataFrame, text_col: str = "clean_text") -> NaiveBayesModel:
    """Fit from long-format training rows ``(review_id, classes, label, text)``.

    Word counts are one ``groupBy(classes, label, word)`` with map-side
    combining, so a frequent word never gathers its occurrences in one task.
    """
    tokens = train.select("classes", "label", F.explode(X.space_tokens(text_col)).alias("word"))
    words = tokens.groupBy("classes", "label", "word").agg(F.count("*").cast("bigint").alias("n")).cache()
    rows = train.groupBy("classes", "label").agg(F.count("*").cast("bigint").alias("rows"))
    stats = words.groupBy("classes", "label").agg(F.count("*").cast("bigint").alias("distinct_words"),
                                                  F.sum("n").cast("bigint").alias("tokens"))
    vocabulary = words.select("classes", "word").distinct().cache()
    v = vocabulary.groupBy("classes").agg(F.count("*").cast("bigint").alias("vocabulary"))
    totals = rows.groupBy("classes").agg(F.sum("rows").alias("_all"))
    classes = (rows.join(stats, ["classes", "label"]).join(v, "classes").join(totals, "classes")
               .select("classes", "label", "rows", (F.col("rows") / F.col("_all")).alias("prior"),
                       "distinct_words", "tokens", "vocabulary")
               .cache())
    return NaiveBayesModel(classes=classes, words=words, vocabulary=vocabulary)


def trained_labels(class_table: DataFrame) -> list[tuple[int, int]]:
    """The (classes, label) pairs of a class table; a handful by construction."""
    rows = class_table.select("classes", "label").collect()
    return sorted((r["classes"], r["label"]) for r in rows)


def likelihoods(model: NaiveBayesModel, alpha: float = 1.0) -> DataFrame:
    """Dense ``(classes, label, word, n, p_reference, p_standard)`` for every word of V."""
    a = F.lit(float(alpha))
    grid = model.vocabulary.join(F.broadcast(model.classes), "classes")
    dense = grid.join(model.words, ["classes", "label", "word"], "left").fillna(0, subset=["n"])
    return dense.select(
        "classes", "label", "word", F.col("n").cast("bigint").alias("n"),
        F.when(F.col("n") > 0, (F.col("n") + a) / (F.col("distinct_words") + a * F.col("vocabulary"))).alias("p_reference"),
        ((F.col("n") + a) / (F.col("tokens") + a * F.col("vocabulary"))).alias("p_standard"))


def _trained(model: NaiveBayesModel, classes: int | None) -> list:
    class_table = model.classes if classes is None else model.classes.where(F.col("classes") == classes)
    return sorted(class_table.collect(), key=lambda r: (r["classes"], r["label"]))  # at most one row a label


def _sums(model: NaiveBayesModel, docs: DataFrame, trained: list, id_col: str, text_col: str, alphas) -> DataFrame:
    """One row per document with the sums from which :func:`_score` makes its scores."""
    counts = [F.col("n")[10 * r["classes"] + r["label"]].alias(f"_n{j}") for j, r in enumerate(trained)]
    # Logarithms are taken once a word, not once a token; they are null where the class lacks the word.
    logs = [F.log10(F.col(f"_n{j}") + F.lit(float(a))).alias(f"_l{j}_{i}") for j in range(len(trained)) for i, a in enumerate(alphas)]
    known = {c: F.coalesce(*[F.col(f"_n{j}") for j, r in enumerate(trained) if r["classes"] == c]).isNotNull()
             for c in sorted({r["classes"] for r in trained})}
    words = model.by_word().select("word", "total", *counts).select("word", "total", *logs, *[v.alias(f"_v{c}") for c, v in known.items()])
    tokens = docs.select(id_col, F.explode(X.space_tokens(text_col)).alias("word"))
    limit = model.rare_below()
    common = F.broadcast(words.where(F.col("total") >= limit).drop("total"))
    met = tokens.join(common, "word", "left").withColumn("_one", F.lit(1))
    if limit:
        rare = tokens.join(F.broadcast(common.select("word")), "word", "left_anti").join(words.where(F.col("total") < limit).drop("total"), "word")
        met = met.unionByName(rare.withColumn("_one", F.lit(0)))  # all tokens are counted above
    return met.groupBy(id_col).agg(
        F.sum("_one").alias("_N"), *[F.count_if(f"_v{c}").alias(f"_KV{c}") for c in known],
        *[F.count(f"_l{j}_0").alias(f"_K{j}") for j in range(len(trained))],
        *[F.coalesce(F.sum(f"_l{j}_{i}"), F.lit(0.0)).alias(f"_A{j}_{i}") for j in range(len(trained)) for i in range(len(alphas))])


def _score(sums, r, j: int, i: int, a: float, mode: str):
    """The score of the ``j``-th trained label ``r`` for the ``i``-th smoothing value ``a``, from the columns of :func:`_sums`."""
    la, A, K = log10(a), sums(f"_A{j}_{i}"), sums(f"_K{j}")
    denom = log10(r["tokens"] + a * r["vocabulary"])
    if mode == "reference":
        found = A - K * log10(r["distinct_words"] + a * r["vocabulary"])
    else:
        found = A - K * la + sums(f"_KV{r['classes']}" if mode == "standard" else "_N") * (la - denom)
    return log10(r["prior"]) + found


def scores(model: NaiveBayesModel, docs: DataFrame, id_col: str = "review_id", text_col: str = "clean_text",
           alphas=ALPHAS, modes=MODES, classes: int | None = None) -> DataFrame:
    """``(id, classes, label, mode, alpha, score)`` for every document and trained label.

    ``docs`` holds one row per document with its text. A document without any
    known token is scored by the prior alone.
    """
    trained = _trained(model, classes)
    if not trained:
        # Nothing was trained (no labelled training rows): no scores.
        schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, classes int, label int, " \
                 "mode string, alpha double, score double"
        return docs.sparkSession.createDataFrame([], schema)
    entries = [F.struct(F.lit(r["classes"]).alias("classes"), F.lit(r["label"]).alias("label"), F.lit(mode).alias("mode"),
                        F.lit(float(a)).alias("alpha"), _score(F.col, r, j, i, a, mode).alias("score"))
               for j, r in enumerate(trained) for i, a in enumerate(alphas) for mode in MODES if mode in modes]
    sums = _sums(model, docs, trained, id_col, text_col, alphas)
    return sums.select(id_col, F.explode(F.array(*entries)).alias("_e")).select(id_col, "_e.*")


def predictions(model: NaiveBayesModel, docs: DataFrame, truth: DataFrame, id_col: str = "review_id", text_col: str = "clean_text",
                alphas=ALPHAS, modes=MODES) -> DataFrame:
    """``(id, classes, label, mode, alpha, predicted)`` for the true labels ``(id, classes, label)`` of the documents.

    Equals :func:`predict` over :func:`scores`, but a document's scores are compared in its
    own row, and only its predictions are joined to its true labels.
    """
    trained = _trained(model, None)
    if not trained:
        return truth.select(id_col, "classes", "label", F.lit("").alias("mode"), F.lit(0.0).alias("alpha"), F.lit(0).alias("predicted")).limit(0)
    by_class = {c: [(j, r) for j, r in enumerate(trained) if r["classes"] == c] for c in sorted({r["classes"] for r in trained})}
    runs = [(i, float(a), mode) for i, a in enumerate(alphas) for mode in modes]

    def best(batches):
        for batch in batches:
            def sums(name):
                return batch.column(name).to_numpy()

            found = []
            for labels in by_class.values():
                values = np.array([r["label"] for _, r in labels], np.int32)
                for i, a, mode in runs:
                    scored = np.round([_score(sums, r, j, i, a, mode) for j, r in labels], SCORE_DIGITS)
                    found.append(pa.array(values[np.argmax(scored, axis=0)]))  # the lowest of tied labels
            yield pa.RecordBatch.from_arrays([batch.column(id_col), *found], schema.names)

    schema = T.StructType([docs.schema[id_col], *[T.StructField(f"_p{c}_{k}", T.IntegerType()) for c in by_class for k in range(len(runs))]])
    rows = _sums(model, docs, trained, id_col, text_col, alphas).mapInArrow(best, schema).join(truth.select(id_col, "classes", "label"), id_col)
    picked = [F.coalesce(*[F.when(F.col("classes") == c, F.col(f"_p{c}_{k}")) for c in by_class]) for k in range(len(runs))]
    each = F.array(*[F.struct(F.lit(mode).alias("mode"), F.lit(a).alias("alpha"), p.alias("predicted")) for p, (_, a, mode) in zip(picked, runs)])
    # True labels of a class count that wasn't trained have no prediction.
    return (rows.where(F.col("classes").isin(*by_class)).select(id_col, "classes", "label", F.explode(each).alias("_p"))
            .select(id_col, "classes", "label", "_p.*"))


def argmax_label(score: Column | str = "score", label: str = "label") -> Column:
    """The label with the top score rounded to 9 places; ties go to the lowest label."""
    s = F.col(score) if isinstance(score, str) else score
    return F.max_by(F.col(label), F.struct(F.round(s, SCORE_DIGITS), -F.col(label)))


def predict(score_rows: DataFrame, id_col: str = "review_id") -> DataFrame:
    """``(id, classes, mode, alpha, predicted)`` from score rows."""
    return (score_rows.groupBy(id_col, "classes", "mode", "alpha")
            .agg(argmax_label().alias("predicted")))
