"""Naive Bayes scores of every review by a model that never saw it.

Reviews are dealt into folds, and each is scored by the model of all other
folds. No model is trained per fold: the words are counted once by label and
fold, and a word's count in "all folds but f" is a sum over the others. One
aggregate of the words and one join of the reviews to it give all scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions import text as X
from ratecraft.operators.naive_bayes import argmax_label


def _outside(label: int, fold: int, value: Column) -> Column:
    """The sum of ``value`` over rows of a label outside a fold."""
    return F.coalesce(F.sum(F.when((F.col("label") == label) & (F.col("fold") != fold), value)), F.lit(0))


def _grid(labels: list[int], folds: int, value: Column) -> Column:
    """Per fold, an array with the sum of ``value`` outside it for each label."""
    return F.array(*[F.array(*[_outside(label, fold, value) for label in labels]) for fold in range(folds)])


def held_out_scores(corpus: DataFrame, labels: list[int], folds: int = 5, id_col: str = "review_id",
                    text_col: str = "clean_text") -> DataFrame:
    """``(id, own_label, label, score)`` for rows ``(id, label, fold, text)``.

    The score is the log10 of prior and likelihoods ``(n + 1) / (T + V)``; words
    that no other fold holds are dropped. Rows without a non-empty known word
    are left out. The score is null for labels that no other fold holds.
    """
    rows = corpus.select(F.col(id_col).alias("id"), "label", "fold", F.col(text_col).alias("text"))
    tokens = rows.select("id", "label", "fold", F.explode(X.space_tokens("text")).alias("word"))
    # Kept, so that its size is known when the tokens are joined: a table that fits is broadcast.
    words = tokens.groupBy("word").agg(_grid(labels, folds, F.lit(1)).alias("n")).cache()

    # One row each: sizes by fold and label.
    known = [F.count_if(F.aggregate(F.col("n")[f], F.lit(0).cast("long"), lambda a, b: a + b) > 0) for f in range(folds)]
    totals = [F.coalesce(F.sum(F.col("n")[f][i]), F.lit(0)) for f in range(folds) for i in range(len(labels))]
    size = words.agg(F.array(*known).alias("vocabulary"), F.array(*totals).alias("tokens")).first()
    reviews = rows.agg(_grid(labels, folds, F.lit(1)).alias("rows")).first()["rows"]

    # Per word and fold, the logarithms of its counts; null where no other fold holds the word.
    logs = words.select("word", F.transform("n", lambda n: F.when(F.exists(n, lambda x: x > 0), F.transform(n, lambda x: F.log10(x + 1)))).alias("n"))
    met = tokens.join(logs, "word").withColumn("n", F.get("n", F.col("fold"))).where(F.col("n").isNotNull())
    sums = met.groupBy("id", "label", "fold").agg(
        F.count("*").alias("k"), F.max(F.col("word") != "").alias("known"),
        *[F.sum(F.col("n")[i]).alias(f"s{i}") for i in range(len(labels))])

    def constants(i: int, value) -> Column:
        return F.get(F.array(*[F.lit(value(f, i)).cast("double") for f in range(folds)]), F.col("fold"))

    def prior(f: int, i: int) -> float | None:
        return reviews[f][i] / sum(reviews[f]) if reviews[f][i] else None

    def denominator(f: int, i: int) -> float:
        return float(size["tokens"][f * len(labels) + i] + size["vocabulary"][f])

    scores = [F.struct(F.lit(label).alias("label"), (F.log10(constants(i, prior)) + F.col(f"s{i}")
                                                     - F.col("k") * F.log10(constants(i, denominator))).alias("score"))
              for i, label in enumerate(labels)]
    scored = sums.where("known").select("id", F.col("label").alias("own_label"), F.explode(F.array(*scores)).alias("_s"))
    return scored.select(F.col("id").alias(id_col), "own_label", "_s.*")


def held_out_predictions(scores: DataFrame, id_col: str = "review_id") -> DataFrame:
    """``(id, own_label, predicted, margin)``: the best label and its lead over the review's own."""
    own = F.max(F.when(F.col("label") == F.col("own_label"), F.col("score")))
    best = F.max_by("score", F.when(F.col("score").isNotNull(), F.struct(F.round("score", 9), -F.col("label"))))
    return (scores.groupBy(id_col, "own_label")
            .agg(argmax_label(F.col("score")).alias("predicted"), (best - own).alias("margin")))
