"""Rating models for every group of reviews, such as a city, trained side by side.

Each group has its own split, vocabulary and coefficients, and no row of another
group has any influence. All groups go through the same few jobs: counts, ranks and
joins carry the group as a key, and a training step sums the gradients of all groups
in one pass over the rows.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions import labels as L
from ratecraft.operators import features as FT
from ratecraft.operators import logistic as LR


def _holding(counts: DataFrame, group: str, value: str) -> DataFrame:
    """Per group, the value that holds the row of rank ``left``, and the rank within it.

    ``counts`` has (group, value, n, left) for every value, in whose order ranks count.
    """
    upto = F.sum("n").over(Window.partitionBy(group).orderBy(value))
    return (counts.withColumn("before", upto - F.col("n"))
            .where((F.col("before") < F.col("left")) & (F.col("left") <= F.col("before") + F.col("n")))
            .select(group, value, (F.col("left") - F.col("before")).alias("left")))


def with_exact_split(rows: DataFrame, group: str, test_share: float) -> DataFrame:
    """Add ``is_test``: true for exactly ceil(test_share * N) of each group's N reviews, the last by (hash, id).

    ``rows`` hold a review once. The last training row is found from counts of the
    hash's upper half, then of the full hash, so no group is sorted in one task.
    """
    rows = rows.withColumn("_hash", L.hash32("review_id"))
    keyed = rows.select(group, "review_id", "_hash", F.shiftright("_hash", 16).alias("_top"))
    share = Fraction(str(test_share))
    held_out = F.expr(f"(n * {share.numerator} + {share.denominator - 1}) div {share.denominator}")
    left = keyed.groupBy(group).agg(F.count("*").alias("n")).select(group, (F.col("n") - held_out).alias("left"))
    top = _holding(keyed.groupBy(group, "_top").agg(F.count("*").alias("n")).join(left, group), group, "_top")
    within = keyed.join(top, [group, "_top"])
    value = _holding(within.groupBy(group, "_hash", "left").agg(F.count("*").alias("n")), group, "_hash")
    tied = keyed.join(value, [group, "_hash"])  # nearly always one row a group
    place = F.row_number().over(Window.partitionBy(group).orderBy("review_id"))
    last = tied.withColumn("_place", place).where(F.col("_place") == F.col("left")).select(
        group, F.struct("_hash", "review_id").alias("_last"))
    after = F.struct("_hash", "review_id") > F.col("_last")
    return rows.join(last, group, "left").withColumn("is_test", F.coalesce(after, F.lit(True))).drop("_hash", "_last")


def tfidf_rows(corpus: DataFrame, group: str, stop_words: list[str], ngram: tuple[int, int] = (2, 2)) -> DataFrame:
    """``corpus`` with ``places`` and ``weights``: unit-length TF-IDF features over each group's own vocabulary.

    A vocabulary is fitted on the group's rows that are not ``is_test``, by the rules
    of :mod:`ratecraft.operators.features`.
    """
    key = F.struct(group, "review_id", "is_test").alias("row")
    terms = FT.ngram_terms(corpus.select(key, "clean_text"), stop_words, ngram, id_col="row").select("row", f"row.{group}", "terms")
    fitted = terms.where(~F.col("row.is_test"))
    by_term = lambda words, name: (fitted.select(group, F.explode(words).alias("term")).groupBy(group, "term").agg(F.count("*").alias(name)))
    n = corpus.where(~F.col("is_test")).groupBy(group).agg(F.count("*").alias("n_docs"))
    most_total = Window.partitionBy(group).orderBy(F.col("total").desc(), "term")
    vocabulary = (by_term(F.array_distinct("terms"), "df").join(by_term("terms", "total"), [group, "term"]).join(n, group)
                  .where(F.col("df") <= F.lit(FT.MAX_DF) * F.col("n_docs")).withColumn("place", F.row_number().over(most_total))
                  .where(F.col("place") <= FT.MAX_FEATURES)
                  .select(group, "term", "place", (F.log((1.0 + F.col("n_docs")) / (1.0 + F.col("df"))) + 1.0).alias("idf")))
    raw = (terms.select("row", group, F.explode("terms").alias("term")).join(vocabulary, [group, "term"])
           .groupBy("row", "place", "idf").agg((F.count("*") * F.col("idf")).alias("raw")))
    packed = raw.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "raw"))).alias("found"))
    norm = F.sqrt(F.aggregate("found", F.lit(0.0), lambda total, x: total + x["raw"] * x["raw"]))
    packed = packed.select(f"row.{group}", "row.review_id", F.col("found.place").alias("places"), norm.alias("norm"), "found")
    packed = packed.select(group, "review_id", "places", F.transform("found", lambda x: x["raw"] / F.col("norm")).alias("weights"))
    return (corpus.join(packed, [group, "review_id"], "left")
            .withColumn("places", F.coalesce("places", F.array().cast("array<int>")))
            .withColumn("weights", F.coalesce("weights", F.array().cast("array<double>"))))


def logistic_predictions(rows: DataFrame, group: str) -> DataFrame:
    """``(group, classes, review_id, label, predicted)`` of the test rows, by each group's own coefficients.

    ``rows`` come from :func:`tfidf_rows`, with ``label5`` and ``label3``. A group has
    one coefficient vector for every label among its rows, trained by the steps of
    :mod:`ratecraft.operators.logistic`; all of them together are the block that
    travels with each step, so its size grows with the number of groups.
    """
    kinds = F.array(F.struct(F.lit(5).alias("classes"), F.col("label5").alias("label")), F.struct(F.lit(3).alias("classes"), F.col("label3").alias("label")))
    long = rows.select(group, "review_id", "is_test", "places", "weights", F.explode(kinds).alias("kind")).select("*", "kind.*").where("label is not null")
    found = sorted(tuple(r) for r in long.select(group, "classes", "label").distinct().collect())
    if not found:
        return long.select(group, "classes", "review_id", "label", F.lit(None).cast("int").alias("predicted"))
    models = {pair: k for k, pair in enumerate(sorted({(g, c) for g, c, _ in found}))}
    numbers = rows.sparkSession.createDataFrame([(g, c, k) for (g, c), k in models.items()], f"{group} string, classes int, model int")
    long = long.join(numbers, [group, "classes"]).withColumn("classes", F.col("model")).drop("kind").cache()
    labels = [(models[g, c], label) for g, c, label in found]
    try:
        model = LR.fit(long.where(~F.col("is_test")), labels, FT.MAX_FEATURES)
    finally:
        long.unpersist()
    test = long.where("is_test").withColumn("row", F.struct("review_id", "label"))
    best = LR.predict(LR.own_margins(model, test, "row"), "row").withColumnRenamed("classes", "model")
    return best.join(numbers, "model").select(group, "classes", "row.*", "predicted")
