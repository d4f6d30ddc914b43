"""Language profiles: quality on the labelled samples and case invariance."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratecraft.operators import language as LG
from ratecraft.plans import language as L
from ratecraft.sources.tables import read_table


def test_profiles_agree_with_labels(spark, sf):
    row = L.sample_language_accuracy(spark, sf).first()
    assert row.accuracy >= 0.95


def test_case_does_not_change_prediction(spark, sf):
    samples = read_table(spark, sf, "lang_sample")
    profiles = LG.fit(samples)
    docs = samples.select("sample_id", "text")
    lower = LG.detect(profiles, docs.select("sample_id", F.lower("text").alias("text")), "sample_id")
    upper = LG.detect(profiles, docs.select("sample_id", F.upper("text").alias("text")), "sample_id")
    assert sorted(lower.collect()) == sorted(upper.collect())


def test_letterless_reviews_are_kept(spark):
    # Made-up samples and reviews for the test.
    samples = spark.createDataFrame([(1, "en", "the food was good and the service was friendly"),
                                     (2, "fr", "le repas était très bon et le service aimable")],
                                    "sample_id long, lang string, text string")
    profiles = LG.fit(samples)
    docs = spark.createDataFrame([("x", None), ("y", "!!! 123"), ("z", "the service was good")],
                                 "review_id string, text string")
    got = {r.review_id: r.lang for r in LG.detect(profiles, docs, "review_id").collect()}
    assert got == {"x": None, "y": None, "z": "en"}
