"""Models of all cities at once equal models trained on one city alone."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ratecraft.operators import grouped as G
from ratecraft.operators.sampling import exact_split_condition
from ratecraft.plans import comparison, logistic, reports
from ratecraft.sources.tables import read_table


def test_split_within_groups_equals_each_groups_own_split(spark):
    rows = spark.range(3000).select(F.concat(F.lit("r"), "id").alias("review_id"), F.when(F.col("id") < 3, "a").when(F.col("id") < 4, "b")
                                    .when(F.col("id") < 900, "c").otherwise("d").alias("town"))
    got = {r.review_id: r.is_test for r in G.with_exact_split(rows, "town", 0.3).collect()}
    assert len(got) == 3000
    for town in "abcd":
        own = rows.where(F.col("town") == town)
        expected = {r.review_id: r.t for r in own.select("review_id", exact_split_condition(own, 0.3).alias("t")).collect()}
        assert {k: got[k] for k in expected} == expected


def test_city_accuracy_equals_the_job_on_one_city(spark, sf, scratch):
    got = {(r.city, r.classes): (r.correct, r.total, r.accuracy) for r in comparison.city_logistic_accuracy(spark, sf).collect()}
    assert len(got) == 8
    extracts = reports.write_city_extracts(spark, sf).select("city", "review_id").cache()
    for city in ("Las Vegas", "Charlotte"):
        folder = os.path.join(scratch, "one_city", city)
        read_table(spark, sf, "review").join(extracts.where(F.col("city") == city), "review_id", "left_semi").write.parquet(f"{folder}/review.parquet")
        read_table(spark, sf, "stopword").write.parquet(f"{folder}/stopword.parquet")
        for r in logistic.logistic_rating_job(spark, folder).collect():
            assert got[city, r.classes] == (r.correct, r.total, r.accuracy)


def test_cities_without_reviews_have_a_row(spark, odd, scratch):
    folder = os.path.join(scratch, "no_city")
    read_table(spark, odd, "business").where("city = 'Nowhere'").write.parquet(f"{folder}/business.parquet")
    for name in ("review", "stopword"):
        read_table(spark, odd, name).write.parquet(f"{folder}/{name}.parquet")
    rows = comparison.city_logistic_accuracy(spark, folder).collect()
    assert len(rows) == 8 and all((r.correct, r.total, r.accuracy) == (0, 0, None) for r in rows)
