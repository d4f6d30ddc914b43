"""Comparisons agree with the jobs they summarise, and ranking follows its tie rule."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ratecraft.operators.evaluation import rank_models
from ratecraft.plans import comparison, naive_bayes


def test_rank_breaks_accuracy_ties_by_model_name(spark):
    rows = [("b", 5, 0.5), ("a", 5, 0.5), ("c", 5, 0.9), ("a", 3, 0.1), ("z", 3, None)]
    ranked = rank_models(spark.createDataFrame(rows, "model string, classes int, accuracy double"))
    got = {(r.model, r.classes): r["rank"] for r in ranked.collect()}
    assert got == {("c", 5): 1, ("a", 5): 2, ("b", 5): 3, ("a", 3): 1, ("z", 3): 2}


def _standard_alpha_one(spark, folder):
    job = naive_bayes.naive_bayes_rating_job(spark, folder)
    return {r.classes: (r.correct, r.total) for r in
            job.where((F.col("mode") == "standard") & (F.col("alpha") == 1.0)).collect()}


def test_stemmed_variant_equals_the_rating_job(spark, sf):
    variants = comparison.variant_naive_bayes_accuracy(spark, sf)
    got = {r.classes: (r.correct, r.total) for r in variants.where(F.col("variant") == "stop_stem").collect()}
    assert got == _standard_alpha_one(spark, sf)
    assert variants.count() == 8


def test_city_accuracy_covers_every_city_and_class_count(spark, sf):
    rows = comparison.city_naive_bayes_accuracy(spark, sf).collect()
    assert sorted((r.city, r.classes) for r in rows) == sorted(
        (c, k) for c in ["Las Vegas", "Charlotte", "Phoenix", "Pittsburgh"] for k in (3, 5))
    for r in rows:
        assert r.correct <= r.total
        assert (r.accuracy is None) == (r.total == 0)


def test_confusion_report_adds_up_to_the_comparison(spark, sf):
    rows = comparison.rating_confusion_report(spark, sf).collect()
    right, total, shares = Counter(), Counter(), Counter()
    for r in rows:
        total[r.model, r.classes] += r.reviews
        right[r.model, r.classes] += r.reviews * (r.label == r.predicted)
        shares[r.model, r.classes, r.label] += r.share
    assert {(r.model, r.classes): (r.correct, r.total) for r in comparison.compare_models(spark, sf).collect()} == {k: (right[k], total[k]) for k in total}
    assert all(abs(share - 1) < 1e-9 for share in shares.values())
