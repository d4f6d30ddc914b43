"""Import of raw JSON dumps. All records are made up for the test."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from ratecraft.plans.dumps import import_json_dumps, reviews_of
from ratecraft.sources.csv_files import read_csv
from ratecraft.plans.ingest import FLAT_REVIEW_SCHEMA


def test_bad_lines_are_kept_apart_and_values_survive(spark, scratch):
    folder = os.path.join(scratch, "dumps")
    os.makedirs(folder)
    food = {"business_id": "b1", "city": " Montréal ", "categories": ["Bars", "Restaurants"], "hours": {"Monday": "9:0-17:0"}, "stars": 3.5, "other": [1]}
    shops = [food, food, {"business_id": "b2", "city": None, "categories": ["Restaurants"]}, {"business_id": "b3", "city": "X", "categories": ["restaurants"]},
             {"business_id": "b4", "categories": None}]
    texts = ['a "quote", and\r\nlines\n\\', "", None, "  spaces  ", "émoji 😀\t"]
    reviews = [{"review_id": f"r{k}", "business_id": f"b{1 + k % 2}", "stars": 1 + k, "date": "2018-01-02", "text": t} for k, t in enumerate(texts)]
    reviews += [reviews[0], {"review_id": "r8", "business_id": "b3", "stars": 1, "text": "x"}, {"review_id": "r9", "business_id": "none", "stars": 1, "text": "x"}]
    bad = ["not json", '{"review_id": "cut', "[1]", "", '{"review_id": "r10"} more']
    with open(f"{folder}/business.json", "w") as out:
        out.write("\n".join(json.dumps(s) for s in shops))
    with gzip.open(f"{folder}/review.json.gz", "wt") as out:
        out.write("\n".join([bad[0], *[json.dumps(r, ensure_ascii=False) for r in reviews], *bad[1:]]) + "\n")

    got = import_json_dumps(spark, f"{folder}/business.json", f"{folder}/review.json.gz", f"{folder}/out")
    assert {r.review_id: (r.business_id, r.city, r.categories, r.stars, r.text) for r in got.collect()} == {
        f"r{k}": (("b1", " Montréal ", ["Bars", "Restaurants"]), ("b2", None, ["Restaurants"]))[k % 2] + (1 + k, t) for k, t in enumerate(texts)}
    assert got.count() == len(texts)
    assert sorted(r.line for r in spark.read.parquet(f"{folder}/out/review/quarantine").collect()) == sorted(bad)
    assert spark.read.parquet(f"{folder}/out/business/quarantine").count() == 0
    assert read_csv(spark, f"{folder}/out/review/table", FLAT_REVIEW_SCHEMA).count() == len(reviews)


@pytest.mark.parametrize("most_sent", [0, 10])
def test_what_a_task_holds_does_not_grow_with_the_reviews(spark, most_sent):
    shops = spark.createDataFrame([("b1", "X", ["Restaurants"]), ("b2", None, ["Restaurants"])], "business_id string, city string, categories array<string>")
    review = spark.range(0, 300, 1, 40).selectExpr("concat('r', id div 2) AS review_id", "concat('b', id div 2 % 3) AS business_id",
                                                   "1 AS stars", "'good' AS text")
    got = reviews_of(shops, review, most_sent)
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.rdd.getNumPartitions() == 40  # as many as the reviews are read in
    assert sorted((r.review_id, r.business_id, r.city) for r in got.collect()) == sorted(
        (f"r{k}", f"b{k % 3}", "X" if k % 3 == 1 else None) for k in range(150) if k % 3)
