"""Tables that streams keep: right after every batch, and after the tables they build on have changed.

All rows here are made up for the tests.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

from ratecraft.sources.tables import BUSINESS_SCHEMA, REVIEW_FEED_SCHEMA, REVIEW_SCHEMA
from ratecraft.streaming import batches as B
from ratecraft.streaming import feed_jobs as J
from ratecraft.streaming.bucketed import BucketedTable


def deliver(spark, folder, first, *reviews):
    """One more feed file: deliveries of (review_id, business_id, stars)."""
    start = datetime(2018, 11, 15)
    rows = [(first + k, start + timedelta(minutes=first + k), "app", json.dumps({"review_id": r, "business_id": b, "stars": s, "text": f"t{first + k}"}))
            for k, (r, b, s) in enumerate(reviews)]
    spark.createDataFrame(rows, REVIEW_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/review_feed.parquet")


def shops(spark, folder, mode, *rows):
    rows = [(i, "n", "", "", c, "NV", "", None, None, 4.0, 1, 1, None, k, None) for i, c, k in rows]
    spark.createDataFrame(rows, BUSINESS_SCHEMA).write.mode(mode).parquet(f"{folder}/business.parquet")


def reviews(spark, folder, *ids):
    rows = [(i, "u", "b1", 5, None, "old", 0, 0, 0) for i in ids]
    spark.createDataFrame(rows, REVIEW_SCHEMA).write.mode("append").parquet(f"{folder}/review.parquet")


def test_merged_table_is_right_after_every_batch(spark, scratch, monkeypatch):
    folder = os.path.join(scratch, "merged")
    reviews(spark, folder, "a", "b", "b", "c")
    deliver(spark, folder, 0, ("a", "b2", 1), ("d", "b2", 2))
    deliver(spark, folder, 10, ("d", "b3", 3), ("a", "b2", 4))
    deliver(spark, folder, 5, ("a", "b9", 2), ("b", "b3", 1))  # earlier than the batch before: loses for a, wins for b
    seen, merge = [], BucketedTable.merge

    def watched(self, changes, batch_id, rank):
        merge(self, changes, batch_id, rank)
        merge(self, changes, batch_id, rank)  # a replay changes nothing
        seen.append({r.review_id: (r.business_id, r.stars, r.origin) for r in self.read().collect()})
        assert self.read().count() == len(seen[-1])

    monkeypatch.setattr(BucketedTable, "merge", watched)
    got = J.merge_feed_reviews(spark, folder, max_files_per_trigger=1, buckets=3)
    old = {k: ("b1", 5, "review") for k in "abc"}
    first = old | {"a": ("b2", 1, "feed"), "d": ("b2", 2, "feed")}
    second = first | {"a": ("b2", 4, "feed"), "d": ("b3", 3, "feed")}
    third = second | {"b": ("b3", 1, "feed")}
    assert seen == [old, first, second, third]
    assert {r.review_id: (r.business_id, r.stars, r.origin) for r in got.collect()} == third

    reviews(spark, folder, "e", "d")
    again = J.merge_feed_reviews(spark, folder, max_files_per_trigger=1, buckets=3)
    assert {r.review_id: (r.business_id, r.stars, r.origin) for r in again.collect()} == third | {"e": ("b1", 5, "review")}


def test_untouched_buckets_are_not_rewritten(spark, scratch):
    rows = lambda ids, v: spark.createDataFrame([(i, v) for i in ids], "key long, v int")
    table = BucketedTable(spark, os.path.join(scratch, "buckets"), rows([1], 1).schema, "key", 8)
    table.merge(rows(range(200), 0), 0, ["v"])
    before = set(table.read().inputFiles())
    table.merge(rows([5], 1), 1, ["v"])
    assert len(before - set(table.read().inputFiles())) == 1 and len(before) == 8
    assert sorted((r.key, r.v) for r in table.read().collect()) == [(k, int(k == 5)) for k in range(200)]


def test_redelivered_review_leaves_its_old_city(spark, scratch):
    folder = os.path.join(scratch, "moved")
    shops(spark, folder, "overwrite", ("b1", "Rome", ["Restaurants"]), ("b2", "Oslo", ["Restaurants"]), ("b3", "Oslo", ["Bars"]), ("b4", None, ["Restaurants"]))
    run = lambda: {r.city: (r.new_reviews, r.last_arrival.minute) for r in J.stream_city_review_counts(spark, folder, buckets=3).collect()}
    deliver(spark, folder, 0, ("r1", "b1", 1), ("r2", "b1", 2), ("r3", "b2", 2), ("r4", "b3", 2), ("r5", "b4", 5))
    assert run() == {"Rome": (2, 1), "Oslo": (1, 2)}
    deliver(spark, folder, 10, ("r2", "b2", 2), ("r6", "b2", 1))  # r2 was Rome's latest arrival
    assert run() == {"Rome": (1, 0), "Oslo": (3, 11)}
    deliver(spark, folder, 20, ("r1", "b3", 2))
    assert run() == {"Oslo": (3, 11)}
    shops(spark, folder, "append", ("b5", "Bonn", ["Restaurants"]))
    deliver(spark, folder, 30, ("r7", "b5", 2))
    assert run() == {"Oslo": (3, 11), "Bonn": (1, 30)}


def test_log_is_read_from_few_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(B, "COMPACT_EVERY", 4)
    log, schema = os.path.join(scratch, "log"), spark.range(1).schema
    for batch in range(10):
        assert sorted(r.id for r in B.read_log(spark, log, schema, batch).collect()) == list(range(batch))
        for _ in range(2):
            B.write_log(spark.range(batch, batch + 1).coalesce(1), log, batch)
    rows = B.read_log(spark, log, schema, 10)
    assert rows.count() == 10 and len({os.path.dirname(f) for f in rows.inputFiles()}) == 3
