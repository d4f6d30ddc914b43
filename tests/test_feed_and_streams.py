"""Feed parsing against Python's json module, and the streams against their batch results."""

from __future__ import annotations

import glob
import json
import os
import shutil
import time
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ratecraft.plans import feed as FP
from ratecraft.sources import feed as FD
from ratecraft.sources.tables import REVIEW_FEED_SCHEMA, read_table
from ratecraft.streaming import feed_jobs as J


def _expected_parse(payload):
    """(review_id, stars, reason) by the validation rules, using Python's json."""
    try:
        obj = json.loads(payload) if payload is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return None, None, "unparsable"
    rid = obj.get("review_id")
    if not isinstance(rid, str) or rid == "":
        return None, None, "missing_review_id"
    s = obj.get("stars")
    text = None if s is None else (s if isinstance(s, str) else json.dumps(s))
    if not text or text[0] not in "12345":
        return rid, None, "bad_stars"
    return rid, int(text[0]), None


# Made-up deliveries for the test, including broken and edge-case payloads.
PAYLOADS = [
    '{"review_id": "a1", "stars": 4, "text": "ok", "date": "2018-11-20"}',
    '{"review_id": "a2", "stars": "5", "text": "fine"}',
    '{"review_id": "a3", "stars": 4.0, "text": "caf\\u00e9"}',
    '{"review_id": "a4", "stars": 0}',
    '{"review_id": "a5", "stars": 6}',
    '{"review_id": "a6", "stars": "four"}',
    '{"review_id": "", "stars": 3}',
    '{"stars": 3}',
    '{"review_id": "a7", "stars": null}',
    '{"review_id": "a8", "stars": 2, "text": "cut',
    "",
    None,
    "review_id=a9 stars=3",
    "[1, 2]",
    '{"review_id": "a10", "stars": 1, "client": {"os": "x"}, "useful": 3, "date": "bad"}',
    "{'review_id': 'a11', 'stars': 4}",
    '{"review_id": 12, "stars": 4}',
    '{"review_id": "a13", "stars": 4, "text": 7}',
    '{"review_id": "a14", "stars": 4} and more',
    '{"review_id": "a15", "stars": 4}, {"review_id": "a16", "stars": 4}',
    '{"review_id": "a17", "stars": 9, "stars": 3, "client": {"os": "x", "os": "y"}}',
    "{'review_id': 'a18', 'stars': 4}",
    '{"review_id": {"a": 1}, "stars": 4}',
]


def test_parse_matches_python_json(spark):
    rows = [(i, datetime(2018, 11, 15), "app", p) for i, p in enumerate(PAYLOADS)]
    feed = spark.createDataFrame(rows, REVIEW_FEED_SCHEMA)
    got = {r.feed_offset: r for r in FD.parse(feed).collect()}
    for i, payload in enumerate(PAYLOADS):
        rid, stars, reason = _expected_parse(payload)
        assert got[i].reason == reason, payload
        assert got[i].valid == (reason is None)
        if reason is None:
            assert (got[i].review_id, got[i].stars) == (rid, stars)
    assert got[0].date.isoformat() == "2018-11-20"
    assert got[14].date is None and got[14].valid


def test_parse_matches_python_json_on_table(spark, sf):
    raw = {r.feed_offset: r.payload for r in read_table(spark, sf, "review_feed").collect()}
    got = {r.feed_offset: r for r in FP.parse_review_feed(spark, sf).collect()}
    assert set(got) == set(raw)
    for off, payload in raw.items():
        rid, stars, reason = _expected_parse(payload)
        assert got[off].reason == reason
        if reason is None:
            assert (got[off].review_id, got[off].stars) == (rid, stars)


def test_dedup_keeps_latest_valid_delivery(spark, sf):
    parsed = [r for r in FP.parse_review_feed(spark, sf).collect() if r.valid]
    best = {}
    for r in parsed:
        if r.review_id not in best or (r.arrived_at, r.feed_offset) > (best[r.review_id].arrived_at,
                                                                          best[r.review_id].feed_offset):
            best[r.review_id] = r
    got = {r.review_id: r.feed_offset for r in FP.dedup_review_feed(spark, sf).collect()}
    assert got == {k: v.feed_offset for k, v in best.items()}


def test_rejections_are_counted_by_reason_channel_and_day(spark, sf):
    invalid = [r for r in FP.parse_review_feed(spark, sf).collect() if not r.valid]
    expected = Counter((r.reason, r.channel, r.arrived_at.date()) for r in invalid)
    assert {tuple(r)[:3]: r.rejected for r in FP.feed_rejection_report(spark, sf).collect()} == expected and expected


@pytest.fixture(scope="module")
def chunked_feed(spark, sf, scratch):
    """The feed split by offset into three files, the third held back to arrive later."""
    feed = read_table(spark, sf, "review_feed")
    cuts = feed.approxQuantile("feed_offset", [0.33, 0.66], 0.0)
    parts = [feed.where(F.col("feed_offset") <= cuts[0]),
             feed.where((F.col("feed_offset") > cuts[0]) & (F.col("feed_offset") <= cuts[1])),
             feed.where(F.col("feed_offset") > cuts[1])]
    base = os.path.join(scratch, "chunked")
    files = []
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{base}/stage{i}")
        files.append(glob.glob(f"{base}/stage{i}/*.parquet")[0])
    return base, files


def _arrive(base, files, i, name):
    os.makedirs(f"{base}/{name}", exist_ok=True)
    shutil.copy(files[i], f"{base}/{name}/part{i}.parquet")
    time.sleep(1.1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_stream_survives_restart(spark, sf, scratch, chunked_feed):
    base, files = chunked_feed
    _arrive(base, files, 0, "merge_src")
    _arrive(base, files, 1, "merge_src")
    out = os.path.join(scratch, "merge")
    J.merge_feed_reviews(spark, sf, source=f"{base}/merge_src", out_dir=out, max_files_per_trigger=1)
    _arrive(base, files, 2, "merge_src")
    got = J.merge_feed_reviews(spark, sf, source=f"{base}/merge_src", out_dir=out, max_files_per_trigger=1)
    again = J.merge_feed_reviews(spark, sf, source=f"{base}/merge_src", out_dir=out, max_files_per_trigger=1)
    latest = FP.dedup_review_feed(spark, sf)
    cols = ["review_id", "user_id", "business_id", "stars", "date", "text"]
    stored = read_table(spark, sf, "review").select(*cols).distinct()
    expected = (stored.join(latest.select("review_id"), "review_id", "left_anti").withColumn("origin", F.lit("review"))
                .unionByName(latest.select(*cols).withColumn("origin", F.lit("feed"))))
    assert _rows(got.select(*cols, "origin")) == _rows(expected.select(*cols, "origin"))
    assert _rows(again.select(*cols, "origin")) == _rows(got.select(*cols, "origin"))


def test_city_counts_stream_equals_batch(spark, sf, scratch, chunked_feed):
    base, files = chunked_feed
    for i in range(3):
        _arrive(base, files, i, "count_src")
    got = J.stream_city_review_counts(spark, sf, source=f"{base}/count_src",
                                      out_dir=os.path.join(scratch, "counts"), max_files_per_trigger=1)
    expected = J.counts_by_city(J.with_city(FP.dedup_review_feed(spark, sf), read_table(spark, sf, "business")))
    assert _rows(got) == _rows(expected)


def test_rating_stream_equals_batch_and_replays_cleanly(spark, sf, scratch, chunked_feed):
    from ratecraft.plans.rating import RatingModels

    base, files = chunked_feed
    _arrive(base, files, 0, "rate_src")
    _arrive(base, files, 1, "rate_src")
    out = os.path.join(scratch, "rate")
    J.rate_review_stream(spark, sf, source=f"{base}/rate_src", out_dir=out, max_files_per_trigger=1)
    _arrive(base, files, 2, "rate_src")
    # The restart loads the models the first run stored.
    got = J.rate_review_stream(spark, sf, source=f"{base}/rate_src", out_dir=out, max_files_per_trigger=1)
    rows = _rows(got)
    assert rows == _rows(J.rate_review_batch(spark, sf, RatingModels.train(spark, sf)))
    assert len({r[0] for r in rows}) == len(rows)
    assert all(None not in r[2:] for r in rows)
