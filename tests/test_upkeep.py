"""City names, refreshed ratings, missing ratings and mismatched stars against plain Python."""

from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ratecraft.operators import business as biz
from ratecraft.operators.held_out import held_out_predictions, held_out_scores
from ratecraft.plans import comparison, rating, upkeep
from ratecraft.plans.feed import dedup_review_feed
from ratecraft.sources import feed as FD
from ratecraft.sources.tables import BUSINESS_SCHEMA, REVIEW_FEED_SCHEMA, REVIEW_SCHEMA, read_table


def _business(spark, rows):
    """Businesses from (business_id, city, categories)."""
    given = {"business_id": 0, "city": 1, "categories": 2}
    return spark.createDataFrame([tuple(r[given[f]] if f in given else None for f in BUSINESS_SCHEMA.names) for r in rows], BUSINESS_SCHEMA)


def _reviews(spark, rows):
    """Reviews from (review_id, business_id, stars)."""
    given = {"review_id": 0, "business_id": 1, "stars": 2}
    return spark.createDataFrame([tuple(r[given[f]] if f in given else None for f in REVIEW_SCHEMA.names) for r in rows], REVIEW_SCHEMA)


def _feed(spark, payloads):
    """Deliveries that arrive in the given order."""
    rows = [(i, payload) for i, payload in enumerate(payloads)]
    feed = spark.createDataFrame(rows, "feed_offset long, payload string")
    feed = feed.withColumn("arrived_at", F.timestamp_seconds("feed_offset")).withColumn("channel", F.lit("web"))
    return FD.parse(feed.select(*REVIEW_FEED_SCHEMA.names))


def test_spellings_of_a_city_share_the_commonest_name(spark):
    food, other = ["Restaurants"], ["Bars"]
    business = _business(spark, [
        ("a", "Montréal", food), ("b", "Montréal", other), ("b", "Montréal", other), ("c", "MONTREAL", food),
        ("d", "montréal  ", food), ("e", "Las  Vegas", food), ("f", "las vegas", None), ("g", "North Las Vegas", food),
        ("h", None, food), ("i", "  ", food)])
    review = _reviews(spark, [("1", "a", 5), ("1", "a", 5), ("2", "a", 1), ("3", "b", 1), ("4", "d", 1), ("5", "x", 1), ("6", None, 1)])
    found = {r.city: tuple(r)[1:] for r in biz.unified_cities(business, review).collect()}
    assert found == {
        "Montréal": ("Montréal", 2, 2), "MONTREAL": ("Montréal", 1, 0), "montréal  ": ("Montréal", 1, 1),
        "Las  Vegas": ("Las Vegas", 1, 0), "las vegas": ("Las Vegas", 1, 0), "North Las Vegas": ("North Las Vegas", 1, 0)}


def test_unified_names_are_written_to_the_business_table(spark, odd, scratch):
    cities = {r.city: r.unified_city for r in upkeep.unify_city_names(spark, odd, f"{scratch}/unified").collect()}
    old, new = (Counter(map(str, df.collect())) for df in (
        read_table(spark, odd, "business").drop("city"), spark.read.parquet(f"{scratch}/unified").drop("city")))
    assert old == new
    before, after = (Counter(r.city for r in df.select("city").collect()) for df in (
        read_table(spark, odd, "business"), spark.read.parquet(f"{scratch}/unified")))
    expected = Counter()
    for city, n in before.items():
        expected[cities.get(city, city)] += n
    assert after == expected

    def plain(city):
        return " ".join("".join(c for c in unicodedata.normalize("NFD", city) if unicodedata.category(c) != "Mn").lower().split())
    assert len({(plain(c), u) for c, u in cities.items()}) == len({plain(c) for c in cities})


def test_ratings_follow_the_latest_version_of_each_review(spark):
    review = _reviews(spark, [("1", "a", 4), ("1", "a", 4), ("2", "a", 5), ("3", "a", 4), ("4", "a", 4), ("5", "b", 2), ("6", "b", 0), ("7", None, 3)])
    parsed = _feed(spark, [
        '{"review_id": "5", "business_id": "c", "stars": 1}',  # moves from b to c
        '{"review_id": "8", "business_id": "c", "stars": 5}', '{"review_id": "8", "business_id": "c", "stars": 2}',
        '{"review_id": "2", "business_id": "a", "stars": 0}',  # rejected, so the stored row stays
        '{"review_id": "9", "stars": 5}'])
    found = {r.business_id: (r.stars, r.review_count) for r in biz.business_ratings(FD.current_versions(review, parsed)).collect()}
    assert found == {"a": (4.5, 4), "c": (1.5, 2)}  # 4.25 rounds up


def test_refreshed_business_table(spark, odd, scratch):
    rows = upkeep.refresh_business_ratings(spark, odd, f"{scratch}/refreshed").collect()
    stars = {r.review_id: (r.business_id, r.stars) for r in read_table(spark, odd, "review").collect()}
    stars |= {r.review_id: (r.business_id, r.stars) for r in dedup_review_feed(spark, odd).collect()}
    given = defaultdict(list)
    for shop, value in stars.values():
        if value is not None and 1 <= value <= 5:
            given[shop].append(value)
    business = {r.business_id: r for r in read_table(spark, odd, "business").collect()}
    assert len(rows) == len(business)
    for r in rows:
        of = given.get(r.business_id, [])
        mean = math.floor(sum(of) * 2 / len(of) + 0.5) / 2 if of else None
        assert tuple(r)[1:] == (business[r.business_id].stars, business[r.business_id].review_count, mean, len(of))
    written = {r.business_id: (r.stars, r.review_count) for r in spark.read.parquet(f"{scratch}/refreshed").collect()}
    assert written == {r.business_id: (r.stars, r.review_count) for r in rows}


def test_only_reviews_without_any_rating_are_filled(spark):
    # Made-up deliveries: usable, unusable and missing stars.
    parsed = _feed(spark, [
        '{"review_id": "a", "text": "first"}', '{"review_id": "a", "stars": "x", "text": "second"}', '{"review_id": "a", "text": " "}',
        '{"review_id": "b", "text": "rated later"}', '{"review_id": "b", "stars": 3}', '{"review_id": "c", "text": "rated before"}',
        '{"review_id": "d", "stars": 0, "text": "stored without stars"}', '{"text": "no id"}', '{"review_id": "e"}', "{"])
    review = _reviews(spark, [("c", "s", 2), ("d", "s", None)])
    assert {tuple(r) for r in FD.without_rating(review, parsed).collect()} == {("a", 1, "second"), ("d", 6, "stored without stars")}


def test_filled_ratings(spark, sf):
    rows = rating.fill_missing_ratings(spark, sf).collect()
    assert rows and all(r.rating in (1, 2, 3, 4, 5) for r in rows) and len({r.review_id for r in rows}) == len(rows)
    assert not {r.review_id for r in rows} & {r.review_id for r in dedup_review_feed(spark, sf).select("review_id").collect()}


def _expected_predictions(rows, labels, folds):
    """Train on all other folds, for each fold, in plain Python."""
    found = {}
    for fold in range(folds):
        counts, docs = {label: Counter() for label in labels}, Counter()
        for _, label, other, text in rows:
            if other != fold:
                counts[label].update(text.split(" "))
                docs[label] += 1
        vocabulary = set().union(*counts.values())
        for key, own, mine, text in rows:
            words = [w for w in text.split(" ") if w in vocabulary]
            if mine == fold and any(words):
                scores = {label: math.log10(docs[label] / sum(docs.values())) + sum(
                    math.log10((counts[label][w] + 1) / (sum(counts[label].values()) + len(vocabulary))) for w in words)
                    for label in labels if docs[label]}
                best = max(scores, key=lambda label: (round(scores[label], 9), -label))
                found[key] = own, best, scores[best] - scores[own] if own in scores else None
    return found


def test_held_out_predictions_equal_training_per_fold(spark):
    rng = random.Random(3)
    words = {1: "bad awful cold slow the food", 2: "fine okay food the plain", 3: "good great warm the food lovely"}
    rows = [(f"r{k}", label, k % 5, " ".join(rng.choice(words[rng.choice([label, label, 1, 3])].split()) for _ in range(rng.randrange(1, 9))))
            for k in range(80) for label in [rng.choice([1, 3])]]
    rows += [("only", 2, 1, "fine good"), ("empty", 1, 2, ""), ("unknown", 3, 3, "unheard"), ("empty too", 3, 4, "")]
    frame = spark.createDataFrame(rows, "review_id string, label int, fold int, clean_text string")
    found = {r.review_id: tuple(r)[1:] for r in held_out_predictions(held_out_scores(frame, [1, 2, 3])).collect()}
    expected = _expected_predictions(rows, [1, 2, 3], 5)
    assert found.keys() == expected.keys() and "only" in found and "empty" not in found
    for key, (own, best, margin) in expected.items():
        assert found[key][:2] == (own, best)
        assert found[key][2] is None if margin is None else abs(found[key][2] - margin) < 1e-9


def test_mismatched_stars_are_opposites(spark, sf):
    rows = comparison.flag_mismatched_stars(spark, sf).collect()
    assert {(r.label3, r.predicted) for r in rows} <= {(1, 3), (3, 1)} and all(r.margin > 0 for r in rows)
