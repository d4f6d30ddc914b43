"""Checks and conversions of business and review records.

Range checks decide which rows are stored and which are quarantined; the
flat forms turn nested fields into compact JSON text so the tables can be
exported as CSV.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUSINESS_COLUMNS = ["business_id", "name", "neighborhood", "address", "city", "state", "postal_code",
                    "latitude", "longitude", "stars", "review_count", "is_open", "attributes", "categories",
                    "hours"]
REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "date", "text", "useful", "funny", "cool"]


def _outside(col: str, low: float | None, high: float | None) -> Column:
    """True when the value is present and outside ``[low, high]``; null passes."""
    c = F.col(col)
    tests = []
    if low is not None:
        tests.append(c < low)
    if high is not None:
        tests.append(c > high)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


def business_problem() -> Column:
    """Name of the first failed range check of a business row, or null."""
    return (F.when(_outside("stars", 1, 5), "stars_out_of_range")
            .when(_outside("latitude", -90, 90), "latitude_out_of_range")
            .when(_outside("longitude", -180, 180), "longitude_out_of_range")
            .when(_outside("review_count", 0, None), "negative_review_count"))


def review_problem() -> Column:
    """Name of the failed check of a review row, or null.

    The stars must be present and within 1 to 5.
    """
    s = F.col("stars")
    return F.when(s.isNull() | (s < 1) | (s > 5), "stars_out_of_range")


def flag_known_business(review: DataFrame, business: DataFrame) -> DataFrame:
    """Add ``known_business``: whether the review's business id is a listed business.

    The business side is reduced to its distinct ids before the join, so the
    join carries one narrow row per business. Spark broadcasts it when its
    measured size is under the broadcast threshold; otherwise the join
    shuffles both sides and adaptive execution splits the partitions of very
    popular businesses.
    """
    ids = business.select(F.col("business_id").alias("_bid")).where(F.col("_bid").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    joined = review.join(ids, review["business_id"] == ids["_bid"], "left")
    return joined.withColumn("known_business", F.coalesce(F.col("_known"), F.lit(False))).drop("_bid", "_known")


def sorted_map_json(col: str) -> Column:
    """A string map as a compact JSON object with keys in ascending code-point order.

    Spark compares strings by their UTF-8 bytes, which orders them by code
    point, so sorting the entries gives the key order; values stay JSON
    strings, even when they hold JSON text themselves.
    """
    m = F.col(col)
    ordered = F.map_from_entries(F.array_sort(F.map_entries(m)))
    return F.when(m.isNull(), F.lit(None).cast("string")).otherwise(F.to_json(ordered))


def list_json(col: str) -> Column:
    """A string list as a compact JSON array in list order; null stays null."""
    c = F.col(col)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.to_json(c))


def flat_business(business: DataFrame) -> DataFrame:
    """Business rows with nested fields as JSON text, scalar columns unchanged."""
    scalars = [c for c in BUSINESS_COLUMNS if c not in ("attributes", "categories", "hours")]
    return business.select(*scalars,
                           sorted_map_json("attributes").alias("attributes_json"),
                           list_json("categories").alias("categories_json"),
                           sorted_map_json("hours").alias("hours_json"))


def flat_reviews(review: DataFrame) -> DataFrame:
    """Review rows as plain text-friendly columns, the date as ``YYYY-MM-DD``."""
    return review.select("review_id", "user_id", "business_id", "stars",
                         F.date_format("date", "yyyy-MM-dd").alias("date_text"),
                         "text", "useful", "funny", "cool")
