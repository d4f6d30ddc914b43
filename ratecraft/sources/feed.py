"""The raw feed of new reviews: parsing, validation, dedup and append.

Each delivery carries a JSON payload. It is parsed once, with a declared schema.
The rating and the date are read as the text they were written as, so ``"4"``,
``4`` and ``4.0`` all work; the other fields keep their kind, as only strings
count. If a key is repeated, its last value counts; other keys are ignored.
Checks run in a fixed order; the first failure is the delivery's rejection reason:

* ``unparsable``: null, empty, cut short, not a JSON object, or followed by other text;
* ``missing_review_id``: ``review_id`` is not a non-empty string;
* ``bad_stars``: the rating's text does not start with a digit 1 to 5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.sources.json_lines import json_object

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("review_id", T.VariantType()),
    T.StructField("user_id", T.VariantType()),
    T.StructField("business_id", T.VariantType()),
    T.StructField("stars", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("text", T.VariantType()),
])

PARSED_COLUMNS = ["feed_offset", "arrived_at", "channel", "review_id", "user_id", "business_id",
                  "stars", "date", "text", "valid", "reason"]


def parse(feed: DataFrame) -> DataFrame:
    """One row per delivery with the parsed fields, ``valid`` and ``reason``."""
    df = feed.select("feed_offset", "arrived_at", "channel", "payload", json_object("payload", PAYLOAD_SCHEMA).alias("j"))

    def string(name: str) -> Column:
        return F.when(F.schema_of_variant(f"j.{name}") == "STRING", F.try_variant_get(f"j.{name}", "$", "string"))

    first = F.substring(F.col("j.stars"), 1, 1)
    unparsable = F.col("j").isNull()
    no_id = F.coalesce(F.length(string("review_id")) == 0, F.lit(True))
    bad_stars = ~F.coalesce(first.isin("1", "2", "3", "4", "5"), F.lit(False))
    reason = (F.when(unparsable, F.lit("unparsable"))
              .when(no_id, F.lit("missing_review_id"))
              .when(bad_stars, F.lit("bad_stars")))
    ok = ~unparsable
    return df.select(
        "feed_offset", "arrived_at", "channel",
        F.when(ok, string("review_id")).alias("review_id"),
        F.when(ok, string("user_id")).alias("user_id"),
        F.when(ok, string("business_id")).alias("business_id"),
        F.when(ok & ~bad_stars, first.cast("int")).alias("stars"),
        F.when(ok, F.try_to_date(F.col("j.date"), "yyyy-MM-dd")).alias("date"),
        F.when(ok, string("text")).alias("text"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        "payload",
    )


def has_visible_text(text: Column | str = "text") -> Column:
    """True when the text has a character that is not white space (Unicode-aware)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp(col, F.lit("(?U)\\S")), F.lit(False))


def ratable(parsed: DataFrame) -> DataFrame:
    """Valid deliveries whose text has a visible character."""
    return parsed.where(F.col("valid") & has_visible_text("text"))


def latest_per_review(valid: DataFrame) -> DataFrame:
    """The valid delivery with the greatest (arrived_at, feed_offset) per review id.

    ``max_by`` is combined map-side, so a review delivered many times never
    gathers its deliveries in one task beyond one partial row per partition.
    """
    cols = ["feed_offset", "arrived_at", "user_id", "business_id", "stars", "date", "text"]
    latest = (valid.groupBy("review_id")
              .agg(F.max_by(F.struct(*cols), F.struct("arrived_at", "feed_offset")).alias("_l")))
    return latest.select("review_id", *[F.col(f"_l.{c}").alias(c) for c in cols])


def append(review: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every review row (repeats kept) plus every ratable delivery (redeliveries kept)."""
    old = review.select(F.lit("review").alias("origin"), "review_id", "text", "stars")
    new = ratable(parsed).select(F.lit("feed").alias("origin"), "review_id", "text", "stars")
    return old.unionByName(new)


def current_versions(review: DataFrame, parsed: DataFrame) -> DataFrame:
    """``(review_id, business_id, stars)`` of every review: its latest valid delivery, else its stored row.

    Only these narrow columns are shuffled, once, and combined before that.
    """
    version = F.struct("business_id", "stars").alias("_version")
    stored = review.select("review_id", version, F.struct(F.lit(0).alias("new"), F.lit(None).cast("timestamp").alias("arrived_at"),
                                                          F.lit(None).cast("long").alias("feed_offset")).alias("_order"))
    arrived = parsed.where("valid").select("review_id", version, F.struct(F.lit(1).alias("new"), "arrived_at", "feed_offset").alias("_order"))
    latest = stored.unionByName(arrived).groupBy("review_id").agg(F.max_by("_version", "_order").alias("_version"))
    return latest.select("review_id", "_version.*")


def without_rating(review: DataFrame, parsed: DataFrame) -> DataFrame:
    """``(review_id, feed_offset, text)`` of reviews that only ever arrived with text but no usable rating.

    The latest such delivery stands for the review. Reviews with a valid
    delivery, or with 1 to 5 stars in the review table, are left out.
    """
    candidate = (F.col("reason") == "bad_stars") & has_visible_text("text")
    order = F.when(candidate, F.struct("arrived_at", "feed_offset"))
    per_review = (parsed.where(F.col("valid") | candidate).groupBy("review_id")
                  .agg(F.max("valid").alias("_rated"), F.max_by(F.struct("feed_offset", "text"), order).alias("_latest")))
    rated = review.where(F.col("stars").between(1, 5)).select("review_id")
    return per_review.where("not _rated").select("review_id", "_latest.*").join(rated, "review_id", "left_anti")
