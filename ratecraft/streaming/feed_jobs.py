"""Streaming jobs over the review feed: upsert, running city counts and live rating.

All three read the feed with the file stream source, quarantine deliveries
that fail parsing, and write each micro-batch into its own folder exactly
once (see :mod:`ratecraft.streaming.batches`), so a restart resumes from the
checkpoint and a replayed batch leaves the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.operators import business as biz
from ratecraft.plans.rating import RatingModels
from ratecraft.session import lasting_folder, materialize
from ratecraft.sources import feed as FD
from ratecraft.sources.tables import read_table, table_version
from ratecraft.streaming.batches import (batch_folder, feed_table_source, newest_batch, read_batches, read_feed_stream,
                                        read_log, run_to_end, write_batch, write_log)
from ratecraft.streaming.bucketed import BucketedTable

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])

DELIVERY_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("text", T.StringType()),
])


def _quarantine(parsed: DataFrame, out: str, batch_id: int) -> None:
    write_batch(parsed.where(~F.col("valid")).select("feed_offset", "arrived_at", "channel", "payload", "reason"),
                f"{out}/quarantine", batch_id)


MERGED_SCHEMA = T.StructType([*DELIVERY_SCHEMA.fields, T.StructField("origin", T.StringType())])


def merge_feed_reviews(spark: SparkSession, folder: str, source: str | None = None, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None, buckets: int = 16) -> DataFrame:
    """The review table with the feed upserted by review id (feed versions win).

    The review table is first stored in hash buckets of the review id. Each
    micro-batch then merges its latest valid delivery per review into the buckets
    they fall into, so the stored table is right after every batch. Choose
    ``buckets`` so that one holds a few hundred megabytes. If the review table has
    changed since the last run, the merge starts anew from its present rows.
    """
    source = source or feed_table_source(folder)
    base = out_dir or lasting_folder(spark, "merge_feed_reviews", folder, source)
    out = f"{base}/reviews={table_version(spark, folder, 'review')}"
    table = BucketedTable(spark, f"{out}/table", MERGED_SCHEMA, "review_id", buckets)
    newest = [F.col("origin") == "feed", "arrived_at", "feed_offset"]
    if not table.written(-1):
        review = read_table(spark, folder, "review").withColumn("origin", F.lit("review"))
        table.merge(review.select(*[F.col(f.name) if f.name in review.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                    for f in MERGED_SCHEMA]), -1, newest)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = FD.parse(batch).cache()
        _quarantine(parsed, out, batch_id)
        table.merge(FD.latest_per_review(parsed.where("valid")).withColumn("origin", F.lit("feed")), batch_id, newest)
        parsed.unpersist()

    run_to_end(read_feed_stream(spark, source, max_files_per_trigger), handle, f"{out}/checkpoint")
    return table.read().select("review_id", "user_id", "business_id", "stars", "date", "text", "origin")


COUNT_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("new_reviews", T.LongType()),
    T.StructField("last_arrival", T.TimestampType()),
])

PLACED_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("city", T.StringType()),
])

BUCKET_COUNT_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()), *COUNT_SCHEMA.fields])


def with_city(deliveries: DataFrame, business: DataFrame) -> DataFrame:
    """Add the city of the reviewed restaurant; null for other businesses and for restaurants without one.

    Restaurants with a city are the small side of the join; Spark broadcasts
    them when their measured size allows.
    """
    shops = biz.restaurants(business, ("business_id", "city")).where(F.col("city").isNotNull())
    return deliveries.join(shops, "business_id", "left")


def counts_by_city(placed: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, city, new_reviews, last_arrival)`` over one row per review."""
    return (placed.where(F.col("city").isNotNull()).groupBy(*keys, "city")
            .agg(F.count("*").alias("new_reviews"), F.max("arrived_at").alias("last_arrival")))


def stream_city_review_counts(spark: SparkSession, folder: str, source: str | None = None, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None, buckets: int = 16) -> DataFrame:
    """Running count of new restaurant reviews per city, updated after each micro-batch.

    The latest delivery of every review is kept with its city, in hash buckets of
    the review id, and so are each bucket's counts by city. A batch renews only the
    buckets its reviews fall into, and their counts. A review that is delivered
    again for another business thereby leaves its old city, also where it was that
    city's latest arrival. The buckets' counts are added up after every batch. If
    the business table has changed since the last run, counting starts anew.
    """
    source = source or feed_table_source(folder)
    base = out_dir or lasting_folder(spark, "stream_city_review_counts", folder, source)
    out = f"{base}/business={table_version(spark, folder, 'business')}"
    business = read_table(spark, folder, "business")
    placed = BucketedTable(spark, f"{out}/latest", PLACED_SCHEMA, "review_id", buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = FD.parse(batch).cache()
        _quarantine(parsed, out, batch_id)
        placed.merge(with_city(FD.latest_per_review(parsed.where("valid")), business), batch_id, ["arrived_at", "feed_offset"])
        parsed.unpersist()
        renewed, rows = placed.rewritten(batch_id)
        parts = counts_by_city(rows, "bucket").select(*BUCKET_COUNT_SCHEMA.names)
        if last := newest_batch(spark, f"{out}/bucket_counts", batch_id):
            parts = parts.union(spark.read.schema(BUCKET_COUNT_SCHEMA).parquet(last).where(~F.col("bucket").isin(renewed)))
        write_batch(parts, f"{out}/bucket_counts", batch_id)
        parts = spark.read.schema(BUCKET_COUNT_SCHEMA).parquet(batch_folder(spark, f"{out}/bucket_counts", batch_id))
        write_batch(parts.groupBy("city").agg(F.sum("new_reviews").alias("new_reviews"), F.max("last_arrival").alias("last_arrival")),
                    f"{out}/counts", batch_id)

    run_to_end(read_feed_stream(spark, source, max_files_per_trigger), handle, f"{out}/checkpoint")
    counts = newest_batch(spark, f"{out}/counts")
    return spark.read.schema(COUNT_SCHEMA).parquet(counts) if counts else spark.createDataFrame([], COUNT_SCHEMA)


RATING_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("nb_rating", T.IntegerType()),
    T.StructField("knn_rating", T.IntegerType()),
    T.StructField("lr_rating", T.IntegerType()),
])

SEEN_SCHEMA = T.StructType([T.StructField("payload_key", T.StringType())])


def payload_key() -> F.Column:
    """SHA-256 of the payload text: the identity of a delivery's content."""
    return F.sha2(F.col("payload"), 256)


def first_per_payload(ratable: DataFrame) -> DataFrame:
    """Each distinct payload once, at its smallest feed offset (map-side combined)."""
    cols = [c for c in ratable.columns if c not in ("feed_offset", "payload_key")]
    firsts = ratable.groupBy("payload_key").agg(
        F.min_by(F.struct(*cols), F.col("feed_offset")).alias("d"), F.min("feed_offset").alias("feed_offset"))
    return firsts.select("payload_key", "feed_offset", *[F.col(f"d.{c}").alias(c) for c in cols])


def rate_review_batch(spark: SparkSession, folder: str, models: RatingModels | None = None) -> DataFrame:
    """The stream's answer computed as one batch: every ratable delivery, once per payload."""
    models = models or RatingModels.train(spark, folder)
    parsed = FD.parse(read_table(spark, folder, "review_feed")).withColumn("payload_key", payload_key())
    firsts = first_per_payload(FD.ratable(parsed))
    return models.rate_all(materialize(models.clean(firsts))).select(*RATING_SCHEMA.names)


def rate_review_stream(spark: SparkSession, folder: str, source: str | None = None,
                       out_dir: str | None = None, max_files_per_trigger: int | None = None,
                       models: RatingModels | None = None) -> DataFrame:
    """Ratings of new deliveries by all three models, one micro-batch at a time.

    The models are trained when the stream first starts, and stored with its
    output; a restart loads them, so every batch is rated by the same models. If
    the reviews or stop words have changed since the last run, new models are
    trained and the feed is rated anew. Each batch keeps valid deliveries with
    visible text, takes every payload once at its first feed offset, drops payloads
    already rated by earlier batches, rates the rest, and writes the ratings and the
    newly seen payload hashes under its batch id. The log of hashes is joined into
    one table from time to time, so a batch reads few files.
    """
    source = source or feed_table_source(folder)
    base = out_dir or lasting_folder(spark, "rate_review_stream", folder, source)
    out = f"{base}/reviews={table_version(spark, folder, 'review')}_{table_version(spark, folder, 'stopword')}"
    models = models or RatingModels.stored_or_trained(spark, folder, f"{out}/models")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = FD.parse(batch).withColumn("payload_key", payload_key()).cache()
        _quarantine(parsed, out, batch_id)
        firsts = first_per_payload(FD.ratable(parsed))
        # Only hashes that this batch repeats are left to join, so the long log itself isn't shuffled.
        seen = read_log(spark, f"{out}/seen", SEEN_SCHEMA, batch_id).join(firsts.select("payload_key"), "payload_key", "left_semi")
        firsts = firsts.join(seen, "payload_key", "left_anti").cache()
        cleaned = models.clean(firsts).cache()
        write_batch(models.rate_all(cleaned).select(*RATING_SCHEMA.names), f"{out}/ratings", batch_id)
        write_log(firsts.select("payload_key"), f"{out}/seen", batch_id)
        for used in (cleaned, firsts, parsed):
            used.unpersist()

    run_to_end(read_feed_stream(spark, source, max_files_per_trigger), handle, f"{out}/checkpoint")
    return read_batches(spark, f"{out}/ratings", RATING_SCHEMA)
