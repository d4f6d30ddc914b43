"""Feed jobs: parse and quarantine deliveries, keep the latest per review, append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.session import output_folder
from ratecraft.sources import feed as FD
from ratecraft.sources.tables import read_table


def parse_review_feed(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every delivery parsed and validated; rejected ones also go to a quarantine table."""
    parsed = FD.parse(read_table(spark, folder, "review_feed"))
    path = out_dir or output_folder(spark, "parse_review_feed")
    parsed.write.parquet(f"{path}/parsed")
    back = spark.read.parquet(f"{path}/parsed")
    back.where(~F.col("valid")).select("feed_offset", "arrived_at", "channel", "payload", "reason") \
        .write.parquet(f"{path}/quarantine")
    return back.select(*FD.PARSED_COLUMNS)


def dedup_review_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One row per review id: its latest valid delivery."""
    parsed = FD.parse(read_table(spark, folder, "review_feed"))
    return FD.latest_per_review(parsed.where("valid"))


def append_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The review corpus with every ratable new delivery appended, duplicates kept."""
    parsed = FD.parse(read_table(spark, folder, "review_feed"))
    return FD.append(read_table(spark, folder, "review"), parsed)


def feed_rejection_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected deliveries by reason, channel and day of arrival (in UTC, whatever the session's time zone)."""
    rejected = FD.parse(read_table(spark, folder, "review_feed")).where("not valid")
    day = F.date_from_unix_date(F.expr("int(floor(unix_micros(arrived_at) / 86400000000))")).alias("arrival_day")
    return rejected.groupBy("reason", "channel", day).agg(F.count("*").alias("rejected"))
