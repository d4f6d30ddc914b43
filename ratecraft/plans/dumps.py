"""Import of raw JSON dumps: convert them to CSV tables and keep unreadable lines apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.operators import business as biz
from ratecraft.operators import records as R
from ratecraft.plans.ingest import FLAT_BUSINESS_SCHEMA, FLAT_REVIEW_SCHEMA
from ratecraft.session import output_folder
from ratecraft.sources.csv_files import read_csv, write_csv
from ratecraft.sources.json_lines import read_json_lines
from ratecraft.sources.tables import BUSINESS_SCHEMA, REVIEW_SCHEMA


def convert_dump(spark: SparkSession, dump: str, schema: T.StructType, path: str) -> DataFrame:
    """Store the readable records of a dump below ``path``, and lines that aren't JSON objects in ``path/quarantine``."""
    # Written once, so that the dump is parsed a single time for both outputs.
    read_json_lines(spark, dump, schema).withColumn("line", F.when(F.col("record").isNull(), F.col("line"))) \
        .write.parquet(f"{path}/parsed")
    parsed = spark.read.parquet(f"{path}/parsed")
    parsed.where(F.col("record").isNull()).select("line").write.parquet(f"{path}/quarantine")
    return parsed.where(F.col("record").isNotNull()).select("record.*")


#: Restaurants up to this number, some tens of megabytes, are sent to every task.
MOST_SENT = 500_000


def reviews_of(shops: DataFrame, review: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """Reviews joined to their restaurants, repeated ones taken once.

    Review texts are never sorted for the join. They are dealt out by review id into as
    many parts as they are read in, so what a task holds doesn't grow with the table.
    """
    joined = review.join(shops.hint("broadcast" if shops.count() <= most_sent else "shuffle_hash"), "business_id")
    parts = max(review.rdd.getNumPartitions(), int(review.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return joined.repartition(parts, "review_id").dropDuplicates(["review_id"])


def import_json_dumps(spark: SparkSession, business_dump: str, review_dump: str, out_dir: str | None = None) -> DataFrame:
    """Reviews of restaurants with their city, from the raw dumps of businesses and reviews.

    Both dumps are converted to headed CSV tables (``business/table`` and
    ``review/table`` of ``out_dir``), with lists and maps as JSON text. The result is
    taken from these tables. Repeated lines count once; reviews of unknown
    businesses are left out.
    """
    path = out_dir or output_folder(spark, "import_json_dumps")
    write_csv(R.flat_business(convert_dump(spark, business_dump, BUSINESS_SCHEMA, f"{path}/business")), f"{path}/business/table")
    write_csv(R.flat_reviews(convert_dump(spark, review_dump, REVIEW_SCHEMA, f"{path}/review")), f"{path}/review/table")

    business = read_csv(spark, f"{path}/business/table", FLAT_BUSINESS_SCHEMA).select(
        "business_id", "city", F.from_json("categories_json", "array<string>").alias("categories"))
    review = read_csv(spark, f"{path}/review/table", FLAT_REVIEW_SCHEMA).select("review_id", "business_id", "stars", "text")
    shops = biz.restaurants(business, ("business_id", "city", "categories"))
    return reviews_of(shops, review).select("review_id", "business_id", "city", "categories", "stars", "text")
