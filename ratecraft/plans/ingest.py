"""Ingest and export jobs for the business and review tables.

Ingest reads the source records with a declared schema, takes repeated rows
once, quarantines rows that fail a range check and writes one Parquet table.
Export flattens the records into headed CSV that reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.operators import records as R
from ratecraft.session import output_folder
from ratecraft.sources.csv_files import read_csv, write_csv
from ratecraft.sources.tables import BUSINESS_SCHEMA, REVIEW_SCHEMA, distinct_by_key, read_table


def _store(df: DataFrame, problem, path: str) -> DataFrame:
    """Write passing rows to ``path/table`` and failing ones to ``path/quarantine``.

    The checked rows are written once, with their problem, to a staging table;
    both outputs are then split from that written copy, so the source is read
    and deduplicated a single time. Returns the stored table read back.
    """
    spark = df.sparkSession
    df.withColumn("problem", problem).write.parquet(f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    checked.where(F.col("problem").isNotNull()).write.parquet(f"{path}/quarantine")
    checked.where(F.col("problem").isNull()).drop("problem").write.parquet(f"{path}/table")
    return spark.read.parquet(f"{path}/table")


def ingest_business(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One stored row per business id; rows out of range go to quarantine."""
    business = distinct_by_key(read_table(spark, folder, "business").select(*R.BUSINESS_COLUMNS), "business_id")
    path = out_dir or output_folder(spark, "ingest_business")
    return _store(business, R.business_problem(), path)


def ingest_reviews(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One stored row per review id, flagged when its business is unknown.

    Orphan reviews are kept with ``known_business`` false; reviews with
    stars outside 1 to 5 go to quarantine.
    """
    review = read_table(spark, folder, "review").select(*R.REVIEW_COLUMNS).distinct()
    flagged = R.flag_known_business(review, read_table(spark, folder, "business"))
    path = out_dir or output_folder(spark, "ingest_reviews")
    return _store(flagged, R.review_problem(), path)


FLAT_BUSINESS_SCHEMA = T.StructType(
    [f for f in BUSINESS_SCHEMA.fields if f.name not in ("attributes", "categories", "hours")]
    + [T.StructField(n, T.StringType()) for n in ("attributes_json", "categories_json", "hours_json")])

FLAT_REVIEW_SCHEMA = T.StructType(
    [f if f.name != "date" else T.StructField("date_text", T.StringType())
     for f in REVIEW_SCHEMA.fields])


def flatten_business(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Businesses as a flat headed CSV; returns the file read back."""
    business = distinct_by_key(read_table(spark, folder, "business").select(*R.BUSINESS_COLUMNS), "business_id")
    path = out_dir or output_folder(spark, "flatten_business")
    write_csv(R.flat_business(business), path)
    return read_csv(spark, path, FLAT_BUSINESS_SCHEMA)


def flatten_reviews(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Reviews as a flat headed CSV; returns the file read back."""
    review = read_table(spark, folder, "review").select(*R.REVIEW_COLUMNS).distinct()
    path = out_dir or output_folder(spark, "flatten_reviews")
    write_csv(R.flat_reviews(review), path)
    return read_csv(spark, path, FLAT_REVIEW_SCHEMA).select(
        "review_id", "user_id", "business_id", "stars", "date_text", "text", "useful", "funny", "cool")
