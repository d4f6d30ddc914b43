"""Declared schemas of the input tables and readers that apply them.

Every table is read with an explicit schema, so a job never depends on
inference, and only the columns a job selects are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", _S),
    T.StructField("name", _S),
    T.StructField("neighborhood", _S),
    T.StructField("address", _S),
    T.StructField("city", _S),
    T.StructField("state", _S),
    T.StructField("postal_code", _S),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("attributes", T.MapType(_S, _S)),
    T.StructField("categories", T.ArrayType(_S)),
    T.StructField("hours", T.MapType(_S, _S)),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", _S),
    T.StructField("user_id", _S),
    T.StructField("business_id", _S),
    T.StructField("stars", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("text", _S),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
])

REVIEW_FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("channel", _S),
    T.StructField("payload", _S),
])

LANG_SAMPLE_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("lang", _S),
    T.StructField("text", _S),
])

STOPWORD_SCHEMA = T.StructType([T.StructField("word", _S)])

LEMMA_SCHEMA = T.StructType([T.StructField("word", _S), T.StructField("lemma", _S)])

SCHEMAS = {
    "business": BUSINESS_SCHEMA,
    "review": REVIEW_SCHEMA,
    "review_feed": REVIEW_FEED_SCHEMA,
    "lang_sample": LANG_SAMPLE_SCHEMA,
    "stopword": STOPWORD_SCHEMA,
    "lemma": LEMMA_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def table_version(spark: SparkSession, folder: str, name: str) -> str:
    """A text that changes when files of a table are added, removed or rewritten."""
    files = read_table(spark, folder, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return str(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0])


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Take repeated rows once.

    In these tables rows with equal ids are exact copies, so deduplicating on
    the id alone is exact and shuffles one key instead of whole rows. Select the
    needed columns first: unused columns are pruned before the shuffle.
    """
    return df.dropDuplicates([key])


def word_list(df: DataFrame, column: str = "word") -> list[str]:
    """The words of a fixed list, such as stop words, which travels to every task as literals."""
    rows = df.select(column).where(df[column].isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def stop_words(spark: SparkSession, folder: str) -> list[str]:
    return word_list(read_table(spark, folder, "stopword"))
