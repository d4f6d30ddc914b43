"""Readers of the text tables, and tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.session import output_folder

#: ASCII white space, and a word: a longest run of other characters.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it back.

    Cuts the lineage where a result feeds several later steps: a lost executor
    re-reads files, later steps read only the columns they use, and Spark knows
    the table's true size when it plans joins.
    """
    spark = df.sparkSession
    path = output_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
