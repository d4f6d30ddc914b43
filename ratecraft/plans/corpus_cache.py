"""The labelled, cleaned corpus that every model job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.operators import corpus as C
from ratecraft.session import output_folder
from ratecraft.sources.tables import read_table, stop_words, table_version

_CLEANED: dict[tuple[str, str], tuple[str, DataFrame]] = {}


def labelled_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``(review_id, stars, clean_text, label5, label3, u)``, one row per distinct review.

    Cleaned once per application and input folder, and again when the review
    files have changed. It is written as Parquet to the shared folder, so the many
    model runs that follow read only the columns they need and survive the loss
    of an executor.
    """
    key = (spark.sparkContext.applicationId, folder)
    version = table_version(spark, folder, "review")
    if key not in _CLEANED or _CLEANED[key][0] != version:
        corpus = C.with_labels(C.clean_corpus(read_table(spark, folder, "review"), stop_words(spark, folder)))
        path = output_folder(spark, "labelled_corpus")
        corpus.write.parquet(path)
        _CLEANED[key] = version, spark.read.schema(corpus.schema).parquet(path)
    return _CLEANED[key][1]
