"""Language filtering of the review corpus.

Profiles are learned from the labelled ``lang_sample`` table; each distinct
review gets its most likely language, and the English reviews (plus those
with no letters at all, which cannot be told apart and are kept) are written
as the filtered corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import language as LG
from ratecraft.session import output_folder
from ratecraft.sources.tables import read_table


def review_languages(spark: SparkSession, folder: str) -> DataFrame:
    """``(review_id, lang, is_english)`` for every distinct review."""
    profiles = LG.fit(read_table(spark, folder, "lang_sample"))
    docs = read_table(spark, folder, "review").select("review_id", "text").distinct()
    langs = LG.detect(profiles, docs, "review_id")
    return langs.select("review_id", "lang", F.coalesce(F.col("lang") == "en", F.lit(True)).alias("is_english"))


def filter_english_reviews(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every review's language; English reviews are written as the filtered corpus."""
    langs = review_languages(spark, folder)
    path = out_dir or output_folder(spark, "filter_english_reviews")
    langs.write.parquet(f"{path}/languages")
    stored = spark.read.parquet(f"{path}/languages")
    review = read_table(spark, folder, "review").distinct()
    english = review.join(stored.where("is_english").select("review_id"), "review_id", "left_semi")
    english.write.parquet(f"{path}/english_reviews")
    return stored


def sample_language_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled samples whose detected language equals their label (self-check of the profiles)."""
    samples = read_table(spark, folder, "lang_sample")
    profiles = LG.fit(samples)
    labelled = samples.select("sample_id", "text", LG.normalized_label("lang").alias("label")) \
        .where(F.col("label").isNotNull())
    pred = LG.detect(profiles, labelled, "sample_id").join(labelled.select("sample_id", "label"), "sample_id")
    return pred.agg(F.count_if(F.col("lang") == F.col("label")).alias("correct"), F.count("*").alias("total")) \
        .withColumn("accuracy", F.col("correct") / F.col("total"))
