"""Steps that clean a corpus of documents, each built on one operator.

Every step takes (spark, docs, folder), works on all documents it is given and,
but for the last, returns them with the same columns. ``folder`` holds the
labels that the toxicity step learns from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import exact_dedup, ngram_join, packing, personal_data, toxicity

#: Documents that score at least this are dropped as toxic.
TOXIC_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below ``TOXIC_SCORE``."""
    names = [f"_own_{name}" if name in ("score", "evidence") else name for name in docs.columns]
    scored = toxicity.score_toxicity(docs.toDF(*names), toxicity.fitted_index(spark, folder, docs))
    return scored.filter(F.col("score") < TOXIC_SCORE).select(*names).toDF(*docs.columns)


def _named_rows(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a digest of id and text: an id alone may stand for several texts."""
    name = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(":"), F.coalesce("text", F.lit("")))
    return docs.withColumn("_row", F.unhex(F.sha2(name, 256)))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(dropped.select("row._row"), "_row", "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every text, and one of rows that repeat both id and text."""
    rows = _named_rows(docs)
    copies = exact_dedup.copy_groups(rows.select(F.struct("doc_id", "_row").alias("row"), "text"), id_col="row")
    return _without(rows, copies.filter("not kept")).dropDuplicates(["_row"]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group linked by 5-word shingles at a Jaccard index of 0.8."""
    rows = _named_rows(docs)
    copies = ngram_join.near_copies(rows.select(F.struct("doc_id", "_row").alias("row"), "text"), id_col="row")
    return _without(rows, copies.filter("component_id != row")).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data replaced by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of at most 1024 tokens; the tokenizer lies in the folder TOKENIZER_DIR names."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
