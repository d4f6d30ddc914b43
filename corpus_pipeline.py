"""Cleans and packs a document corpus for language-model training.

STAGES lists the steps in order. Each takes (spark, docs, folder) and returns a
DataFrame, which is written and read again as the next step's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.llm import stages
from ratecraft.llm.tables import read, stored

STAGES = [
    ("drop toxic documents", stages.drop_toxic),
    ("drop exact copies", stages.drop_exact_copies),
    ("drop near copies", stages.drop_near_copies),
    ("mask personal data", stages.mask_personal_data),
    ("pack into sequences", stages.pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents in ``folder``; returns the packed pieces."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
