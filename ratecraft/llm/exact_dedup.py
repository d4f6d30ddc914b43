"""Exact deduplication that stays balanced when one text makes up much of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.tables import SPACE, read


def copy_groups(docs: DataFrame, salts: int = 32, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row that stays for every text that differs when white space is left out.

    Texts are compared in full at each of three stages, next to their digest:
    within each task before anything is shuffled, within salted digest groups,
    and among the winners of the salts. A text that a third of all rows share
    therefore reaches the last stage as at most ``salts`` rows.

    One row per document: id, keep_id (the copy with the most characters, then
    the smallest id), group_size, kept, text_sha256. Null texts count as empty;
    all empty texts are equal. Rows that repeat both id and text share one
    verdict. Ids may have any type that can be ordered; null ids lose every tie. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.length(text).alias("n_chars"), F.regexp_replace(text, SPACE + "+", "").alias("plain"))
    # The second hash tells members apart should two texts ever share a digest.
    rows = rows.select("id", "n_chars", "plain", F.sha2("plain", 256).alias("digest"), F.xxhash64("plain").alias("check"))

    merged = ["digest", "check", "plain"]
    best = F.struct(-F.col("n_chars"), F.col("id").isNull(), "id").alias("best")
    combined = [F.min("best").alias("best"), F.sum("copies").alias("copies")]
    salted = (rows.select(*merged, best, F.lit(1).alias("copies"), F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"))
              .groupBy(*merged, "salt").agg(*combined))
    winners = salted.groupBy(*merged).agg(*combined).select(
        "digest", "check", F.col("best.id").alias("keep_id"), F.col("copies").alias("group_size"))

    return rows.select("id", "digest", "check").join(winners, ["digest", "check"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays, for all documents."""
    return copy_groups(read(spark, folder, "documents"))
