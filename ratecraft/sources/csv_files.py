"""Headed CSV files that round-trip free text exactly.

Review text carries commas, quotes, line breaks (``\\n``, ``\\r\\n``), a final
backslash and outer spaces, and the empty string must stay distinct from null.
The options below make a written file read back unchanged:

* quotes are escaped by doubling them (RFC 4180), so a backslash is plain text;
* leading and trailing white space is never trimmed;
* null is written as an unquoted empty field and ``''`` as ``""``; the reader's
  null token is a string no text contains, so only the unquoted empty field
  reads back as null;
* the reader runs in multi-line mode so quoted line breaks stay inside a field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

_NEVER_IN_TEXT = "\u0000null\u0000"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NEVER_IN_TEXT,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              partition_by: list[str] | None = None) -> None:
    """Write ``df`` as headed CSV under ``path`` (a folder of part files).

    A DataFrame sorted with ``orderBy`` keeps its order across part files.
    """
    writer = df.write.mode(mode).options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             options: dict[str, str] | None = None) -> DataFrame:
    """Read headed CSV written by :func:`write_csv` with a declared schema."""
    opts = dict(READ_OPTIONS)
    opts.update(options or {})
    return spark.read.schema(schema).options(**opts).csv(path)


def read_extract_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read three-field extracts (id, text, stars) from ``city=<name>`` folders below ``path``.

    Rows with fewer or more than three fields are dropped, and so are repeated
    header lines (a row whose third field is ``stars``), as happens when
    extracts are concatenated.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in ("review_id", "text", "stars", "city")])
    df = read_csv(spark, path, schema, {"mode": "DROPMALFORMED", "basePath": path})
    return df.where(~df["stars"].eqNullSafe("stars"))


def read_labelled_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a written corpus (header ``text, stars``) as ``(text, stars)``.

    The rating is the first character of the stars field read as a digit, so
    ``4`` and ``4.0`` both give 4 and anything else gives null; a missing text
    reads as ``''``.
    """
    from pyspark.sql import functions as F

    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("stars", T.StringType())])
    rows = read_csv(spark, path, schema)
    first = F.substring(F.col("stars"), 1, 1)
    return rows.select(F.coalesce(F.col("text"), F.lit("")).alias("text"),
                       F.when(first.isin("1", "2", "3", "4", "5"), first.cast("int")).alias("stars"))
