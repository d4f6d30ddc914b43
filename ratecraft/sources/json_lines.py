"""JSON objects read with a declared schema, and dumps with one object a line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: str, schema: T.StructType) -> Column:
    """The text's JSON object with the fields of ``schema``; null if the text isn't exactly one object.

    Missing keys and values of another type are null, other keys are ignored.
    """
    # Within brackets, text after the object makes the list longer or breaks it.
    found = F.from_json(F.concat(F.lit("["), F.col(text), F.lit("]")), T.ArrayType(schema), _STRICT)
    return F.when(F.col(text).rlike(r"^\s*\{") & (F.size(found) == 1), found[0])


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every line of a dump as ``line`` and ``record``, which is null if the line isn't a JSON object.

    The text files may be compressed. A bad line changes no other row.
    """
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return lines.withColumn("record", json_object("line", schema))
