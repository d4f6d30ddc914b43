"""Accuracy of predictions and the ranking of models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def accuracy(predictions: DataFrame, keys: list[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """``(*keys, correct, total, accuracy)``; accuracy is null when there are no rows."""
    return (predictions.groupBy(*keys)
            .agg(F.count_if(F.col(label) == F.col(predicted)).cast("bigint").alias("correct"),
                 F.count("*").cast("bigint").alias("total"))
            .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total"))))


def rank_models(results: DataFrame, within: str = "classes", model: str = "model") -> DataFrame:
    """Rank rows within ``within`` by accuracy descending, ties by model ascending.

    ``results`` has one row per (model, classes): a handful of rows.
    """
    w = Window.partitionBy(within).orderBy(F.col("accuracy").desc_nulls_last(), F.col(model).asc())
    return results.withColumn("rank", F.row_number().over(w).cast("int"))
