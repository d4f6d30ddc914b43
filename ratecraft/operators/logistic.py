"""One-vs-rest logistic regression by fixed full-batch gradient ascent.

For each label ``c`` a coefficient vector starts at zero and takes
``steps`` updates ``beta += rate * sum_i x_i (y_i - sigmoid(beta . x_i))``,
where ``x = [1, tfidf weights]`` and ``y = [label = c]``. There is no penalty
and no early stop.

Each review is one row with its feature places and weights as two arrays.
For training, reviews are packed once into blocks of some thousands, whose
numbers lie together, so a step reads few long rows instead of every review's.
A step is one distributed aggregate: each partition computes the margins of
its reviews against the current coefficients (at most labels x (vocabulary + 1)
numbers, shipped with the task) and sums residual-weighted features with
NumPy; a map-side-combined aggregate adds the partials. Only the summed
gradient (the same bounded size) returns to the driver, so the plan never
grows with the number of steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.operators.naive_bayes import SCORE_DIGITS

STEPS = 10
RATE = 0.001


def feature_rows(features: DataFrame, ids: DataFrame, id_col: str = "review_id") -> DataFrame:
    """``(id, places, weights)`` for every id, with empty arrays for reviews without features."""
    packed = (features.groupBy(id_col)
              .agg(F.array_sort(F.collect_list(F.struct("place", "weight"))).alias("_f")))
    rows = ids.select(id_col).distinct().join(packed, id_col, "left")
    empty = F.array().cast("array<struct<place:int,weight:double>>")
    f = F.coalesce(F.col("_f"), empty)
    return rows.select(id_col, F.transform(f, lambda s: s["place"]).alias("places"),
                       F.transform(f, lambda s: s["weight"]).alias("weights"))


@dataclass
class LogisticModel:
    """Coefficients per (classes, label): index 0 is the intercept, index p the term at place p."""

    labels: list[tuple[int, int]]
    beta: np.ndarray  # shape (len(labels), n_features + 1)

    def table(self, spark: SparkSession, vocabulary: DataFrame) -> DataFrame:
        """``(classes, label, term, beta)``; term is null for the intercept."""
        rows = []
        for i, (c, lab) in enumerate(self.labels):
            for p in range(self.beta.shape[1]):
                rows.append((c, lab, p, float(self.beta[i, p])))
        schema = "classes int, label int, place int, beta double"
        coef = spark.createDataFrame(rows, schema)
        names = vocabulary.select("place", "term")
        return (coef.join(F.broadcast(names), "place", "left")
                .select("classes", "label", "term", "beta"))


def _beta_table(spark: SparkSession, labels, beta: np.ndarray) -> DataFrame:
    rows = [(c, lab, [float(x) for x in beta[i]]) for i, (c, lab) in enumerate(labels)]
    return spark.createDataFrame(rows, "classes int, label int, beta array<double>")


def _margin(beta_col: str = "beta"):
    pairs = F.arrays_zip(F.col("places").alias("p"), F.col("weights").alias("w"))
    return F.aggregate(pairs, F.element_at(F.col(beta_col), 1),
                       lambda acc, x: acc + F.element_at(F.col(beta_col), x["p"] + 1) * x["w"])


def design(rows: DataFrame, labelled: DataFrame, id_col: str = "review_id") -> DataFrame:
    """``(classes, label, places, weights)``: one row per labelled training review and class count."""
    return rows.join(labelled.select(id_col, "classes", "label"), id_col).select(
        "classes", "label", "places", "weights")


def _entries(places: pa.ListArray, weights: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, place, weight)`` of every feature of a batch of reviews."""
    return (pc.list_parent_indices(places).to_numpy(), places.flatten().to_numpy(), weights.flatten().to_numpy())


#: The arrays of a block of reviews: class count and label by review; review, place and weight by feature.
BLOCK_TYPES = {"classes": np.int32, "label": np.int32, "row": np.int32, "place": np.int32, "weight": np.float64}


def blocks(design_rows: DataFrame) -> DataFrame:
    """The reviews of :func:`design` in blocks, one row each, with the arrays of ``BLOCK_TYPES`` as binary columns."""
    def packed(batches):
        for batch in batches:
            labels = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            arrays = [*labels, *_entries(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([pa.array([x.astype(kind).tobytes()], pa.binary()) for x, kind in zip(arrays, BLOCK_TYPES.values())],
                                             list(BLOCK_TYPES))

    return design_rows.select("classes", "label", "places", "weights").mapInArrow(packed, ", ".join(f"{c} binary" for c in BLOCK_TYPES))


def gradient(design_rows: DataFrame, labels, beta: np.ndarray, n_features: int) -> np.ndarray:
    """Full-batch gradient of the log-likelihood for every label at ``beta``; ``design_rows`` comes from :func:`design`."""
    return _block_gradient(blocks(design_rows), labels, beta)


def _block_gradient(packed: DataFrame, labels, beta: np.ndarray) -> np.ndarray:
    """:func:`gradient` over :func:`blocks`.

    Each partition computes its partial gradient for all labels at once with
    NumPy (margins and residual-weighted feature sums as ``bincount`` over the
    sparse places), emitting one row of ``labels x (vocabulary + 1)``
    numbers per label. A map-side-combined aggregate sums the partials
    per (label, place), so only the bounded summed gradient reaches the
    driver however many partitions there are.
    """
    b = np.array(beta, dtype=float)
    label_classes = np.array([c for c, _ in labels])
    label_values = np.array([lab for _, lab in labels])
    n_labels, width = b.shape
    not_intercept = (np.arange(width) > 0).astype(float)

    def partial(batches):
        g = np.zeros((n_labels, width))
        for block in (block for batch in batches for block in batch.to_pylist()):
            classes, label, row, p, w = (np.frombuffer(block[c], kind) for c, kind in BLOCK_TYPES.items())
            for c in np.unique(classes):
                mine = classes[row] == c
                rows, places, weights = row[mine], p[mine], w[mine]
                for j in np.flatnonzero(label_classes == c):
                    m = b[j, 0] + np.bincount(rows, weights * b[j, places], len(classes))
                    with np.errstate(over="ignore"):
                        r = np.where(classes == c, (label == label_values[j]) - 1.0 / (1.0 + np.exp(-m)), 0.0)
                    g[j, 0] += r.sum()
                    g[j] += np.bincount(places, weights * r[rows], width) * not_intercept
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_labels, dtype=np.int32)), pa.array(list(g), pa.list_(pa.float64()))], ["j", "g"])

    parts = packed.mapInArrow(partial, "j int, g array<double>")
    grad = np.zeros((n_labels, width))
    sums = (parts.select("j", F.posexplode("g").alias("pos", "v"))
            .groupBy("j", "pos").agg(F.sum("v").alias("v")).collect())
    for r in sums:
        grad[r["j"], r["pos"]] = r["v"]
    return grad


def fit(design_rows: DataFrame, labels, n_features: int, steps: int = STEPS,
        rate: float = RATE, average: bool = False) -> LogisticModel:
    """Take ``steps`` full-batch ascent steps from zero for every label at once.

    ``design_rows`` is read once and kept as :func:`blocks` for the steps. With
    ``average`` the gradient is divided by the number of training rows of
    the class count, which keeps the step size independent of data size.
    """
    beta = np.zeros((len(labels), n_features + 1))
    scale = np.ones((len(labels), 1))
    if average:
        counts = {r["classes"]: r["count"] for r in design_rows.groupBy("classes").count().collect()}
        scale = np.array([[1.0 / max(counts.get(c, 1), 1)] for c, _ in labels])
    packed = blocks(design_rows).cache()
    for _ in range(steps):
        beta = beta + rate * scale * _block_gradient(packed, labels, beta)
    packed.unpersist()
    return LogisticModel(labels=list(labels), beta=beta)


def margins(model: LogisticModel, rows: DataFrame, spark: SparkSession, classes: int | None = None,
            id_col: str = "review_id") -> DataFrame:
    """``(id, classes, label, margin)`` for every row and label."""
    coef = _beta_table(spark, model.labels, model.beta)
    if classes is not None:
        coef = coef.where(F.col("classes") == classes)
    return _margins_by_key(rows, coef, id_col)


def _margins_by_key(rows: DataFrame, coef: DataFrame, id_col: str) -> DataFrame:
    keys = coef.select("classes", "label").collect()
    pairs = F.array(*[F.struct(F.lit(r["classes"]).alias("classes"), F.lit(r["label"]).alias("label")) for r in keys])
    expanded = rows.select(id_col, "places", "weights", F.explode(pairs).alias("_k")).select(
        id_col, "places", "weights", "_k.classes", "_k.label")
    return expanded.join(F.broadcast(coef), ["classes", "label"]).select(
        id_col, "classes", "label", _margin().alias("margin"))


def own_margins(model: LogisticModel, rows: DataFrame, id_col: str = "review_id") -> DataFrame:
    """``(id, classes, label, margin)`` of rows that name their model in ``classes``, for that model's labels."""
    coef = _beta_table(rows.sparkSession, model.labels, model.beta).withColumnRenamed("label", "_label")
    return rows.select(id_col, "classes", "places", "weights").join(coef, "classes").select(
        id_col, "classes", F.col("_label").alias("label"), _margin().alias("margin"))


def predict(margin_rows: DataFrame, id_col: str = "review_id") -> DataFrame:
    """``(id, classes, predicted)``: the largest margin rounded to 9 places, ties to the lowest label."""
    key = F.struct(F.round("margin", SCORE_DIGITS), -F.col("label"))
    return margin_rows.groupBy(id_col, "classes").agg(F.max_by("label", key).alias("predicted"))


def predictions(model: LogisticModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``(*keep, classes, predicted)`` for every row ``(*keep, places, weights)`` and class count.

    Equals :func:`predict` over :func:`margins`, but a review's margins are compared in its own row.
    """
    beta = model.beta

    def found(batches):
        for batch in batches:
            row, p, w = _entries(batch.column(len(keep)), batch.column(len(keep) + 1))
            m = np.stack([b[0] + np.bincount(row, w * b[p], batch.num_rows) for b in beta], axis=1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(m) + 1) * len(beta), pa.int32()), pa.array(m.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], lists], [*keep, "_m"])

    if not model.labels:
        return rows.select(*keep, F.lit(0).alias("classes"), F.lit(0).alias("predicted")).limit(0)
    best = []
    for c in sorted({c for c, _ in model.labels}):
        ranked = [F.struct(F.round(F.col("_m")[j], SCORE_DIGITS).alias("margin"), F.lit(-label).alias("label"))
                  for j, (classes, label) in enumerate(model.labels) if classes == c]
        best.append(F.struct(F.lit(c).alias("classes"), (-F.array_max(F.array(*ranked))["label"]).alias("predicted")))
    schema = T.StructType([*[rows.schema[c] for c in keep], T.StructField("_m", T.ArrayType(T.DoubleType()))])
    return rows.select(*keep, "places", "weights").mapInArrow(found, schema).select(*keep, F.explode(F.array(*best)).alias("_b")).select(*keep, "_b.*")
