"""Splits, the star-balanced sample and positional slices.

None of these gathers a large group into one task:

* the weighted split is a column expression on the hashed id;
* the exact split finds its cut point from bucket counts of the hash (at most
  65,536 numbers per level), then becomes a column expression;
* the balanced sample finds each star's cut-off length from a (stars, length)
  histogram and ranks only the rows tied at that length.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions import labels as L

_LEVEL_BITS = 16
#: Slices in which rows tied at a cut-off length are ranked first.
_TIE_SLICES = 64


def weighted_split(ids: DataFrame, fractions=(0.8, 0.999)) -> DataFrame:
    """``(review_id, train_fraction, u, is_test)`` for each distinct id and share."""
    base = ids.select("review_id").distinct().withColumn("u", L.split_u("review_id"))
    shares = F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("train_fraction")
    out = base.select("review_id", shares, "u")
    return out.withColumn("is_test", F.col("u") >= F.col("train_fraction"))


def exact_test_count(n: int, test_share: float) -> int:
    """ceil(test_share * n) in exact decimal arithmetic (0.3 * 10 is 3, not 4)."""
    return int(ceil(Fraction(str(test_share)) * n))


def _cumulative_pick(counts: list[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Given (key, count) pairs and a 1-based rank, the key holding that rank and the rank within it."""
    seen = 0
    for key, count in sorted(counts):
        if seen + count >= rank:
            return key, rank - seen
        seen += count
    raise ValueError("rank beyond the data")


def exact_split_condition(ids: DataFrame, test_share: float, seed: int = L.SPLIT_SEED) -> Column:
    """A column that is true for exactly ceil(test_share * N) of the distinct ids.

    Ids are ordered by (hash, id); the last ceil(test_share * N) are test rows.
    The cut point is found without sorting the data: counts of the top 16 bits
    of the hash locate the bucket of the cut, counts of the full hash inside
    that bucket locate its value, and ids sharing that value are ordered
    directly. Each step collects at most 65,536 counts. The result is a
    literal comparison, applied to any DataFrame with ``review_id``.
    """
    keyed = ids.select("review_id").distinct().select("review_id", L.hash32("review_id", seed).alias("h")).cache()
    try:
        top = keyed.groupBy((F.col("h") / (1 << _LEVEL_BITS)).cast("bigint").alias("b")).count().collect()
        n = sum(r["count"] for r in top)
        n_train = n - exact_test_count(n, test_share)
        h = L.hash32("review_id", seed)
        if n_train <= 0:
            return F.lit(True)
        if n_train >= n:
            return F.lit(False)
        bucket, rank1 = _cumulative_pick([(r["b"], r["count"]) for r in top], n_train)
        inner = (keyed.where((F.col("h") / (1 << _LEVEL_BITS)).cast("bigint") == bucket)
                 .groupBy("h").count().collect())
        value, rank2 = _cumulative_pick([(r["h"], r["count"]) for r in inner], rank1)
        last_id = (keyed.where(F.col("h") == value).select("review_id").orderBy("review_id")
                   .offset(rank2 - 1).limit(1).collect()[0]["review_id"])
    finally:
        keyed.unpersist()
    return (h > F.lit(value)) | ((h == F.lit(value)) & (F.col("review_id") > F.lit(last_id)))


def exact_split(ids: DataFrame, test_share: float = 0.3) -> DataFrame:
    """``(review_id, is_test)`` with exactly ceil(test_share * N) test rows."""
    cond = exact_split_condition(ids, test_share)
    return ids.select("review_id").distinct().select("review_id", cond.alias("is_test"))


def smallest_per_group(df: DataFrame, group: str, length: str, key: str, n: int) -> DataFrame:
    """Keep the ``n`` rows with the smallest (length, key) in each group; smaller groups stay whole.

    A (group, length) histogram with a running sum gives each group's cut-off
    length; rows below it are kept outright, and only rows at the cut-off are
    ranked by key. The per-group cut table has one row per group.
    """
    hist = df.groupBy(group, length).agg(F.count("*").alias("_c"))
    running = Window.partitionBy(group).orderBy(length).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(running))
    cut = (hist.where((F.col("_cum") - F.col("_c") < n) & (F.col("_cum") >= n))
           .select(group, F.col(length).alias("_cut_len"), (F.lit(n) - (F.col("_cum") - F.col("_c"))).alias("_need")))
    tagged = df.join(F.broadcast(cut), group, "left")
    below = tagged.where(F.col("_cut_len").isNull() | (F.col(length) < F.col("_cut_len")))
    at_cut = tagged.where(F.col(length) == F.col("_cut_len"))
    # Ranked in slices first, so that of many tied rows at most n a slice reach the group's task.
    slices = Window.partitionBy(group, F.pmod(F.xxhash64(key), F.lit(_TIE_SLICES))).orderBy(key)
    ahead = at_cut.withColumn("_rn", F.row_number().over(slices)).where(F.col("_rn") <= n)
    ranked = ahead.withColumn("_rn", F.row_number().over(Window.partitionBy(group).orderBy(key)))
    tied = ranked.where(F.col("_rn") <= F.col("_need")).drop("_rn")
    return below.unionByName(tied).drop("_cut_len", "_need")


def top_per_group(df: DataFrame, group: str, order: list[Column], n: int, place: str = "place") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(place, F.row_number().over(w)).where(F.col(place) <= n)


def slice_positions(df: DataFrame, order: list[Column], start: int, stop: int) -> DataFrame:
    """Rows at positions ``start``..``stop`` inclusive (from 0) under ``order``.

    Runs as a top-(stop + 1) per partition followed by an offset, never a full
    sort into one task.
    """
    count = stop - start + 1
    taken = df.orderBy(*order).offset(start).limit(count)
    w = Window.orderBy(*order)
    return taken.withColumn("position", (F.row_number().over(w) - 1 + start).cast("bigint"))
