"""A table with one row per key that micro-batches update in place, as Parquet files in hash buckets.

A batch rewrites only the buckets its keys fall into. Which folder holds each bucket
now is written last, under the batch's id. So readers see whole batches only, a
replayed batch changes nothing, and a lost or stopped run leaves the table as it was.
Folders of replaced buckets stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.streaming.batches import batch_folder, below, new_attempt, newest_batch, write_batch

_BUCKET = "_bucket"


class BucketedTable:
    """The table below ``path``; ``buckets`` is fixed by the first batch that is written."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = 16) -> None:
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path, schema, key, buckets

    def _index(self, before: int | None = None) -> tuple[int, dict[int, str]]:
        """Number of buckets and the folder of each bucket that has rows, after all batches or those before one."""
        stored = newest_batch(self.spark, f"{self.path}/index", before)
        if stored is None:
            return self.buckets, {}
        rows = self.spark.read.parquet(stored).collect()  # one per bucket
        return rows[0]["buckets"], {r["bucket"]: r["folder"] for r in rows if r["folder"]}

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int")

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All rows, after the last complete batch."""
        return self._read(list(self._index()[1].values()))

    def written(self, batch_id: int) -> bool:
        return batch_folder(self.spark, f"{self.path}/index", batch_id) is not None

    def rewritten(self, batch_id: int) -> tuple[list[int], DataFrame]:
        """The buckets that a batch rewrote, and their rows with ``bucket``."""
        count, folders = self._index(batch_id + 1)
        new = {k: path for k, path in folders.items() if f"/batch_id={batch_id}/" in path}
        return list(new), self._read(list(new.values())).withColumn("bucket", self._bucket(count))

    def merge(self, changes: DataFrame, batch_id: int, rank: list[str | Column]) -> None:
        """Add rows; of those with equal key, present ones included, the row of highest ``rank`` stays.

        Equal rows count once. ``changes`` may repeat keys, but a key repeated very often should be reduced first.
        """
        if self.written(batch_id):
            return
        count, folders = self._index(batch_id)
        touched = {r[0] for r in changes.select(self._bucket(count)).distinct().collect()} if folders else set()  # one value a bucket
        present = self._read([path for k, path in folders.items() if k in touched])
        others = [name for name in self.schema.names if name != self.key]
        # Dealt out by bucket once; grouping and writing both keep to that.
        rows = present.unionByName(changes.select(*self.schema.names)).withColumn(_BUCKET, self._bucket(count)).repartition(_BUCKET)
        newest = rows.groupBy(_BUCKET, self.key).agg(F.max_by(F.struct(*others), F.struct(*rank)).alias("_newest"))
        target = new_attempt(f"{self.path}/rows/batch_id={batch_id}")
        newest.select(self.key, "_newest.*", _BUCKET).write.partitionBy(_BUCKET).parquet(target)
        folders = {k: path for k, path in folders.items() if k not in touched} | {
            int(path.rsplit("=", 1)[1]): path for path in below(self.spark, target, f"{_BUCKET}=*")}
        index = [(count, k, folders.get(k)) for k in range(count)]
        write_batch(self.spark.createDataFrame(index, "buckets int, bucket int, folder string").coalesce(1), f"{self.path}/index", batch_id)
