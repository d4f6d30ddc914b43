"""Reading the feed as a stream and keeping per-micro-batch outputs idempotent.

The feed is a folder (or glob) of Parquet files that grows as deliveries
arrive; the file stream source picks up new files in arrival order and
records its progress in the query's checkpoint, so a restarted query resumes
after the last committed micro-batch.

Every micro-batch writes its output below its own ``batch_id=<n>`` folder. A
batch's output depends only on the batches before it. Each attempt at writing
it has a folder of its own, and readers take one complete attempt (with a
``_SUCCESS`` marker) per batch. So a replayed batch writes nothing if its output
is complete, half-written files are never read, and nothing is deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratecraft.sources.tables import REVIEW_FEED_SCHEMA


def feed_table_source(folder: str) -> str:
    """The stream source for a folder's ``review_feed`` table, file or folder of parts.

    A file stream source needs a directory or a glob; the one-character class
    turns the table's path into a glob that matches exactly that path.
    """
    return f"{folder.rstrip('/')}/review_feed.parque[t]"


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``source`` as a streaming DataFrame with the declared feed schema."""
    reader = spark.readStream.schema(REVIEW_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_to_end(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything the source holds now, one micro-batch at a time, then stop.

    ``handle_batch(batch_df, batch_id)`` must be idempotent per batch id; the
    checkpoint records which batches were committed.
    """
    query = (stream.writeStream.foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows below ``table/batch_id=<n>`` unless a complete attempt is there."""
    write_once(df, f"{table}/batch_id={batch_id}")


def _fs_path(spark: SparkSession, path: str):
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def new_attempt(folder: str) -> str:
    """A folder below ``folder`` that no other attempt uses."""
    return f"{folder}/attempt={uuid.uuid4().hex}"


def below(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths below ``folder`` that match ``pattern``, in order."""
    literal = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, glob = _fs_path(spark, f"{literal}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or [])


def complete_attempts(spark: SparkSession, folder: str, between: str = "", marker: str = "_SUCCESS") -> list[str]:
    """Attempts that wrote their ``marker``, in order of their paths; ``between`` is a pattern of folders on the way."""
    return [path.removesuffix(f"/{marker}") for path in below(spark, folder, f"{between}attempt=*/{marker}")]


def batches(spark: SparkSession, table: str) -> dict[int, str]:
    """Batch ids written by :func:`write_batch`, each with the folder of one complete attempt."""
    found: dict[int, str] = {}
    for path in complete_attempts(spark, table, "batch_id=*/"):
        found.setdefault(int(path.rsplit("batch_id=", 1)[1].split("/")[0]), path)
    return found


def batch_folder(spark: SparkSession, table: str, batch_id: int) -> str | None:
    """The complete folder of one batch."""
    return next(iter(complete_attempts(spark, f"{table}/batch_id={batch_id}")), None)


def newest_batch(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """The complete folder of the last batch written, or of the last one before a batch."""
    if before is not None and (last := batch_folder(spark, table, before - 1)):
        return last  # ids are consecutive, so this is the usual case; nothing else is listed
    older = {k: path for k, path in batches(spark, table).items() if before is None or k < before}
    return older[max(older)] if older else None


def write_once(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` below ``folder`` unless a complete attempt is there; return the stored rows."""
    spark = df.sparkSession
    done = complete_attempts(spark, folder)
    path = done[0] if done else new_attempt(folder)
    if not done:
        df.write.parquet(path)
    return spark.read.parquet(path)


def read_batches(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows written by :func:`write_batch` (optionally of batches before ``before``).

    Returns an empty frame with ``schema`` when no batch has been written.
    """
    return _read([path for batch, path in batches(spark, table).items() if before is None or batch < before], spark, schema)


def _read(folders: list[str], spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


#: Batches after which a log's rows so far are written together again.
COMPACT_EVERY = 16


def write_log(df: DataFrame, log: str, batch_id: int) -> None:
    """Add a batch's rows to a log whose readers open few files, however many batches there were."""
    write_batch(df, f"{log}/new", batch_id)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        write_batch(read_log(df.sparkSession, log, df.schema, batch_id + 1), f"{log}/all", batch_id)


def read_log(spark: SparkSession, log: str, schema: T.StructType, before: int) -> DataFrame:
    """The log's rows of all batches before ``before``: the last joint file and the batches since."""
    last = before // COMPACT_EVERY * COMPACT_EVERY - 1
    for last in (last, last - COMPACT_EVERY):  # the newest may still have to be written
        joint = batch_folder(spark, f"{log}/all", last) if last >= 0 else None
        if joint or last < 0:
            since = [batch_folder(spark, f"{log}/new", k) for k in range(max(last, -1) + 1, before)]
            return _read([path for path in (joint, *since) if path], spark, schema)
    return read_batches(spark, f"{log}/new", schema, before)
