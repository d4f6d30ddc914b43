"""Packing tokenised documents into fixed windows by multiway number partitioning."""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.tables import read
from ratecraft.llm.tokens import encoder
from ratecraft.session import ship_package

#: Pieces partitioned together. Bounds a task's memory; each such group wastes half a window on average.
GROUP_PIECES = 1024


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Karmarkar-Karp multiway differencing: the window of each piece, with near-equal sums.

    Starts from one partial partition per piece. The two partitions with the
    largest imbalance are merged, the fullest windows of one with the emptiest
    of the other, until one partition is left.
    """
    n = len(sizes)
    parent = np.arange(n)
    heap = []
    for k, size in enumerate(sizes):
        sums, member = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[-1], member[-1] = size, k
        heap.append((-int(size), k, sums, member))
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        _, order, sums_a, member_a = heapq.heappop(heap)
        _, _, sums_b, member_b = heapq.heappop(heap)
        sums, other = sums_a + sums_b[::-1], member_b[::-1]
        both = (member_a >= 0) & (other >= 0)
        if both.any():
            joined.append((member_a[both], other[both]))
        member = np.maximum(member_a, other)
        member[both] = member_a[both]
        by_sum = np.argsort(sums, kind="stable")
        sums, member = sums[by_sum], member[by_sum]
        sums -= sums[0]
        heapq.heappush(heap, (-int(sums[-1]), order, sums, member))
    # Later joins link the heads of earlier ones, so heads resolve from the last join backwards.
    for head, tail in joined:
        parent[tail] = head
    for _, tail in reversed(joined):
        parent[tail] = parent[parent[tail]]
    return np.unique(parent, return_inverse=True)[1]


def balanced_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece; one window more is tried whenever one would exceed ``capacity``."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        window = differencing(sizes, windows)
        if np.bincount(window, sizes).max() <= capacity:
            return window
        windows += 1


class _Packer:
    """Places the pieces of one task; full windows at once, the rest group by group."""

    COLUMNS = ("doc", "start", "length", "crc", "doc_tokens", "sequence_id", "offset")

    def __init__(self, task: int, window: int, piece: int) -> None:
        self.window, self.piece, self.next = window, piece, task << 40
        self.waiting: list[tuple] = []

    def add(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        n, data = len(ids), memoryview(ids.astype("<u4").tobytes())
        full = n - n % self.window
        for start in range(0, full, self.window):
            yield doc, start, self.window, zlib.crc32(data[4 * start:4 * (start + self.window)]), n, self.next, 0
            self.next += 1
        for start in range(full, n, self.piece):
            end = min(start + self.piece, n)
            self.waiting.append((doc, start, end - start, zlib.crc32(data[4 * start:4 * end]), n))
        if len(self.waiting) >= GROUP_PIECES:
            yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        if not self.waiting:
            return
        sizes = np.array([p[2] for p in self.waiting])
        window = balanced_windows(sizes, self.window)
        filled = np.zeros(window.max() + 1, np.int64)
        for piece, k, size in zip(self.waiting, window.tolist(), sizes.tolist()):
            yield *piece, self.next + k, int(filled[k])
            filled[k] += size
        self.next += len(filled)
        self.waiting = []


def pack(docs: DataFrame, tokenizer_file: str, window: int = 1024, piece: int = 256, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every whole text, followed by ``end_id``, into sequences of at most ``window`` tokens.

    Whole windows of a document become sequences of their own. What is left is
    cut into pieces of at most ``piece`` tokens, and near-equal windows are
    formed from groups of pieces. Each task packs its own documents, so nothing
    is shuffled; a repeated task gives the same sequences.

    One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset. Null and empty texts have the single token ``end_id``; repeated rows
    are packed each; an empty table gives no rows; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(TaskContext.get().partitionId(), window, piece)
        types = [pa.int64()] * 6

        def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [kind, *types])], list(packer.COLUMNS))

        kind = pa.int64()
        for batch in batches:
            kind = batch.column(0).type
            for first, offsets, ids in encoder(tokenizer_file).encode(batch.column(1)):
                keys = batch.column(0).slice(first, len(offsets) - 1).to_pylist()
                rows = [row for k, key in enumerate(keys)
                        for row in packer.add(key, np.append(ids[offsets[k]:offsets[k + 1]], np.int32(end_id)))]
                yield table(rows, kind)
        yield table(list(packer.flush()), kind)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    packed = source.mapInArrow(run, f"doc {kind}, start long, length long, crc long, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnsRenamed({"doc": id_col, "crc": "ids_crc32"})


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read(spark, folder, "documents"), tokenizer_file)
