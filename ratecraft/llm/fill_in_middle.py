"""Fill-in-the-middle training texts, built and undone by moving bytes of many texts at once.

A text is cut into prefix, middle and suffix, and its middle moved to the end behind
marks. Every byte of a part moves by the same distance, so the distances at the cuts
of a whole batch, summed up along its bytes, give each byte its new place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.tables import read
from ratecraft.llm.words import SLICE_BYTES, string_buffers
from ratecraft.session import ship_package

#: Marks before prefix, suffix and middle. A text that holds one stays plain.
PREFIX, SUFFIX, MIDDLE = range(3)
MARKS = np.array([b"<P>", b"<S>", b"<M>"], "S3").view(np.uint8).reshape(3, 3)
#: Parts of a text in their order of each form.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

#: Shares in a hundred: texts left plain, and others whose suffix comes first.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows whose texts make up a bounded number of bytes (or one row), with the texts' offsets and bytes."""
    offsets, data = string_buffers(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first), offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def _texts(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def find_marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, mark, position) of every mark that lies inside one text."""
    at = np.flatnonzero(data[:-2] == MARKS[0, 0])
    at = at[data[at + 2] == MARKS[0, 2]]
    which = (data[at + 1][:, None] == MARKS[:, 1]) @ np.arange(1, 4) - 1
    at, which = at[which >= 0], which[which >= 0]
    text = np.searchsorted(offsets, at, "right") - 1
    inside = at + 3 <= offsets[text + 1]
    return text[inside], which[inside], at[inside]


def places(starts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` bytes belongs, if the bytes from ``starts[k]`` on go to ``targets[k]`` on.

    ``starts`` ascend. Parts may be empty.
    """
    moved = targets - starts
    step = np.ones(size + 1, np.int64)
    step[0] = 0
    np.add.at(step, starts, np.diff(moved, prepend=0))
    return np.cumsum(step)[:size]


def _layout(begins: np.ndarray, lengths: np.ndarray, suffix_first: np.ndarray) -> np.ndarray:
    """Start of each part (text x part) in outputs that begin at ``begins``."""
    prefix, middle, suffix = lengths.T
    at = np.empty_like(lengths)
    at[:, 0] = begins + 3 + np.where(suffix_first, suffix + 3, 0)
    at[:, 2] = begins + 3 + np.where(suffix_first, 0, prefix + 3)
    at[:, 1] = begins + 9 + prefix + suffix
    return at


def rearranged(offsets: np.ndarray, data: np.ndarray, cuts: np.ndarray, plain: np.ndarray, suffix_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of the outputs; ``cuts`` holds each text's two cuts as positions in ``data``."""
    starts = np.column_stack([offsets[:-1], cuts])
    lengths = np.diff(np.column_stack([starts, offsets[1:]]), axis=1)
    out = np.zeros(len(offsets), np.int64)
    np.cumsum(np.diff(offsets) + np.where(plain, 0, 9), out=out[1:])
    at = _layout(out[:-1], lengths, suffix_first)
    at[plain] = out[:-1][plain, None] + starts[plain] - starts[plain, :1]
    moved = np.empty(out[-1], np.uint8)
    moved[places(starts.ravel(), at.ravel(), len(data))] = data
    for part, mark in ((0, PREFIX), (2, SUFFIX), (1, MIDDLE)):
        moved[at[~plain, part][:, None] + np.arange(-3, 0)] = MARKS[mark]
    return out, moved


def restored(offsets: np.ndarray, data: np.ndarray, plain: np.ndarray, suffix_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of the texts that ``rearranged`` was given, from its outputs and their forms."""
    text, mark, at = find_marks(data, offsets)
    of = np.tile(offsets[:-1, None], 3)  # start of each part; plain texts are all prefix
    ends = np.column_stack([offsets[1:], of[:, 1:]])
    formed = ~plain[text]
    column = np.array([0, 2, 1])[mark]
    of[text[formed], column[formed]] = at[formed] + 3
    ends[~plain, 0] = np.where(suffix_first, of[:, 1], of[:, 2])[~plain] - 3
    ends[~plain, 2] = np.where(suffix_first, of[:, 0], of[:, 1])[~plain] - 3
    ends[~plain, 1] = offsets[1:][~plain]
    lengths = ends - of
    back = np.zeros(len(offsets), np.int64)
    np.cumsum(lengths.sum(1), out=back[1:])
    starts = back[:-1, None] + np.cumsum(lengths, 1) - lengths
    return back, data[places(starts.ravel(), of.ravel(), int(back[-1]))]


def _mapped(rows: DataFrame, change: Callable, text: str, schema: str) -> DataFrame:
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, text):
                yield change(*part)
    return rows.mapInArrow(run, schema)


def fill_in_middle(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Move the middle of every text behind its suffix.

    One row per document: id, n (code points), form, prefix_chars, middle_chars and
    ``output``. The cuts fall between code points; they and the form depend only on
    the seed and the id, so a rerun gives the same outputs. The form is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` (unchanged, no cuts):
    texts that are empty or hold a mark, and a share of the others. Null texts count
    as empty, a null id as an empty one. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), digest.alias("digest"))
    rows = rows.select("id", "text", *[F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)])

    def change(part: pa.RecordBatch, offsets: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
        h1, h2, h3, h4 = (part.column(f"h{k}").to_numpy() for k in range(1, 5))
        first_bytes = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # of each code point
        chars = np.searchsorted(first_bytes, offsets)
        n = np.diff(chars)
        a, b = h1 % (n + 1), h2 % (n + 1)
        cuts = np.column_stack([np.minimum(a, b), np.maximum(a, b)])
        plain = (n == 0) | (h3 % 100 >= 100 - PLAIN_SHARE)
        plain[find_marks(data, offsets)[0]] = True
        suffix_first = h4 % 100 < SUFFIX_FIRST_SHARE
        out = rearranged(offsets, data, first_bytes[chars[:-1, None] + cuts], plain, suffix_first)
        form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
        return pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(n), pa.array(form), pa.array(cuts[:, 0], mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), _texts(*out)],
            ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = rows.schema["id"].dataType.simpleString()
    return _mapped(rows, change, "text", f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string").withColumnRenamed("id", id_col)


def undo_fill_in_middle(rows: DataFrame) -> DataFrame:
    """Add ``restored``, the original text, to rows with ``form`` and ``output``; null outputs give empty texts."""
    def change(part: pa.RecordBatch, offsets: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
        form = part.column("form").to_numpy(zero_copy_only=False)
        texts = _texts(*restored(offsets, data, (form != "psm") & (form != "spm"), form == "spm"))
        return pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "restored"])

    rows = rows.drop("restored")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return _mapped(rows, change, "output", f"{columns}, restored string")


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of all documents' outputs, and of the texts restored from them."""
    return undo_fill_in_middle(fill_in_middle(read(spark, folder, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
