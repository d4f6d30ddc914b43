"""Removal of repeated passages, found by recompression.

Texts are rewritten in rounds: runs of one symbol, and then pairs of adjacent
symbols, get a new name that depends on them alone. Equal passages therefore
get equal symbols inside, wherever they stand. Symbols that occur more than
once reveal the passages to compare; everything else is left out early.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.tables import read, stored
from ratecraft.llm.words import Words, mix, run_hashes, window_starts, words_of
from ratecraft.session import ship_package

#: Rounds of pair naming. More give longer symbols, which must still fit into a window.
ROUNDS = 3


def symbols_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one word of the stretch that fixes each high-level symbol.

    A symbol's existence depends on no word outside its stretch, so a passage
    that holds the stretch holds the symbol. At a document's edge the stretch
    reaches beyond the edge, where no passage does.
    """
    doc = np.repeat(np.arange(words.n_docs), np.diff(words.bounds))
    n = len(doc)
    # Runs of one word become one symbol; the words around a run end it.
    first = np.flatnonzero((np.diff(words.hashes, prepend=0) != 0) | (np.diff(doc, prepend=-1) != 0))
    ends = np.append(first[1:], n)
    name, doc = mix(words.hashes[first] + (ends - first).astype(np.uint64)), doc[first]
    low, high = first - 1, ends + 1
    for k in range(ROUNDS):
        # Half of all names may only start a pair, the other half only end one.
        opens = (mix(name + np.uint64(k + 1)) & np.uint64(1)).astype(bool)
        same = doc[1:] == doc[:-1]
        pair = np.append(opens[:-1] & ~opens[1:] & same, False)
        # Whether a symbol is paired depends on the neighbour that it could pair with.
        right = np.append(np.where(same, high[1:], high[:-1] + 1), high[-1:] + 1)
        left = np.append(low[:1] - 1, np.where(same, low[:-1], low[1:] - 1))
        low, high = np.where(opens, low, left), np.where(opens, right, high)
        name = np.where(pair, mix(name * np.uint64(3) + np.append(name[1:], np.uint64(0))), name)
        stays = ~np.append(False, pair[:-1])
        name, doc, low, high = name[stays], doc[stays], low[stays], high[stays]
    return low, high


def anchors_of(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, region, first window, last window) for stretches of windows of ``length`` words.

    Each window's key is the least name of a symbol whose stretch it holds, or
    of the whole window if it holds none: equal windows have equal keys.
    ``region`` names all words that the windows cover together.
    """
    windows = window_starts(words, length)
    if not len(windows):
        return (np.zeros(0, np.uint64),) * 2 + (windows,) * 2
    low, high = symbols_of(words)
    inside = (low >= 0) & (high <= len(words.starts))
    low, high = low[inside], high[inside]
    names = np.append(run_hashes(words.hashes, low, high), np.uint64(0))
    at, end = np.searchsorted(low, windows), np.searchsorted(high, windows + length, "right")
    chosen, least = np.full(len(windows), -1), np.full(len(windows), np.iinfo(np.uint64).max, np.uint64)
    for k in range(max(int((end - at).max(initial=0)), 0)):
        here = np.minimum(at + k, len(low))
        better = (at + k < end) & (names[here] < least)
        least[better], chosen[better] = names[here[better]], here[better]
    alone = chosen < 0
    least[alone] = run_hashes(words.hashes, windows[alone], windows[alone] + length)
    chosen[alone] = -1 - windows[alone]
    starts = np.flatnonzero((np.diff(chosen, prepend=chosen[0] + 1) != 0) | (np.diff(windows, prepend=-9) != 1))
    first, last = windows[starts], windows[np.append(starts[1:], len(windows)) - 1]
    return least[starts], run_hashes(words.hashes, first, last + length), first, last


def _signed(names: np.ndarray) -> pa.Array:
    return pa.array(names.view(np.int64))


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """(id, first, last): starts of all windows whose words occur earlier, in ``docs`` (id, text)."""
    kind = docs.schema["id"].dataType.simpleString()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                key, region, first, last = anchors_of(words, length)
                doc = np.searchsorted(words.bounds, first, "right") - 1
                base = words.bounds[doc]
                yield pa.RecordBatch.from_arrays(
                    [_signed(key), _signed(region), batch.column(0).take(pa.array(words.first + doc)),
                     pa.array((first - base).astype(np.int32)), pa.array((last - base).astype(np.int32))],
                    ["key", "region", "id", "first", "last"])

    found = docs.mapInArrow(anchors, f"key long, region long, id {kind}, first int, last int")
    repeated = found.groupBy("key").count().filter("count > 1").select("key")
    found = stored(found.join(repeated, "key"), "repeated_symbols")

    # All windows of a region that occurs earlier are repeated. Where a key has several regions, which
    # overlap in part, the first of each is compared window by window.
    place = F.struct("id", "first").alias("place")
    regions = found.groupBy("key", "region").agg(F.min(place).alias("place"), F.max("last").alias("last"),
                                                 F.max(F.col("last") - F.col("first")).alias("more"))
    later = found.join(regions.select("key", "region", "place"), ["key", "region"]).filter(F.struct("id", "first") != F.col("place"))
    several = found.groupBy("key").agg(F.min("region").alias("a"), F.max("region").alias("b")).filter("a != b").select("key")
    partial = regions.join(several, "key").groupBy(F.col("place.id").alias("id")).agg(
        F.collect_list(F.struct("key", F.col("place.first").alias("first"), (F.col("place.first") + F.col("more")).alias("last"))).alias("spans"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, offsets = batch.column(2).flatten(), batch.column(2).offsets.to_numpy()
            offsets = offsets - offsets[0]
            key, low, high = (spans.field(k).to_numpy() for k in range(3))
            for words in words_of(batch.column(1)):
                a, b = offsets[words.first], offsets[words.first + words.n_docs]
                doc = np.repeat(np.arange(words.n_docs), np.diff(offsets[words.first:words.first + words.n_docs + 1]))
                sizes = high[a:b] - low[a:b] + 1
                start = np.repeat(low[a:b] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                doc = np.repeat(doc, sizes)
                at = start + words.bounds[doc]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(key[a:b], sizes)), _signed(run_hashes(words.hashes, at, at + length)),
                     batch.column(0).take(pa.array(words.first + doc)), pa.array(start.astype(np.int32))], ["key", "window", "id", "first"])

    single = docs.join(partial, "id").select("id", "text", "spans").mapInArrow(windows, f"key long, window long, id {kind}, first int")
    single = stored(single, "compared_windows")
    earliest = single.groupBy("key", "window").agg(F.min(place).alias("place"), F.count("*").alias("n")).filter("n > 1").drop("n")
    again = single.join(earliest, ["key", "window"]).filter(F.struct("id", "first") != F.col("place"))
    return later.select("id", "first", "last").union(again.select("id", "first", F.col("first").alias("last")))


def remove_repeats(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a window of ``length`` words which also starts earlier.

    Earlier means in a document with a smaller id, or before in the same
    document; the first occurrence stays whole. One row per document: id, text
    (the words left, joined by one space), n_words and n_removed.

    Null and empty texts, and texts of fewer than ``length`` words, lose
    nothing. Documents with a null id neither lose words nor count as earlier;
    rows that repeat an id and its text are one document and lose the same
    words. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    # A document has at most one span per window, so its list is bounded by its text.
    spans = repeated_windows(rows.filter(F.col("id").isNotNull()), length).groupBy("id").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                texts, counts, removed = [], [], []
                for text, spans in zip(part.column(1), part.column(2)):
                    words = (text.as_py() or "").encode().split()
                    counts.append(len(words))
                    if spans.is_valid:
                        edge = np.zeros(len(words) + 1, np.int64)
                        np.add.at(edge, spans.values.field(0).to_numpy(), 1)
                        np.add.at(edge, spans.values.field(1).to_numpy() + length, -1)
                        words = [words[k] for k in np.flatnonzero(np.cumsum(edge)[:-1] == 0)]
                    removed.append(counts[-1] - len(words))
                    texts.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                                 ["id", "text", "n_words", "n_removed"])

    left = rows.join(spans, "id", "left").select("id", "text", "spans")
    return left.mapInArrow(cut, f"id {kind}, text string, n_words long, n_removed long").withColumnsRenamed({"id": id_col, "text": text_col})


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents when repeated passages are removed."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
