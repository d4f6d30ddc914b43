"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces.

Texts are cut before each run of white space. No pre-token of the supported
tokenizers crosses such a cut, so a text's ids are its parts' ids in order.
Each task keeps a table of the distinct parts it has met, encodes new ones once
with the ``tokenizers`` library, and looks ids up by position for all texts of
a batch at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.tables import read
from ratecraft.llm.words import words_of
from ratecraft.session import ship_package

#: Distinct parts a task keeps; the table starts anew beyond it. Bounds memory, changes no result.
TABLE_SIZE = 200_000

#: The split of byte-level vocabularies into pre-tokens.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_ENCODERS: dict[str, "PartEncoder"] = {}


def ranked_encoder(tokenizer):
    """A faster encoder with the same ids, or None where the vocabulary doesn't allow one.

    Byte-level vocabularies whose ids follow the order of their merges are rank
    tables, which ``tiktoken`` encodes several times faster.
    """
    import tiktoken

    spec = json.loads(tokenizer.to_str())
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not spec["normalizer"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if not plain or any(model["vocab"].get(a + b) != 256 + k for k, (a, b) in enumerate(merges)):
        return None
    # Byte-level vocabularies write printable Latin-1 bytes as they are, the others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


class PartEncoder:
    """Ids of whole text columns under one tokenizer file."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ranked = ranked_encoder(self.tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)  # where each known part's ids start, and the end
        self.ids = np.zeros(0, np.int32)
        self.joins_next = np.zeros(0, bool)  # ends with other white space, which belongs to the next run

    def _encode(self, texts: list[str]) -> list[list[int]]:
        if self.ranked and not any(s in t for s in self.special for t in texts):
            return list(map(self.ranked.encode_ordinary, texts))
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _rows_of(self, parts: list[str]) -> np.ndarray:
        if len(self.rows) > TABLE_SIZE or len(self.ids) > 8 * TABLE_SIZE:
            self._clear()
        new = [p for p in parts if p not in self.rows]
        if new:
            ids = self._encode(new)
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32, lengths.sum())])
            self.joins_next = np.concatenate([self.joins_next, np.fromiter((p[-1].isspace() for p in new), bool, len(new))])
        return np.fromiter(map(self.rows.__getitem__, parts), np.int64, len(parts))

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, offsets of each document's ids, ids) for slices of ``column``; nulls are empty."""
        for words in words_of(column, hashed=False):
            cut = np.zeros(len(words.text) + 1, bool)
            cut[words.ends] = cut[words.offsets] = True
            cuts = np.flatnonzero(cut) if len(words.text) else np.zeros(1, np.int64)
            parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(words.text))
            coded = parts.dictionary_encode()
            rows = self._rows_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
            lengths = self.starts[rows + 1] - self.starts[rows]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids = self.ids[np.repeat(self.starts[rows] - ends[:-1], lengths) + np.arange(ends[-1])]
            bounds = np.searchsorted(cuts, words.offsets)
            offsets = ends[bounds]
            # Other white space before a cut may form one pre-token with what follows: encode such texts whole.
            last = np.zeros(len(rows) + 1, bool)
            last[bounds[1:] - 1] = True
            whole = np.unique(np.searchsorted(bounds, np.flatnonzero(self.joins_next[rows] & ~last[:-1]), "right") - 1)
            if len(whole):
                ids, offsets = self._replace(words, ids, offsets, whole)
            yield words.first, offsets, ids

    def _replace(self, words, ids, offsets, whole):
        pieces = np.split(ids, offsets[1:-1])
        for k in whole:
            text = words.text[words.offsets[k]:words.offsets[k + 1]].tobytes().decode("utf-8", "replace")
            pieces[k] = np.array(self._encode([text])[0], np.int32)
        return np.concatenate(pieces), np.concatenate([[0], np.cumsum([len(p) for p in pieces])])


def encoder(path: str) -> PartEncoder:
    """The encoder of a tokenizer file, kept for the life of a Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PartEncoder(path)
    return _ENCODERS[path]


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: (id, ids array<int>).

    Equal to the library's encoding without added special tokens, truncation or
    padding; special tokens written out in a text are recognised as the library
    does. Null and empty texts give an empty array; repeated rows give repeated
    rows; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = encoder(tokenizer_file)
        for batch in batches:
            for first, offsets, ids in table.encode(batch.column(1)):
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(lists)), lists], ["id", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``text``, the decoded ids, special tokens included, to (id, ids array<int>).

    Each task looks the ids up in an array of the vocabulary's pieces and puts
    the pieces together in order, with one space between them, as the library
    does for tokenizers that define no decoder of their own. No ids give an
    empty text.
    """
    ship_package(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_file).tokenizer
        if tokenizer.decoder is not None:
            raise ValueError("this tokenizer has a decoder of its own; only vocabularies without one are joined here")
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        pieces = pa.array([tokenizer.id_to_token(i) for i in range(size)], pa.large_string())
        for batch in batches:
            for part in (batch.slice(k, 200) for k in range(0, len(batch), 200)):
                ids = part.column(1)
                lists = pa.LargeListArray.from_arrays(
                    pa.array(ids.offsets.to_numpy().astype(np.int64) - ids.offsets[0].as_py()), pieces.take(ids.flatten()))
                text = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, text], ["id", "ids", "text"])

    source = encoded.select(F.col(id_col).alias("id"), "ids")
    schema = f"id {source.schema['id'].dataType.simpleString()}, ids array<int>, text string"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def token_digests(spark, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded texts."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    both = decode(encode(read(spark, folder, "documents"), tokenizer_file), tokenizer_file)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
