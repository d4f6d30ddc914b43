"""Encoding, decoding and packing equal the tokenizers library; toxicity is right on held-out rows."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratecraft.llm.packing import balanced_windows, pack
from ratecraft.llm.tokens import decode, encode
from ratecraft.llm.toxicity import BlockMaxIndex, document_toxicity
from ratecraft.llm.tables import read


@pytest.fixture(scope="session")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(docs, texts, tokenizer_file, name):
    library = Tokenizer.from_file(tokenizer_file(name))
    found = {r.doc_id: r.ids for r in encode(docs, tokenizer_file(name)).collect()}
    assert found == {k: library.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}


def test_decoded_text_equals_the_library(docs, no_docs, tokenizer_file):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in decode(encode(docs, path), path).collect():
        assert row.text == library.decode(row.ids, skip_special_tokens=False)
    assert not decode(encode(no_docs, path), path).collect()


def test_packed_pieces_hold_every_token_once(docs, no_docs, texts, tokenizer_file):
    path = tokenizer_file("byte_bpe_50k.json")
    library, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for row in pack(docs, path).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for k, text in texts.items():
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for row in sorted(pieces[k], key=lambda r: r.start):
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + row.length].tobytes()))
            at += row.length
        assert at == len(ids)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 1024
    assert not pack(no_docs, path).collect()


def test_windows_are_balanced():
    sizes = np.random.default_rng(1).integers(1, 257, 900)
    filled = np.bincount(balanced_windows(sizes, 1024), sizes)
    assert filled.max() <= 1024 and filled.mean() > 1000 and filled.max() - filled.min() < 40


def test_block_max_search_is_exact():
    rng = np.random.default_rng(2)
    dense = rng.integers(0, 4, (500, 30)) * (rng.random((500, 30)) < 0.2)
    dense[:, 0] += 1
    example, term = np.nonzero(dense)
    idf = rng.random(30) + 0.1
    index = BlockMaxIndex(example, term, dense[example, term], np.zeros(500), np.ones(500), np.arange(30, dtype=np.uint64), idf, 0.1)
    weights = np.where(dense > 0, (1 + np.log(np.maximum(dense, 1))) * idf, 0)
    weights /= np.sqrt((weights ** 2).sum(1, keepdims=True))
    doc, term = np.nonzero(dense[:20])
    norm = np.sqrt((np.where(dense > 0, (1 + np.log(np.maximum(dense, 1))) * idf, 0)[:20] ** 2).sum(1))
    cosine, near = index.nearest(doc, term, dense[doc, term], 15, norm)
    for k in range(20):
        expected = np.round(weights @ weights[k], 12)
        assert np.flatnonzero(near[k]).tolist() == sorted(np.lexsort((np.arange(500), -expected))[:15].tolist())
        assert np.allclose(cosine[k][near[k]], expected[near[k]])


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = {r.doc_id: r.toxic for r in read(spark, folder, "labels").collect()}
    rows = [(labels[r.doc_id], r.predicted) for r in document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert sum(a == b for a, b in rows) / len(rows) > 0.95
    assert sum(b for a, b in rows if a) / sum(a for a, _ in rows) > 0.8
