"""Exact, near and passage deduplication equal brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ratecraft.llm import ngram_join
from ratecraft.llm.components import connected_components
from ratecraft.llm.exact_dedup import copy_groups
from ratecraft.llm.ngram_join import near_copies
from ratecraft.llm.substring_dedup import remove_repeats


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for k, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), k))
    expected = {(k, min(g)[1], len(g), k == min(g)[1]) for g in groups.values() for _, k in g}
    assert {tuple(r)[:4] for r in copy_groups(docs, salts=3).collect()} == expected


def test_exact_copies_count_repeated_rows(docs):
    rows = copy_groups(docs.filter("doc_id = 73").union(docs.filter("doc_id = 73"))).collect()
    assert [(r.doc_id, r.group_size, r.kept) for r in rows] == [(73, 2, True)] * 2


def linked(texts, n, percent):
    """Components of brute-force links."""
    sets = {}
    for k, text in texts.items():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        sets[k] = {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}
    component = {k: k for k in texts}
    for a in sorted(texts):
        for b in texts:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {(k, len(sets[k]), component[k]) for k in texts}


@pytest.mark.parametrize("n,percent,group", [(3, 90, 512), (5, 80, 512), (3, 90, 4), (5, 80, 2)])
def test_near_copies(monkeypatch, docs, texts, n, percent, group):
    monkeypatch.setattr(ngram_join, "GROUP", group)  # larger groups are compared in blocks
    assert {tuple(r) for r in near_copies(docs, n, percent / 100).collect()} == linked(texts, n, percent)


def test_components_of_a_long_path(spark):
    path = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).filter("a % 20 != 19")
    assert {tuple(r) for r in connected_components(path).collect()} == {(k, k // 20 * 20) for k in range(60)}


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for k in sorted(texts):
        words, gone = (texts[k] or "").encode().split(), Counter()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            gone.update(range(i, i + 20) if window in seen else ())
            seen.add(window)
        expected[k] = (b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone))
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(docs).collect()} == expected


def test_empty_tables(no_docs):
    assert not copy_groups(no_docs).collect() and not near_copies(no_docs).collect() and not remove_repeats(no_docs).collect()


def test_many_texts_on_one_template_and_around_the_threshold(spark, monkeypatch):
    # Made up for the test: 500 texts share 70 to 95 of 100 words with one template, some of them with each other.
    rng = random.Random(3)
    template = [f"w{k}" for k in range(100)]
    texts = {}
    for k in range(500):
        text = list(template)
        start, n = rng.choice([0, 40, 95]), rng.choice([1, 3, 5, 30])
        text[start:start + n] = [f"n{rng.randrange(4)}x{k % 25}_{j}" for j in range(n)]
        texts[k] = " ".join(text)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = linked(texts, 3, 90)
    assert len({row[2] for row in expected}) > 5
    for group in (512, 40):  # small groups are compared in blocks
        monkeypatch.setattr(ngram_join, "GROUP", group)
        assert {tuple(r) for r in near_copies(frame, 3, 0.9).collect()} == expected
