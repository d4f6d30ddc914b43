"""Manifest and fill-in-the-middle texts equal plain Python over the same rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ratecraft.llm.fill_in_middle import fill_in_middle, undo_fill_in_middle
from ratecraft.llm.merkle import folded, manifest, record_digest, siblings


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def infilled(k, text):
    """(n, form, prefix_chars, middle_chars, output) of one text."""
    text, digest = text or "", sha(f"1:{k}")
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_infilling_equals_slices_and_comes_back(spark, docs, texts, no_docs):
    # Made up for the test: marks, halves of marks, and text that mixes lengths of code points.
    rng = random.Random(4)
    more = {100 + k: "".join(rng.choice("<PSM>aé日😀") for _ in range(rng.randrange(12))) for k in range(900)}
    rows = docs.select("doc_id", "text", "lang").union(spark.createDataFrame([(k, t, "en") for k, t in more.items()], "doc_id long, text string, lang string"))
    got = undo_fill_in_middle(fill_in_middle(rows)).collect()
    assert len(got) == len(texts) + len(more)
    for r in got:
        text = (texts | more)[r.doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == infilled(r.doc_id, text)
        assert r.restored == (text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert not undo_fill_in_middle(fill_in_middle(no_docs)).collect()


def tree(digests):
    """The root of a list of digests, and the siblings of each as (before, after) per level."""
    paths, owners = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 16)
        for start in runs:
            run = digests[start:start + 16]
            for k in range(len(run)):
                for leaf in owners[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
        digests = [sha("".join(digests[s:s + 16])) for s in runs]
        owners = [sum(owners[s:s + 16], []) for s in runs]
    return digests[0], paths


@pytest.mark.parametrize("sizes", [[1], [16, 17], [1, 2, 300, 5000, 33], [3] * 40])
def test_manifest_equals_plain_trees(spark, sizes):
    rng = random.Random(sum(sizes))
    groups = {(None if g == 1 else f"s{'é' * (g % 3)}{g}"): rng.sample(range(10 ** 6), n) for g, n in enumerate(sizes)}
    rows = [(k, g, None if k % 7 == 0 else f"tèxt {k}", "clash") for g, ids in groups.items() for k in ids]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, leaf string")
    got = {(r.source, r.doc_id): r for r in manifest(frame, ["doc_id", "source", "text"], carry={"source": F.col("source")})
           .withColumn("back", folded("leaf", "proof")).withColumn("others", siblings("proof")).collect()}

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {(g, k): sha(field(k) + field(g) + field(t)) for k, g, t, _ in rows}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = {g: tree([leaves[g, k] for k in sorted(groups[g])]) for g in order}
    root, upper = tree([subtrees[g][0] for g in order])
    assert len(got) == len(rows)
    for at, g in enumerate(order):
        for k, path in zip(sorted(groups[g]), subtrees[g][1]):
            r = got[g, k]
            assert (r.leaf, r.subroot, r.root, r.back) == (leaves[g, k], subtrees[g][0], root, root)
            assert r.others == "".join(a + b for a, b in path + upper[at])


def test_manifest_of_odd_rows(spark, no_docs):
    assert not manifest(no_docs, ["doc_id", "text"]).collect()
    rows = spark.createDataFrame([(None, "a", "x"), (5, "a", "y"), (5, "a", "y"), (5, "a", "z"), (5, None, None)], "doc_id long, source string, text string")
    got = manifest(rows, ["doc_id", "text"]).withColumn("back", folded("leaf", "proof")).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1 and all(r.back == r.root for r in got)
    changed = manifest(rows, ["doc_id", "text"]).select(folded(record_digest("doc_id", F.lit("other")), "proof").alias("back"), "root").collect()
    assert all(r.back != r.root for r in changed)
