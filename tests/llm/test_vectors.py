"""Vector links equal brute force over all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ratecraft.llm import vector_join
from ratecraft.llm.vector_join import ProductCode, similar_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, id string, node string, copies string"


def made_up(seed=3, dims=24):
    """Clusters of several widths, copies and odd rows."""
    rng = np.random.default_rng(seed)
    rows = []
    for size, noise in ((1, 0), (1, 0), (60, 0.02), (40, 0.035), (30, 0.05), (12, 0), (50, 0.2)):
        centre = rng.standard_normal(dims)
        rows += [(centre + noise * rng.standard_normal(dims)) * rng.uniform(0.1, 9) ** (noise > 0) for _ in range(size)]
    rows = [(k, k % 2, [float(np.float32(x)) for x in v]) for k, v in enumerate(rows)]
    odd = [None, [], [0.0] * dims, [float("nan")] * dims, [float("inf")] * dims, [None] + [1.0] * (dims - 1), [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + k, 0, v) for k, v in enumerate(odd)] + [(2000 + k, None, rows[5][2]) for k in range(2)]
    return rows + [rows[9]]


def brute_force(rows, threshold):
    usable = [k for k, (_, label, v) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {k: set() for k in range(len(rows))}
    for a in usable:
        for b in usable:
            if a != b and rows[a][1] == rows[b][1] and len(rows[a][2]) == len(rows[b][2]):
                x, y = np.array(rows[a][2]), np.array(rows[b][2])
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                    links[a].add(b)
    least = {}
    for k in links:
        seen, left = {k}, [k]
        while left:
            new = links[left.pop()] - seen
            seen |= new
            left += new
        least[k] = min(rows[j][0] for j in seen)
    return sorted((rows[k][0], len(links[k]), least[k], least[k] == rows[k][0]) for k in links)


def test_links_equal_brute_force(spark, monkeypatch):
    rows = made_up()
    frame = spark.createDataFrame([(*r, "x", "n", "c") for r in rows], SCHEMA)
    for group in (2048, 7):  # small groups are compared in blocks
        monkeypatch.setattr(vector_join, "GROUP", group)
        assert sorted(tuple(r) for r in similar_vectors(frame).collect()) == brute_force(rows, 0.98)


def test_no_vectors_and_no_ids(spark):
    assert not similar_vectors(spark.createDataFrame([], SCHEMA)).collect()
    rows = spark.createDataFrame([(None, 1, [1.0, 2.0]), (None, 1, [1.0, 2.0]), (4, 1, [1.0, 2.0])], "vec_id long, label int, embedding array<double>")
    assert sorted(map(tuple, similar_vectors(rows).collect()), key=str) == [(4, 0, 4, True), (None, 0, None, True), (None, 0, None, True)]


def test_decoding_finds_every_close_direction():
    code = ProductCode(20, 4000)
    vectors = np.random.default_rng(1).standard_normal((30, 20))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    grid = np.stack(np.meshgrid(*[np.arange(len(w)) for w in code.words], indexing="ij"), -1).reshape(-1, len(code.words))
    directions = np.concatenate([w[grid[:, k]] for k, w in enumerate(code.words)], 1)
    close = vectors @ code.rotation @ directions.T
    expected = set(zip(*[x.tolist() for x in np.nonzero(close >= close.max(1, keepdims=True) - 0.1)]))
    assert set(zip(*[x.tolist() for x in code.decode(vectors, 0.1)])) == expected


def test_pairs_at_the_threshold_share_a_direction():
    rng = np.random.default_rng(5)
    x, y = rng.standard_normal((2, 4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y = 0.98 * x + np.sqrt(1 - 0.98 ** 2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    code = ProductCode(64, 1e7)
    margin = vector_join.WIDTH * np.sqrt(2 - 2 * 0.98) / 8
    found = [set(zip(*[a.tolist() for a in code.decode(v, margin)])) for v in (x, y)]
    assert len({k for k, _ in found[0] & found[1]}) >= 3998
