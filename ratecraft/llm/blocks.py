"""Helpers of tasks that compare the members of small groups with each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by ``keys``; a key may go on in the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if held and any(held[-1].column(k)[-1].as_py() != c[0] for k, c in zip(keys, columns)):
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        edges = [0, *new.tolist(), batch.num_rows]
        for start, end in zip(edges[:-2], edges[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)]).combine_chunks()
            held = []
        held.append(batch.slice(edges[-2]))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def ties(link: np.ndarray) -> np.ndarray:
    """For every member, the first one that it is connected to, from a symmetric matrix of links."""
    tied, before = np.arange(len(link)), None
    while before is None or (tied != before).any():  # each takes the least of its links' ties
        before = tied
        tied = np.minimum(tied, np.where(link, tied, len(link)).min(1))
        tied = tied[tied]
    return tied
