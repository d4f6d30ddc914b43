"""Exact k-nearest-neighbour rating on cleaned text, without pairing every row.

Distance between cleaned strings ``a`` and ``b``: when their lengths differ,
the larger length; otherwise the number of positions whose characters differ.
Neighbours are ordered by (distance, training length, training id).

For a query of length ``L`` every training row falls in one of three groups:

* same length: distance at most ``L``, computed character by character;
* shorter: distance exactly ``L``;
* longer: distance equal to its own length.

So, in neighbour order, the query sees: same-length rows closer than ``L``;
then shorter rows in (length, id) order; then same-length rows at ``L``; then
longer rows in (length, id) order. Shorter and longer rows therefore keep
their global (length, id) order, and only the first ``K`` training rows in
that order can ever be among a query's ``K`` nearest. The job:

1. finds the first ``K`` training rows by (length, id), which travel to every task;
2. brings queries and training rows of the same length together, queries first and
   rows by id, and streams the rows past the queries, which keep their ``K`` nearest.

Characters are compared 64 positions at a time, as bits. A length with many queries
is split into blocks of queries. A task holds one such block and the ids and labels,
not the texts, of the rows that passed. Where only a vote is wanted, neighbours never
leave the task. The cost that remains is quadratic only within a length, where
distances must be computed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import isqrt
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.session import materialize, ship_package

BLOCK_CHARS = 1 << 22  # about how much query text a task holds
ROW_CHARS = 1 << 21    # about how much training text is compared at once


def distance(a: Column, b: Column) -> Column:
    """The distance of two cleaned strings (see module docstring)."""
    la, lb = F.length(a), F.length(b)
    mismatches = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x != y), lambda m: m))
    return F.when(la != lb, F.greatest(la, lb)).otherwise(F.when(la == 0, F.lit(0)).otherwise(mismatches))


def sweep(n_rows: int) -> list[int]:
    """The seven neighbour counts ``floor(sqrt(N)) - 15 + 5j``, leaving out those below 1."""
    base = isqrt(n_rows) - 15
    return [base + 5 * j for j in range(7) if base + 5 * j >= 1]


def single_k(n_rows: int) -> int:
    """``max(1, floor(sqrt(N)) - 15)``, the count used to rate new reviews."""
    return max(1, isqrt(n_rows) - 15)


def largest_k(n_rows: int) -> int:
    return isqrt(n_rows) + 15


def first_rows(train: DataFrame, k: int) -> DataFrame:
    """``(gpos, train_id, tlen, labels...)``: the first ``k`` training rows by (length, id), stored for reuse.

    Every partition keeps its own first ``k`` rows before they are merged.
    """
    first = train.withColumn("tlen", F.length("ttext")).drop("ttext").orderBy("tlen", "train_id").limit(k)
    # At most k rows: numbering them in one ordered pass is bounded work.
    return materialize(first.withColumn("gpos", F.row_number().over(Window.orderBy("tlen", "train_id"))))


def _codes(texts: list[str], length: int) -> np.ndarray:
    """The characters of equally long texts as numbers, one row a text."""
    joined = "".join(texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32).reshape(len(texts), length)


def _bits(codes: np.ndarray, places: list[int]) -> np.ndarray:
    """``(place, text, word)``: the given binary places of all characters, 64 characters a word."""
    packed = np.zeros((len(places), len(codes), -(-codes.shape[1] // 64) * 8), np.uint8)
    for i, place in enumerate(places):
        found = np.packbits((codes & (1 << place)) != 0, axis=1)
        packed[i, :, :found.shape[1]] = found
    return packed.view(np.uint64)


def mismatches(queries: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """For each query, the number of positions at which each row differs from it."""
    length = queries.shape[1]
    kind = np.uint16 if length < 1 << 16 else np.uint32  # short numbers sort faster
    differing = 0
    if length:
        differing = int(np.bitwise_or.reduce(queries ^ queries[0, 0], axis=None) | np.bitwise_or.reduce(rows ^ queries[0, 0], axis=None))
    places = [i for i in range(32) if differing >> i & 1]
    if not places:
        yield from (np.zeros(len(rows), kind) for _ in queries)
        return
    asked = _bits(queries, places)
    against = np.ascontiguousarray(_bits(rows, places).transpose(0, 2, 1))
    for i in range(len(queries)):
        differs = against[0] ^ asked[0, i][:, None]
        for place in range(1, len(places)):
            differs |= against[place] ^ asked[place, i][:, None]
        yield np.bitwise_count(differs).sum(axis=0, dtype=kind)


def _nearest(length: int, pieces: Iterable[pd.DataFrame], k: int, labels: list[str], first: pd.DataFrame):
    """``(query ids, train ids, distances, labels)`` in neighbour order for each distinct query text of one length.

    ``pieces`` hold the queries, then the training rows of that length by id.
    """
    asked: dict[str, list] = {}
    codes = None
    ids, stars, passed = [first["train_id"].to_numpy()], [first[labels].to_numpy(float)], len(first)
    for piece in pieces:
        queries, rows = piece[~piece["is_row"]], piece[piece["is_row"]]
        for query_id, text in zip(queries["query_id"], queries["text"]):
            asked.setdefault(text, []).append(query_id)
        step = max(256, ROW_CHARS // (length + 64))
        for start in range(0, len(rows), step):
            some = rows.iloc[start:start + step]
            if codes is None:
                codes = _codes(list(asked), length)
                best = [(np.zeros(0, np.uint16), np.zeros(0, np.int32))] * len(asked)
            for i, distances in enumerate(mismatches(codes, _codes(list(some["text"]), length))):
                near, place = best[i]
                closer = np.flatnonzero(distances < near[-1]) if len(near) == k else np.arange(len(distances))
                near = np.concatenate([near, distances[closer]])
                # Rows come by id, so a stable order breaks ties by id.
                order = np.argsort(near, kind="stable")[:k]
                best[i] = near[order], np.concatenate([place, (closer + passed).astype(np.int32)])[order]
            ids.append(some["train_id"].to_numpy())
            stars.append(some[labels].to_numpy(float))
            passed += len(some)
    if codes is None:
        best = [(np.zeros(0, np.uint16), np.zeros(0, np.int32))] * len(asked)
    all_ids, all_stars = np.concatenate(ids), np.concatenate(stars)
    lengths = first["tlen"].to_numpy()
    below, upto = np.searchsorted(lengths, [length, length + 1])
    for query_ids, (near, place) in zip(asked.values(), best):
        closer = np.searchsorted(near, length)
        order = np.concatenate([place[:closer], np.arange(below), place[closer:], np.arange(upto, len(first))])[:k]
        distances = np.concatenate([near[:closer], np.full(below, length), near[closer:], lengths[upto:]])[:k]
        yield query_ids, all_ids[order], distances, all_stars[order]


def _by_length(batches: Iterable[pd.DataFrame]):
    """``(length, pieces)`` for each run of rows with the same length and block."""
    pieces = (found for batch in batches for found in batch.groupby(["length", "block"], sort=False))
    for (length, _), run in groupby(pieces, key=itemgetter(0)):
        yield int(length), (piece for _, piece in run)


def _together(queries: DataFrame, train: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """Queries and the training rows of their lengths, placed and sorted as :func:`_nearest` reads them."""
    spark = queries.sparkSession
    q = queries.withColumn("length", F.length("qtext"))
    # One row a length. Equal texts fall in the same block and are compared once.
    sizes = materialize(q.groupBy("length").agg(F.count_distinct(F.xxhash64("qtext")).alias("texts")).select(
        "length", F.ceil(F.col("texts") * (F.col("length") + 1000) / BLOCK_CHARS).cast("int").alias("blocks")))
    id_type, train_type = queries.schema["query_id"].dataType, train.schema["train_id"].dataType
    asked = q.join(F.broadcast(sizes), "length").select(
        "length", F.pmod(F.xxhash64("qtext"), "blocks").cast("int").alias("block"), F.lit(False).alias("is_row"), "query_id",
        F.lit(0).cast(train_type).alias("train_id"), F.col("qtext").alias("text"),
        *[F.lit(None).cast(train.schema[c].dataType).alias(c) for c in labels])
    rows = train.withColumn("length", F.length("ttext")).join(F.broadcast(sizes), "length").select(
        "length", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("is_row"),
        F.lit(0).cast(id_type).alias("query_id"), "train_id", F.col("ttext").alias("text"), *labels)
    # A fixed number of partitions: the work grows faster than the bytes by which they would be merged.
    return (asked.unionByName(rows).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "length", "block")
            .sortWithinPartitions("length", "block", "is_row", "train_id"))


def _first_table(train: DataFrame, k: int, first: DataFrame | None) -> pd.DataFrame:
    """:func:`first_rows`, at most ``k`` of them, as a table that travels with the tasks."""
    return (first_rows(train, k) if first is None else first).orderBy("gpos").toPandas()


def neighbours(queries: DataFrame, train: DataFrame, k: int, label_cols: tuple[str, ...] = ("label5",),
               first: DataFrame | None = None) -> DataFrame:
    """The ``k`` nearest training rows of every query.

    ``queries``: ``(query_id, qtext)``; ``train``: ``(train_id, ttext, *label_cols)``.
    ``first`` may hold the result of :func:`first_rows` for the same ``train`` and ``k``.
    Queries of equal text have equal neighbours and are compared once.
    Returns ``(query_id, rank, train_id, distance, *label_cols)``.
    """
    k, labels = max(int(k), 1), list(label_cols)
    table = _first_table(train.select("train_id", "ttext", *labels), k, first)
    ship_package(queries.sparkSession)

    def listed(batches):
        for length, pieces in _by_length(batches):
            for query_ids, ids, distances, stars in _nearest(length, pieces, k, labels, table):
                found = pd.DataFrame({"rank": np.arange(1, len(ids) + 1), "train_id": ids, "distance": distances.astype(np.int32)})
                for i, name in enumerate(labels):
                    found[name] = stars[:, i]
                for query_id in query_ids:
                    yield found.assign(query_id=query_id)

    types = {**{f.name: f.dataType.simpleString() for f in train.schema}, "query_id": queries.schema["query_id"].dataType.simpleString()}
    schema = ", ".join([f"query_id {types['query_id']}", "rank int", f"train_id {types['train_id']}", "distance int",
                        *[f"{c} {types[c]}" for c in labels]])
    return _together(queries, train, label_cols).mapInPandas(listed, schema)


def majority(labels: np.ndarray, ks: list[int]) -> list[int | None]:
    """The most frequent label among the first ``k``, for each ``k``; a tied vote goes to the tied label that comes first.

    Labels are small whole numbers; missing ones (NaN) take a place but have no vote.
    """
    voting = np.flatnonzero(~np.isnan(labels))
    values = labels[voting].astype(np.int64)
    winners = []
    for k in ks:
        some = values[:np.searchsorted(voting, k)]
        counts = np.bincount(some)
        winners.append(int(some[np.argmax((counts == counts.max())[some])]) if len(some) else None)
    return winners


def predictions(queries: DataFrame, train: DataFrame, ks: list[int], label_cols: tuple[str, ...] = ("label5",),
                first: DataFrame | None = None) -> DataFrame:
    """``(query_id, k, *label_cols)``: the vote of each query's ``k`` nearest training rows, for every ``k``.

    Equals :func:`vote` over :func:`neighbours`, but each query's neighbours are counted
    where they are found. A label is null if no neighbour has one. ``first`` may hold
    the result of :func:`first_rows` for the largest ``k``.
    """
    largest, labels = max(ks), list(label_cols)
    table = _first_table(train.select("train_id", "ttext", *labels), largest, first)
    ship_package(queries.sparkSession)

    def voted(batches):
        for length, pieces in _by_length(batches):
            asked, winners = [], [[] for _ in labels]
            for query_ids, _, _, stars in _nearest(length, pieces, largest, labels, table):
                asked += query_ids
                for i, found in enumerate(winners):
                    found += majority(stars[:, i], ks) * len(query_ids)
            yield pd.DataFrame({"query_id": np.repeat(np.array(asked), len(ks)), "k": np.tile(ks, len(asked))}
                               | {c: pd.array(found, "Int32") for c, found in zip(labels, winners)})

    schema = ", ".join([f"query_id {queries.schema['query_id'].dataType.simpleString()}", "k int", *[f"{c} int" for c in labels]])
    return _together(queries, train, label_cols).mapInPandas(voted, schema)


def vote(neighbour_rows: DataFrame, ks: list[int], label: str) -> DataFrame:
    """``(query_id, k, predicted)``: majority label among ranks <= k.

    A tied vote goes to the tied label whose best neighbour ranks first.
    """
    kk = F.array(*[F.lit(int(x)) for x in ks])
    rows = neighbour_rows.select("query_id", "rank", F.col(label).alias("_label"),
                                 F.explode(F.filter(kk, lambda x: x >= F.col("rank"))).alias("k"))
    tally = rows.groupBy("query_id", "k", "_label").agg(F.count("*").alias("votes"), F.min("rank").alias("best"))
    return (tally.groupBy("query_id", "k")
            .agg(F.max_by("_label", F.struct(F.col("votes"), -F.col("best"))).alias("predicted")))
