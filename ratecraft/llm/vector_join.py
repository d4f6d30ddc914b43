"""Near-duplicate vectors, found by spherical-cap filters and verified by exact cosine.

Filters are the directions of a structured random product code: a direction takes
one of a few random codewords in each block of a vector's coordinates, so a short
list of codewords spans a vast number of directions. A vector is decoded to all
directions that lie nearly as close to it as its closest one. Similar vectors share
some of them, others hardly ever do, so only vectors that share one are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.blocks import sorted_groups, ties
from ratecraft.llm.components import connected_components
from ratecraft.llm.tables import read, stored
from ratecraft.session import ship_package

#: Blocks that the coordinates are cut into.
BLOCKS = 4
#: Directions per compared vector. The more there are, the fewer unlike vectors share one.
SPREAD = 1000
#: Width of the cap of chosen directions, as a multiple of the noise between two vectors at the threshold.
#: In trials on random pairs exactly at the threshold, 3 of 90,000 shared no direction; closer pairs share more.
WIDTH = 1.25
#: Vectors compared with each other in one step. Larger groups are cut into blocks, and pairs of blocks compared.
GROUP = 2048


class ProductCode:
    """Random directions that are every combination of one codeword per block."""

    def __init__(self, dims: int, directions: float) -> None:
        rng = np.random.default_rng(dims)
        blocks = min(BLOCKS, dims)
        # Few coordinates can't tell many codewords apart.
        words = max(1, min(math.ceil(directions ** (1 / blocks)), 2 ** (dims // blocks // 2)))
        #: Spreads vectors that have most of their length in a few coordinates.
        self.rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        self.cuts = np.linspace(0, dims, blocks + 1).astype(int)
        self.words = []
        for a, b in zip(self.cuts[:-1], self.cuts[1:]):
            block = rng.standard_normal((words, b - a))
            self.words.append(block / np.linalg.norm(block, axis=1, keepdims=True) / math.sqrt(blocks))

    def decode(self, vectors: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector, direction) for every direction at most ``margin`` less close than the closest one."""
        x = vectors @ self.rotation
        close = [x[:, a:b] @ words.T for a, b, words in zip(self.cuts[:-1], self.cuts[1:], self.words)]
        best = np.array([c.max(1) for c in close])
        rest = best.sum(0) - np.cumsum(best, 0)  # the most that later blocks can add
        least = best.sum(0) - margin - 1e-12
        vector, direction, total = np.arange(len(x)), np.zeros(len(x), np.int64), np.zeros(len(x))
        for block, left in zip(close, rest):
            sums = total[:, None] + block[vector]
            row, word = np.nonzero(sums >= (least - left)[vector][:, None])
            vector, direction, total = vector[row], direction[row] * block.shape[1] + word, sums[row, word]
        return vector, direction


@lru_cache(maxsize=4)
def product_code(dims: int, directions: float) -> ProductCode:
    return ProductCode(dims, directions)


def unit_vectors(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of unit length in double precision, from a list column of vectors with ``dims`` numbers."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    x = x / np.abs(x).max(1, keepdims=True)  # keeps squares within range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _decoded(directions: float, threshold: float):
    """Maps (node, label, dims, embedding) to one row per chosen direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("dims").to_numpy()
            for dims in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == dims))
                code = product_code(dims, directions)
                margin = WIDTH * math.sqrt(2 - 2 * threshold) / math.sqrt(dims)
                step = max(1, (1 << 17) // len(code.words[0]))
                for at in range(0, rows.num_rows, step):
                    part = rows.slice(at, step)
                    vector, direction = code.decode(unit_vectors(part.column("embedding"), dims), margin)
                    of = part.take(pa.array(vector))
                    yield pa.RecordBatch.from_arrays([of.column(k) for k in ("node", "label", "dims")] + [pa.array(direction)],
                                                     ["node", "label", "dims", "direction"])
    return run


def _compared_before(leaders: pa.ListArray, leader: int) -> np.ndarray:
    """Whether two vectors also share a group with a smaller leader, for every pair."""
    row = np.repeat(np.arange(len(leaders)), np.diff(leaders.offsets.to_numpy()))
    values = leaders.flatten().to_numpy()
    row, values = row[values < leader], values[values < leader]
    names, column, count = np.unique(values, return_inverse=True, return_counts=True)
    common = count[column] > 1
    held = np.zeros((len(leaders), len(names)), np.float32)
    held[row[common], column[common]] = 1
    return held @ held.T > 0


def _linked(threshold: float):
    """Maps rows sorted by group to (node, links not counted in another group, node it is tied to)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["leader", "low", "high"]):
            if group.num_rows < 2:
                continue
            take = lambda name: group.column(name).chunk(0)
            x = unit_vectors(take("embedding"), take("dims")[0].as_py())
            block, nodes = take("block").to_numpy(), take("node").to_numpy()
            link = x @ x.T >= threshold
            np.fill_diagonal(link, False)
            if take("low")[0] != take("high")[0]:
                link &= block[:, None] != block
            if not link.any():
                continue
            counted = link & ~_compared_before(take("leaders"), take("leader")[0].as_py())
            some = link.any(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[some]), pa.array((counted @ take("copies").to_numpy())[some]), pa.array(nodes[ties(link)][some])], ["node", "n", "tied"])
    return run


def similar_vectors(rows: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", label_col: str = "label",
                    vector_col: str = "embedding") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    One row per input row: id, n_links (other rows linked directly), component_id
    (the smallest id that links lead to, its own included) and kept (whether that
    is its own id). A row links with nothing if its id, label or vector is null, or
    if its vector is empty, all zeros, or holds a null, NaN or infinity; vectors of
    different lengths aren't compared. Rows with equal vectors and labels are
    compared once and counted as often as they occur. Other columns are ignored.

    Every pair found is verified in double precision. A pair is missed only if it
    shares no direction (see ``WIDTH``). Counting links takes a look at each pair
    of unequal vectors in a dense group; it is spread over tasks in blocks of
    ``GROUP`` vectors.
    """
    ship_package(rows.sparkSession)
    number = lambda v: v.cast("double")
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda v: number(v) != 0)
              & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(number(v)) & (F.abs(number(v)) < float("inf"))))
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding"))
    # Two hashes of 64 bits name a vector wherever it need not be moved itself.
    rows = rows.select("*", F.coalesce(usable, F.lit(False)).alias("usable"), F.xxhash64("embedding").alias("h1"),
                       F.xxhash64(F.lit(1), "embedding").alias("h2"))

    key = ["label", "h1", "h2"]
    distinct = (rows.filter("usable").groupBy(*key)
                .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    distinct = stored(distinct.select("*", F.size("embedding").alias("dims"), F.monotonically_increasing_id().alias("node")), "distinct_vectors")
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 1

    label = distinct.schema["label"].dataType.simpleString()
    decoded = (distinct.select("node", "label", "dims", "embedding")
               .mapInArrow(_decoded(SPREAD * most, threshold), f"node long, label {label}, dims int, direction bigint")
               .repartition("label", "dims", "direction"))  # one shuffle for both uses
    # The least node of those that share a direction leads them. Groups with one leader are one group,
    # so a vector that shares dozens of directions with the same others is sent to few places.
    shared = decoded.groupBy("label", "dims", "direction").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    members = stored(decoded.join(shared.filter("leader != last"), ["label", "dims", "direction"]).select("leader", "node").distinct(), "vector_groups")

    blocks = members.groupBy("leader").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("blocks"))
    places = members.join(blocks, "leader").groupBy("node").agg(F.collect_list(F.struct("leader", "blocks")).alias("places"))
    block = F.pmod(F.xxhash64("node"), F.col("place.blocks")).cast("int")
    sent = (distinct.select("node", "copies", "dims", "embedding").join(places, "node")
            .select("*", F.col("places.leader").alias("leaders"), F.explode("places").alias("place"))
            .select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)).alias("other"))
            .select(F.col("place.leader").alias("leader"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "node", "copies", "dims", "leaders", "embedding"))
    group = ["leader", "low", "high"]
    links = stored(sent.repartition(*group).sortWithinPartitions(*group).mapInArrow(_linked(threshold), "node long, n long, tied long"), "vector_links")

    component = connected_components(links.select(F.col("node").alias("a"), F.col("tied").alias("b")))
    named = distinct.select("node", "id").join(component, "node")
    least = named.groupBy("component").agg(F.min("id").alias("least"))
    known = (distinct.select(*key, "node", "id", "copies")
             .join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
             .join(named.join(least, "component").select("node", "least"), "node", "left")
             .select(*key, F.lit(True).alias("usable"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("least", "id").alias("component_id")))
    return (rows.select("id", *key, "usable").join(known, [*key, "usable"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all embeddings of equal label with a cosine of at least 0.98."""
    return similar_vectors(read(spark, folder, "embeddings"))
