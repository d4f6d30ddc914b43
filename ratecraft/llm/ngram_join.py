"""Similarity join of documents by the Jaccard index of their word n-grams.

Similar sets differ in so few n-grams that, cut into segments by hash, some segment is
untouched. So only documents that share a whole segment are compared. Their overlaps
are counted by vertical partitions: the global order of n-grams (by hash) is cut into
fragments, each fragment's partial overlaps are counted on their own, and summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.blocks import sorted_groups, ties
from ratecraft.llm.components import connected_components
from ratecraft.llm.tables import read, stored
from ratecraft.llm.words import Words, mix, run_hashes, window_starts, words_of
from ratecraft.session import ship_package

#: Cells of the table of sets and n-grams that is counted at once; bounds the width of a fragment.
FRAGMENT_CELLS = 1 << 21
#: Sets compared with each other in one step. Larger groups are cut into blocks.
GROUP = 512
#: Ratio between the bounds of neighbouring size classes; the sets of a class are cut alike.
CLASS_RATIO = 1.5
#: Highest chance that a pair at the threshold shares no whole segment.
MISS = 1e-9


class Sets:
    """Distinct n-gram hashes of a slice of documents, ordered by document and hash."""

    def __init__(self, words: Words, n: int) -> None:
        starts = window_starts(words, n)
        doc = np.searchsorted(words.bounds, starts, "right") - 1
        sizes = np.diff(words.bounds)
        short = np.flatnonzero((sizes > 0) & (sizes < n))  # their only n-gram is the whole text
        grams = run_hashes(words.hashes, np.append(starts, words.bounds[short]), np.append(starts + n, words.bounds[short + 1]))
        doc = np.append(doc, short)
        order = np.lexsort((grams, doc))
        grams, doc = grams[order], doc[order]
        new = np.append(True, (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1]))[:len(grams)]
        self.grams, self.doc = grams[new], doc[new]
        self.bounds = np.searchsorted(self.doc, np.arange(words.n_docs + 1))
        self.sizes = np.diff(self.bounds)
        total = np.append(np.uint64(0), np.cumsum(mix(self.grams)))
        #: Equal for equal sets.
        self.names = mix(total[self.bounds[1:]] - total[self.bounds[:-1]] + self.sizes.astype(np.uint64))

    def segments(self, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """(segment name, document) of every segment that is not empty, in all size classes it may share.

        A set is cut by its own class, and by the class above if sets there can still be similar to it.
        """
        own = size_class(self.sizes)
        above = size_class(np.floor(self.sizes / threshold + 1e-9))
        names, docs = [], []
        for classes, chosen in ((own, self.sizes > 0), (above, above > own)):
            cuts = segment_counts(threshold, int(classes.max(initial=0)))[classes]
            chosen = (chosen & (cuts > 0))[self.doc]  # where nothing may differ, equal sets share their name
            grams, doc = self.grams[chosen], self.doc[chosen]
            if not len(grams):
                continue
            fragment = (grams >> np.uint64(32)) * cuts[doc] >> np.uint64(32)
            first = np.flatnonzero(np.append(True, (fragment[1:] != fragment[:-1]) | (doc[1:] != doc[:-1])))
            content = np.add.reduceat(mix(grams), first)
            place = mix(fragment[first] * np.uint64(1 << 16) + classes[doc[first]].astype(np.uint64))
            names.append(mix(content + place))
            docs.append(doc[first])
        return (np.concatenate(names), np.concatenate(docs)) if names else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def size_class(sizes: np.ndarray) -> np.ndarray:
    """The least k with ``CLASS_RATIO ** k`` not under the size."""
    bounds = np.floor(CLASS_RATIO ** np.arange(80) + 1e-9)
    return np.searchsorted(bounds, sizes)


def segment_counts(threshold: float, last: int) -> np.ndarray:
    """For size classes 0 to ``last``, the fewest segments for which ``MISS`` holds; 0 where similar sets are equal.

    Hashes spread n-grams evenly over m fragments. If d n-grams differ and c are
    common, a pair shares no segment only if every common one falls into a
    fragment that a differing one touches. The chance is at most (d / m) ** c,
    and at most exp(-m * q ** d * (1 - q ** c)) with q = 1 - 1 / m.
    """
    counts = np.zeros(last + 1, np.uint64)
    for k in range(last + 1):
        d = np.floor(2 * np.floor(CLASS_RATIO ** k + 1e-9) * (1 - threshold) / (1 + threshold) + 1e-9)
        if d:
            c = d * threshold / (1 - threshold)
            enough = np.ceil(d * MISS ** (-1 / c))
            m = np.unique(np.geomspace(2, enough, 500).round())
            q = 1 - 1 / m
            fewer = m[m * q ** d * (1 - q ** c) >= -np.log(MISS)]
            counts[k] = min(enough, fewer.min(initial=enough))
    return counts


def _mapped(docs: DataFrame, columns, schema: str, n: int) -> DataFrame:
    """``columns(ids, sets)`` of every slice of (id, text)."""
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1), lower=True):
                yield pa.RecordBatch.from_arrays(columns(batch.column(0).slice(words.first, words.n_docs), Sets(words, n)), names)

    return docs.select("id", "text").mapInArrow(run, schema)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def shared_grams(sizes: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """How many n-grams each pair of sets has in common; ``grams`` holds one set after the other."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    names, place, count = np.unique(grams, return_inverse=True, return_counts=True)
    common = (count > 1)[place]
    owner, place = owner[common], (np.cumsum(count > 1) - 1)[place[common]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    width = max(1, FRAGMENT_CELLS // len(sizes))
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        part = slice(*np.searchsorted(place, [start, start + width]))
        fragment = np.zeros((len(sizes), width), np.float32)
        fragment[owner[part], place[part] - start] = 1
        shared += fragment @ fragment.T
    return shared.astype(np.int64)


def _linked(threshold: float):
    """Maps sets sorted by group to (a, b) that connect all similar sets of a group."""
    percent = round(threshold * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["leader", "low", "high"]):
            nodes, sizes = (group.column(name).to_numpy() for name in ("node", "size"))
            shared = shared_grams(sizes, group.column("grams").chunk(0).flatten().to_numpy())
            link = percent * (sizes[:, None] + sizes - shared) <= 100 * shared
            np.fill_diagonal(link, False)
            tied = ties(link)
            some = tied != np.arange(len(tied))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(nodes[tied][some])], ["a", "b"])
    return run


def _compared(sets: DataFrame, places: DataFrame, threshold: float) -> DataFrame:
    """Links among the sets of every place (leader, low, high), from (node, places)."""
    group = ["leader", "low", "high"]
    sent = sets.join(places, "node").select(F.explode("places").alias("place"), "node", "size", "grams").select("place.*", "node", "size", "grams")
    return stored(sent.repartition(*group).sortWithinPartitions(*group).mapInArrow(_linked(threshold), "a long, b long"), "similar_sets")


def _place(low: str, high: str) -> Column:
    return F.struct("leader", F.col(low).cast("int").alias("low"), F.col(high).cast("int").alias("high"))


def links_of_groups(sets: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """(a, b) links that connect all similar sets (node, size, grams) of every group (leader, node).

    A group is dealt into blocks. Each block is compared with itself and with the
    group's first block, which connects nearly all copies of one text, however many
    there are. Only sets outside the group's largest component are then compared with
    all others of the group; two sets of one component need no link of their own.
    """
    blocks = members.groupBy("leader").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("blocks"))
    members = stored(members.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("first", F.lit(0)), "set_blocks")
    with_first = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    places = (members.select("node", "leader", "first", F.explode(with_first).alias("at"))
              .groupBy("node").agg(F.collect_list(_place("first", "at")).alias("places")))
    links = _compared(sets, places, threshold)
    large = members.filter("blocks > 1")
    if large.isEmpty():
        return links

    component = connected_components(links)
    large = stored(large.join(component, "node", "left").withColumn("component", F.coalesce("component", "node")), "large_groups")
    sizes = large.groupBy("leader", "component").count()
    main = sizes.groupBy("leader").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    apart = large.join(main, "leader").filter("component != main").select("leader", "node", "blocks")
    rounds = apart.groupBy("leader").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("rounds"))
    apart = apart.join(rounds, "leader").withColumn("round", F.pmod(F.xxhash64("node"), "rounds").cast("int"))
    # Every block of the group meets every block of sets that lie apart.
    theirs = apart.select("node", "leader", "round", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    all_sets = large.join(rounds, "leader").select("node", "leader", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)).alias("round"), "block")
    places = theirs.unionByName(all_sets).groupBy("node").agg(F.collect_set(_place("round", "block")).alias("places"))
    return links.union(_compared(sets, places, threshold))


def near_copies(docs: DataFrame, words: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of distinct ``words``-grams have a Jaccard index of at least ``threshold``.

    A-Z count as a-z. A text with fewer words has its whole sequence as its only
    n-gram; null and empty texts have no words and are linked with nothing.

    One row per document: id, n_shingles (the size of its set) and
    component_id, the smallest id that links lead to, its own included. Equal
    sets are compared once, so many copies cost no more than one. Documents
    with a null id are left alone; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    known = stored(_mapped(rows, lambda ids, s: [ids, _signed(s.names), pa.array(s.sizes)], f"id {kind}, node long, size long", words), "set_names")
    classes = stored(known.filter("size > 0 and id is not null").groupBy("node").agg(F.min("id").alias("id"), F.max("size").alias("size")), "set_classes")

    seen: set[int] = set()  # every task has its own; equal sets are cut once in each

    def segments(ids: pa.Array, s: Sets) -> list[pa.Array]:
        new = np.array([not (name in seen or seen.add(name)) for name in s.names.tolist()], bool)
        names, doc = s.segments(threshold)
        names, doc = names[new[doc]], doc[new[doc]]
        return [_signed(names), _signed(s.names[doc])]

    def whole(ids: pa.Array, s: Sets) -> list[pa.Array]:
        return [_signed(s.names), pa.array(s.sizes), pa.ListArray.from_arrays(pa.array(s.bounds.astype(np.int32)), _signed(s.grams))]

    found = _mapped(rows.filter(F.col("id").isNotNull()), segments, "bucket long, node long", words).repartition("bucket")  # one shuffle for both uses
    # The least set of a segment leads its group; groups with one leader are one group.
    shared = found.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last")).filter("leader != last")
    members = stored(found.join(shared, "bucket").select("leader", "node").distinct(), "set_groups")
    compared = classes.join(members.select("node").distinct(), "node").select("id")
    sets = stored(_mapped(rows.join(compared, "id"), whole, "node long, size long, grams array<long>", words).dropDuplicates(["node"]), "compared_sets")
    edges = links_of_groups(sets, members, threshold)
    component = connected_components(edges)
    least = classes.join(component, "node").groupBy("component").agg(F.min("id").alias("least"))
    lowest = (classes.join(component, "node", "left").join(least, "component", "left")
              .select("node", F.coalesce("least", "id").alias("component_id")))
    return known.join(lowest, "node", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when((F.col("size") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents linked by 3-word shingles at a Jaccard index of 0.9."""
    return near_copies(read(spark, folder, "documents"), words=3, threshold=0.9)
