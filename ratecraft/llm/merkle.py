"""Merkle manifest of a dataset: one digest for all records, and a proof for each.

Every source has a tree over its records in order of their ids, and one more tree
joins the sources. Sixteen neighbouring digests are hashed into one. Trees grow by
blocks: a block holds up to 256 neighbouring digests of a level as one hex string,
whose fixed-width parts are hashed into the next two levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm.tables import read, stored

#: Digests hashed into one, and characters of a digest. ``_height`` relies on a run of 16.
RUN, WIDTH = 16, 64
BLOCK = RUN * RUN


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 over all columns: ``-`` for null, else the value's bytes in UTF-8, led by their number and a colon."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a record's digest leads to, given the siblings on its way."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def siblings(proof: str | Column) -> Column:
    """All digests of a proof as one hex string, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _height(count: str) -> Column:
    """Levels above ``count`` digests: the hexadecimal digits of the last one's position."""
    return F.when(F.col(count) > 1, F.length(F.hex(F.col(count) - 1))).otherwise(0)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``pos``, each row's place within its ``tree``, and ``height``, the levels above it.

    Rows are sorted over all tasks, so a tree that holds most of them is spread out.
    """
    rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("at", F.monotonically_increasing_id()), "sorted_digests")
    task = F.shiftright("at", 33).alias("task")
    parts = rows.groupBy("tree", task).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")  # one row per tree and task
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    parts = parts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("count"))
    return (rows.withColumn("task", task).join(parts, ["tree", "task"])
            .withColumn("pos", F.col("at") + F.col("shift")).withColumn("height", _height("count")).drop("at", "task", "shift", "count"))


def _run(level: str, start: Column, n: int | Column = RUN) -> Column:
    """``n`` digests of a level's string, from digest ``start`` on."""
    return F.substring(F.col(level), start * WIDTH + 1, F.lit(n) * WIDTH)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Neighbouring nodes (tree, pos, height, digest, record) as blocks, with the strings of two levels and their top."""
    blocks = (nodes.groupBy("tree", "height", F.expr(f"pos div {BLOCK}").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("pos", "digest", "record"))).alias("nodes")))  # at most BLOCK
    return _levels(blocks).withColumn(
        "top", F.when(F.col("height") == 0, F.col("level")).when(F.col("height") == 1, F.col("parents")).otherwise(F.sha2("parents", 256)))


def _levels(blocks: DataFrame) -> DataFrame:
    blocks = blocks.withColumn("level", F.array_join("nodes.digest", ""))
    runs = F.sequence(F.lit(0), F.expr(f"(size(nodes) - 1) div {RUN}"))
    return blocks.withColumn("parents", F.array_join(F.transform(runs, lambda k: F.sha2(_run("level", k * RUN), 256)), ""))


def grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all trees from the leaves up, and (tree, digest) of their roots."""
    levels = []
    while True:
        blocks = stored(_blocks(nodes).drop("level", "parents"), "digest_blocks")
        levels.append(blocks)
        if not blocks.agg(F.max("height") > 2).first()[0]:
            return levels, blocks.select("tree", F.col("top").alias("digest"))
        nodes = blocks.select("tree", F.col("block").alias("pos"), F.greatest(F.col("height") - 2, F.lit(0)).alias("height"),
                              F.col("top").alias("digest"), F.lit(None).cast("int").alias("record"))


def proven(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf's record and digest, with its proof and the other columns of ``above``.

    ``above`` holds, for each tree, the proof of the tree's own root.
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    kept = [c for c in above.columns if c not in ("tree", "block", "proof")]
    for blocks in reversed(levels):
        rows = _levels(blocks.join(above, ["tree", "block"]))

        def level(name: str, start: Column, own: Column) -> Column:
            return F.struct(_run(name, start, own - start).alias("before"), _run(name, own + 1, start + RUN - 1 - own).alias("after"))

        def proof(k: Column) -> Column:
            lower, upper = level("level", k - k % RUN, k), level("parents", F.lit(0), F.floor(k / RUN).cast("int"))
            return F.concat(F.slice(F.array(lower, upper), 1, F.least("height", F.lit(2))), F.col("proof"))

        nodes = F.transform("nodes", lambda node, k: F.struct(node["pos"].alias("block"), node["digest"].alias("digest"),
                                                              node["record"].alias("record"), proof(k).alias("proof")))
        above = rows.select("tree", *kept, F.explode(nodes).alias("node")).select("tree", *kept, "node.*")
        if blocks is levels[0]:
            return above.drop("block", "tree")
        above = above.drop("digest", "record")


def manifest(records: DataFrame, columns: list[str], group_col: str = "source", id_col: str = "doc_id",
             carry: dict[str, Column] | None = None) -> DataFrame:
    """Digests of all records and the proof that ties each to the dataset's root.

    One row per record: id, leaf (its digest over ``columns``), subroot (of its group),
    root, and proof (from the leaf up, the digests before and after it in its run),
    for ``folded`` and ``siblings``. Records of a group stand in order of their ids,
    repeated ids in order of their digests, null ids first; groups in bytewise order of
    their text, null first. An empty table gives no rows. ``carry`` adds columns that
    are computed from the records on the way, under names other than those above.
    """
    carry = carry or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # keeps the order, null first
    leaves = stored(records.select(tree.alias("tree"), F.col(id_col).alias("id"), record_digest(*columns).alias("digest"),
                                   F.struct(F.col(id_col).alias("id"), *[c.alias(name) for name, c in carry.items()]).alias("record")), "record_digests")
    levels, subroots = grown(numbered(leaves, "id", "digest"))
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("record"), "digest")
    upper, root = grown(numbered(groups, "record"))
    start = root.select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    above = proven(upper, start).select(F.col("record").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return proven(levels, stored(above, "group_proofs")).select(
        F.col("record.id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof", *[F.col(f"record.{name}").alias(name) for name in carry])


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents, tried on records of which every fifth (by checksum of its id) was changed to lower case."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    other = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, record_digest(*columns[:-1], changed))
    rows = manifest(read(spark, folder, "documents"), columns, carry={"changed_leaf": other})
    return (rows.withColumn("folded_root", folded(F.coalesce("changed_leaf", "leaf"), "proof"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings("proof"), 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
