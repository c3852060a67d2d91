"""A Merkle manifest of a dataset: one digest for all of it, and a proof for each document.

Documents are leaves. Within each source they are ordered by id, and every ``FANOUT``
neighbours are hashed to a parent until one node is left, the source's subroot. Subroots,
ordered by source, form one more tree of the same kind, whose top is the root.

A parent is one row: conditional aggregates spread its children over ``FANOUT`` slot
columns. Joined together the slots give the parent's digest; without a child's own slot
they give its siblings, which are all that is needed to check the child against the
root. Partitions, not sources, are numbered, so no source passes through one task.

A digest is the lowercase hex SHA-256 of its inputs put together. NULL is a value of its
own, an empty text another. Rows that repeat source and id follow each other by digest. A
table without rows has no root and gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchmart.llm.rows import stored

FANOUT = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value, or ``-`` for NULL."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def placed(nodes: DataFrame, *order: str) -> DataFrame:
    """The nodes with their position within their tree, and the tree's size.

    Rows are sorted over all partitions, where each counts its own; only one row for each
    partition and tree is needed to place them.
    """
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = stored(dealt.withColumn("line", F.monotonically_increasing_id()), "manifest-nodes").withColumn("part", F.shiftright("line", 33))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = dealt.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    parts = parts.select(F.col("tree").alias("of"), F.col("part").alias("at"), (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return dealt.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))).select(
        *nodes.columns, (F.col("line") + F.col("shift")).alias("position"), "size")


def slots() -> list[Column]:
    return [F.col(f"slot{number}") for number in range(FANOUT)]


def grown(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The parents of each level, from the lowest up, and the top node of every tree.

    ``leaves`` has tree, position, size and node: a struct whose field ``digest`` counts
    and whose other fields stay with the leaf.
    """
    levels, tops, nodes = [], [], leaves
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.col("node.digest").alias("digest")))
        slot, up = F.pmod("position", F.lit(FANOUT)), (F.col("position") / FANOUT).cast("long")
        spread = [F.first(F.when(slot == number, F.col("node")), ignorenulls=True).alias(f"slot{number}") for number in range(FANOUT)]
        parents = nodes.where("size > 1").groupBy("tree", F.ceil(F.col("size") / FANOUT).alias("size"), up.alias("position")).agg(*spread)
        parents = stored(parents.withColumn("node", F.struct(F.sha2(F.concat_ws("", *[slot.digest for slot in slots()]), 256).alias("digest"))), "manifest-level")
        if parents.isEmpty():
            return levels, reduce(DataFrame.unionByName, tops)
        levels.append(parents)
        nodes = parents


def proven(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf's node with subroot and proof: on each level, lowest first, the siblings
    before and after it. ``tops`` has tree, subroot and the proof of each tree's top."""

    def from_top(nodes: DataFrame) -> DataFrame:
        lone, own = nodes.where("size = 1").select("tree", "position", "node"), tops.withColumnRenamed("tree", "of")
        return lone.join(own, F.col("tree").eqNullSafe(F.col("of"))).drop("of")

    known = None
    for number in reversed(range(len(levels))):
        above = from_top(levels[number])
        above = (above if known is None else known.unionByName(above)).select(F.col("tree").alias("of"), F.col("position").alias("at"), "subroot", "proof")
        parents = levels[number].join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("position") == F.col("at")))
        digests = [slot.digest for slot in slots()]
        children = F.array(*[
            F.struct(F.lit(k).alias("slot"), slot.alias("node"), F.concat_ws("", *digests[:k]).alias("before"), F.concat_ws("", *digests[k + 1 :]).alias("after"))
            for k, slot in enumerate(slots())
        ])
        known = parents.select("tree", "position", "subroot", "proof", F.explode(children).alias("child")).where("child.node IS NOT NULL").select(
            "tree", (F.col("position") * FANOUT + F.col("child.slot")).alias("position"), "child.node", "subroot",
            F.concat(F.array(F.struct("child.before", "child.after")), "proof").alias("proof"))
    return from_top(leaves) if known is None else known.unionByName(from_top(leaves))


def build_manifest(docs: DataFrame, *carried: str, columns: tuple[str, ...] = LEAF_COLUMNS) -> DataFrame:
    """Per document: doc_id, leaf, subroot, root, proof and the ``carried`` columns.

    ``columns`` make up the leaf. ``proof`` has a struct of ``before`` and ``after`` for
    every level from the leaf up to the root.
    """
    rows = docs.select(F.col("source").alias("tree"), "doc_id", leaf_digest(*[F.col(name) for name in columns]).alias("digest"), F.struct(F.lit(0).alias("_"), *carried).alias("carried"))
    shape = lambda nodes, *own: nodes.select("tree", "position", "size", F.struct("digest", *own).alias("node"))
    leaves = shape(placed(rows, "doc_id", "digest"), "doc_id", "carried")
    levels, subroots = grown(leaves)

    sources = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest")
    sources = shape(placed(sources, "source"), "source")
    upper, top = grown(sources)
    root = top.select("tree", F.col("digest").alias("subroot"), F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    tops = proven(sources, upper, root).select(F.col("node.source").alias("tree"), F.struct(F.col("node.digest").alias("own"), F.col("subroot").alias("root")).alias("subroot"), "proof")
    return proven(leaves, levels, stored(tops, "manifest-sources")).select(
        "node.doc_id", F.col("node.digest").alias("leaf"), F.col("subroot.own").alias("subroot"), F.col("subroot.root").alias("root"), "proof",
        *[F.col(f"node.carried.{name}").alias(name) for name in carried])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with its siblings. If it isn't the manifest's root, the
    document isn't the one that the manifest was made of."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level.before, digest, level.after), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level from the leaf."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.before, level.after)), ""), 256)
