"""A Merkle manifest of a dataset: digests that prove what each row held.

The rows of a tree, in order, are its leaves. While several nodes remain, each run of eight is
hashed into one. The tree is cut into aligned subtrees of up to 4,096 leaves. One builder works
through the leaves of a subtree and appends each node to a log when it is complete, so children
come before their parent. The roots of these subtrees are the leaves of the next tier, until one
node is left. In such a log the place of a node follows from the sizes of the subtrees before it,
so a proof reads the siblings of a leaf at known places and searches for nothing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silicast.llm.common import documents, written

#: Children of a node, and levels of nodes above the leaves that one builder completes.
RUN, LEVELS = 8, 4
SUBTREE = RUN ** LEVELS
DIGEST = 32

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def field(value: Column) -> Column:
    """A value with its length in front, so that neighbouring values can't be confused; null is a dash."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def row_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def combined(digests: list[bytes]) -> bytes:
    """The digest of the digests, which are joined as hexadecimal text."""
    return sha256(b"".join(digests).hex().encode()).digest()


def levels_above(leaves: int) -> int:
    """Levels of nodes above the leaves of one subtree that is a whole tree."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // RUN), levels + 1
    return levels


def append_log(leaves: list[bytes], levels: int) -> list[bytes]:
    """All nodes of a subtree in the order in which they are complete."""
    log: list[bytes] = []
    waiting: list[list[bytes]] = [[] for _ in range(levels + 1)]

    def close(level: int) -> None:
        node, waiting[level] = combined(waiting[level]), []
        add(level + 1, node)

    def add(level: int, node: bytes) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < levels and len(waiting[level]) == RUN:
            close(level)

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


@lru_cache(maxsize=1 << 16)
def log_position(level: int, number: int, leaves: int, levels: int) -> int:
    """Place in the log of a subtree, from 0, of the node with this number on this level."""
    end = min((number + 1) * RUN ** level, leaves)
    complete = sum(-(-end // RUN ** below) for below in range(level + 1))
    return complete + sum(number // RUN ** (above - level) for above in range(level + 1, levels + 1)) - 1


def siblings(log: bytes, leaf: int, leaves: int, levels: int) -> list[tuple[bytes, bytes]]:
    """For each level, the nodes before and behind the one above this leaf in its run."""
    path = []
    for level in range(levels):
        count = -(-leaves // RUN ** level)
        first = leaf - leaf % RUN
        nodes = [log[DIGEST * at:DIGEST * (at + 1)] for at in
                 (log_position(level, number, leaves, levels) for number in range(first, min(first + RUN, count)))]
        path.append((b"".join(nodes[:leaf - first]), b"".join(nodes[leaf - first + 1:])))
        leaf //= RUN
    return path


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Adds number, the place (from 0) of each row within its tree, and leaves, the rows of the
    tree. Rows are sorted over all tasks and counted for each task, so a tree of any size is split."""
    ranged = written(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                     .withColumn("_at", F.monotonically_increasing_id()), "sorted-leaves")
    ranged = ranged.withColumn("_task", F.shiftright("_at", 33))
    counts = ranged.groupBy(tree, "_task").agg(F.count("*").alias("_count"), F.min("_at").alias("_first"))
    all_tasks = Window.partitionBy(tree)
    before = F.sum("_count").over(all_tasks.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(tree, "_task", "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_count").over(all_tasks).alias("leaves"))
    return (ranged.join(counts, [tree, "_task"]).withColumn("number", F.col("_before") + F.col("_at") - F.col("_first"))
            .drop("_at", "_task", "_first", "_before"))


def build_tiers(leaves: DataFrame) -> list[DataFrame]:
    """The logs of all subtrees, one table for each tier, from the leaves up: tree, subtree,
    leaves (of the subtree), levels, top (whether the tree ends there) and log.

    ``leaves`` has tree, number, leaves (of the tree) and digest."""
    tiers = []

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("number")
        total = int(group["leaves"].iloc[0])
        top = total <= SUBTREE
        levels = levels_above(total) if top else LEVELS
        log = append_log(group["digest"].tolist(), levels)
        return pd.DataFrame({"tree": group["tree"].iloc[:1], "subtree": group["number"].iloc[:1] // SUBTREE, "leaves": len(group),
                             "levels": levels, "top": top, "total": total, "log": [b"".join(log)]})

    while leaves is not None:
        tier = written(leaves.select("tree", "number", "leaves", "digest", F.floor(F.col("number") / SUBTREE).alias("_subtree"))
                       .groupBy("tree", "_subtree")
                       .applyInPandas(build, "tree string, subtree long, leaves int, levels int, top boolean, total long, log binary"), "manifest-log")
        tiers.append(tier)
        above = tier.where("NOT top")
        leaves = None if above.isEmpty() else above.select(
            "tree", F.col("subtree").alias("number"), F.ceil(F.col("total") / SUBTREE).alias("leaves"),
            F.expr(f"substring(log, -{DIGEST}, {DIGEST})").alias("digest"))
    return tiers


def roots(tiers: list[DataFrame]) -> DataFrame:
    """tree and root of every tree."""
    last = F.expr(f"substring(log, -{DIGEST}, {DIGEST})").alias("root")
    return reduce(DataFrame.union, [tier.where("top").select("tree", last) for tier in tiers])


def leaf_paths(subtrees: DataFrame) -> DataFrame:
    """tree and number of every leaf of these subtrees with the nodes before and behind its own
    in their run, for every level from below, those above the subtree included."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                paths = [siblings(row.log, leaf, row.leaves, row.levels) for leaf in range(row.leaves)]
                yield pd.DataFrame({"tree": row.tree, "number": row.subtree * SUBTREE + np.arange(row.leaves),
                                    "before": [[x for x, _ in path] + list(row.before) for path in paths],
                                    "behind": [[x for _, x in path] + list(row.behind) for path in paths]})

    return subtrees.mapInPandas(read, "tree string, number long, before array<binary>, behind array<binary>")


def subtree_paths(tiers: list[DataFrame], beyond: DataFrame | None = None) -> DataFrame:
    """The logs of the lowest tier with before and behind, the nodes beside the way from the
    subtree to the root. ``beyond`` has them for the way on from the root of each tree, if any."""
    nothing = F.expr("CAST(array() AS array<binary>)")
    found = None
    for tier in reversed(tiers):
        ends = tier.where("top")
        ends = ends.join(beyond, "tree") if beyond is not None else ends.withColumns({"before": nothing, "behind": nothing})
        if found is not None:
            above = written(leaf_paths(found).withColumnRenamed("number", "subtree"), "manifest-paths")
            ends = ends.unionByName(tier.where("NOT top").join(above, ["tree", "subtree"]))
        found = ends
    return found


def prove(items: DataFrame, subtrees: DataFrame) -> DataFrame:
    """Adds to items (tree, number, digest and any others) proof, the digest of all siblings on
    the way to the root, and folded, the root that follows from the item's digest and these."""

    def proven(group: pd.DataFrame, logs: pd.DataFrame) -> pd.DataFrame:
        log = next(logs.itertuples())
        beyond = list(zip(log.before, log.behind))
        proofs, folded = [], []
        for number, digest in zip(group["number"], group["digest"]):
            path = siblings(log.log, int(number) % SUBTREE, log.leaves, log.levels) + beyond
            proofs.append(combined([x for pair in path for x in pair]))
            for before, behind in path:
                digest = combined([before, digest, behind])
            folded.append(digest)
        return group.drop(columns="_subtree").assign(proof=proofs, folded=folded)

    schema = items.schema.add("proof", "binary").add("folded", "binary")
    return (items.withColumn("_subtree", F.floor(F.col("number") / SUBTREE)).groupBy("tree", "_subtree")
            .cogroup(subtrees.groupBy("tree", "subtree")).applyInPandas(proven, schema))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its digest, the root of its language, the root of all, the digest of its
    proof, and what the proof says of a third of the texts after their capitals were changed.

    Null values have digests of their own, a null language a tree of its own. Documents that
    share a doc_id stand in the order of their digests, and equal ones are leaves each."""
    docs = documents(spark, data_dir)
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    digest = lambda text: F.unhex(row_digest(*[text if name == "text" else F.col(name) for name in FIELDS]))
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = written(docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
                                 digest(F.col("text")).alias("leaf"), F.when(changed, digest(lower)).alias("changed")), "leaves")
    leaves = written(numbered(leaves, "tree", ["doc_id", "leaf"]), "numbered-leaves")
    tiers = build_tiers(leaves.withColumnRenamed("leaf", "digest"))
    subroots = written(numbered(roots(tiers).select(F.lit("").alias("all"), F.col("tree").alias("lang"), "root"), "all", ["lang"]), "subroots")
    top = build_tiers(subroots.select(F.col("all").alias("tree"), "number", "leaves", F.col("root").alias("digest")))
    beyond = subroots.select("number", F.col("lang").alias("tree")).join(leaf_paths(subtree_paths(top)).drop("tree"), "number").drop("number")

    end = roots(top).first()
    root = F.lit(end and end.root).cast("binary")
    items = leaves.select("doc_id", "tree", "number", "leaf", F.coalesce("changed", "leaf").alias("digest"))
    text = lambda name, alias: F.lower(F.hex(name)).alias(alias)
    return (prove(items, subtree_paths(tiers, written(beyond, "manifest-paths")))
            .join(subroots.select(F.col("lang").alias("tree"), F.col("root").alias("subroot")), "tree")
            .select("doc_id", text("leaf", "leaf"), text("subroot", "subroot"), F.lower(F.hex(root)).alias("root"), text("proof", "proof_sha256"),
                    text("folded", "folded_root"), (F.col("folded") == root).alias("verified")))
