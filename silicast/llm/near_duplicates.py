"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function numbers the shingles; a document's sketch is its k smallest numbers. Two
documents over the similarity must share so many sketch values that they also share one of
their rarest, so inverted lists are kept for those alone, and texts without rare company drop
out. Each list first links its documents to the most typical one. Then documents that are
still in different groups but share a list are compared, if counts of their shingles leave
a link possible: first with a few of the list, then those still apart with more and more of it,
until all are. Every link is confirmed on the full shingle sets. So a group of many copies
costs a few comparisons for each copy, not one for each pair."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silicast.llm.common import documents, written
from silicast.llm.shingles import shingle_set

SKETCH = 64
#: Standard deviations by which a sketch may understate a similarity.
MARGIN = 5
#: Bins of shingles, a power of two, by which most unequal sets are told apart.
PARITIES = 512
#: Full shingle sets that a task holds at a time.
ROWS_AT_ONCE = 1000
#: Sets of a list with which its other ones are compared first, and the factor by which they grow.
FIRST_HEADS, MORE_HEADS = 4, 64


def least_overlap(similarity: float) -> tuple[int, int]:
    """Largest set that a sketch surely holds together with its partners, and the sketch
    values that two larger sets over the similarity share at least."""
    chance = SKETCH * similarity - MARGIN * math.sqrt(SKETCH * similarity * (1 - similarity))
    cut_off = SKETCH * (similarity - 1 / similarity + 1)
    return math.floor(SKETCH * similarity), max(1, math.floor(min(chance, cut_off)))


def needed(size: Column, percent: int) -> Column:
    """Sketch values that a set of this size shares with any set over the similarity."""
    whole, shared = least_overlap(percent / 100)
    return F.when(size <= whole, F.ceil(size * percent / 100)).otherwise(shared).cast("int")


def components(links: DataFrame) -> DataFrame:
    """node and component, its smallest node, for all nodes of ``links`` (columns a and b).
    Labels spread along the links and then jump to the label of their label."""
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        spread = labels.join(near, labels.node == near.a).select("node", F.least("component", "near").alias("next"), "component")
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        new = written(spread.join(jump, "next", "left")
                      .select("node", F.least("next", "further").alias("component"), (F.least("next", "further") != F.col("component")).alias("changed")), "labels")
        labels = new.select("node", "component")
        if new.where("changed").isEmpty():
            return labels


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2 ** 63


def _parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each of PARITIES bins holds an odd number of these shingles, as bits. Two sets differ
    in at least as many shingles as these bits."""
    odd = np.bincount(shingles & (PARITIES - 1), minlength=PARITIES) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= percent * (F.size("_a") + F.size("_b") - shared)).select("a", "b"))


def _mixed(entries: DataFrame) -> DataFrame:
    """The entries of those lists that hold more than one component."""
    mixed = entries.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return entries.join(mixed.select("value"), "value", "left_semi")


def _across(entries: DataFrame, sets: DataFrame, percent: int, heads: int | None = None) -> DataFrame:
    """Pairs of sets, a and b, that share a list but not a component and may reach the similarity. With
    ``heads``, only those in which one is among so many of the list that share most with other components.

    Such a pair has only shingles in common that occur in several components. Two sets of n and m
    shingles need percent / (100 + percent) * (n + m) of these each. A copy that was changed too much
    to be linked has too few of them for any partner, so it is left out before pairs are made."""
    inside = entries.select("set_id", "component").distinct()
    shingles = sets.join(inside, "set_id").select("set_id", "component", F.explode("shingles").alias("shingle"))
    spread = shingles.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    shared = shingles.join(spread, "shingle", "left_semi").groupBy("set_id").agg(F.count("*").alias("shared"))
    entries = entries.join(shared, "set_id").where(100 * F.col("shared") >= percent * F.col("n"))
    least = entries.groupBy("value").agg(F.min("n").alias("least"))
    smallest = F.greatest(F.col("least"), F.ceil(F.col("n") * percent / 100))
    entries = entries.join(least, "value").where((100 + percent) * F.col("shared") >= percent * (F.col("n") + smallest)).drop("least")
    place = F.row_number().over(Window.partitionBy("value").orderBy(F.desc("shared"), "set_id"))
    entries = written(_mixed(entries).withColumn("place", place).join(sets.select("set_id", "parities"), "set_id"), "open-lists")
    a, b = (entries if heads is None else entries.where(F.col("place") <= heads)).alias("a"), entries.alias("b")
    differing = F.expr(" + ".join(f"bit_count(a.parities[{i}] ^ b.parities[{i}])" for i in range(PARITIES // 64)))
    return (a.join(b, (F.col("a.value") == F.col("b.value")) & (F.col("a.component") != F.col("b.component")) & (F.col("a.place") < F.col("b.place"))
                   & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
                   & ((100 + percent) * F.least("a.shared", "b.shared") >= percent * (F.col("a.n") + F.col("b.n")))
                   & ((100 + percent) * differing <= (100 - percent) * (F.col("a.n") + F.col("b.n"))))
            .select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` or more,
    directly or through others. Returns for each row the key, n_shingles, component_id (the
    group's smallest key) and kept, true for the row with that key.

    Null texts and texts without words have no shingles and are alone. A null key gets a null
    component and is kept. Rows that share a key but not a text count as different texts."""

    @F.pandas_udf("n_shingles long, set_id long, sketch array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        sets = (shingle_set(value, width) for value in texts)
        return pd.DataFrame([(len(x), _set_id(x), x[:SKETCH].copy()) for x in sets], columns=["n_shingles", "set_id", "sketch"])

    rows = written(docs.select(F.col(key).alias("key"), sketched(F.col(text)).alias("s")).select("key", "s.*"), "sketches")
    first = rows.where("n_shingles > 0 AND key IS NOT NULL").groupBy("set_id").agg(F.min("key").alias("key"))
    sets = rows.join(first, ["set_id", "key"], "left_semi")

    # The rarest sketch values that other sets have too, as many as a link must touch.
    values = sets.select("set_id", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    held = values.join(common, "value").groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("held"))
    size = F.size("sketch")
    touched = size - needed(F.col("n_shingles"), percent) + 1 - (size - F.size("held"))
    lists = written(sets.join(held, "set_id").withColumn("touched", touched).where("touched > 0")
                    .select("set_id", "key", "n_shingles", "sketch", F.size("held").alias("typical"),
                            F.slice("held", F.lit(1), F.col("touched")).alias("held")), "inverted-lists")
    entries = lists.select("set_id", "typical", F.explode("held.value").alias("value"))
    heads = entries.groupBy("value").agg(F.max(F.struct("typical", "set_id")).alias("head"), F.count("*").alias("n")).where("n > 1")
    to_heads = written(entries.join(heads, "value").select(F.col("head.set_id").alias("a"), F.col("set_id").alias("b"))
                       .where("a != b").distinct(), "head-pairs")

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch[start:start + ROWS_AT_ONCE]
                sets = pd.DataFrame({"set_id": part["set_id"], "shingles": [shingle_set(value, width) for value in part["text"]]})
                sets["parities"] = [_parities(x) for x in sets["shingles"]]
                yield sets[sets["shingles"].map(_set_id) == sets["set_id"]]

    wanted = lists.join(to_heads.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id", "left_semi").select("key", "set_id")
    full = written(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(wanted, "key")
                   .select("set_id", "text").mapInPandas(full_sets, "set_id long, shingles array<long>, parities array<long>"), "shingle-sets")
    links = written(_confirmed(to_heads, full, percent), "head-links")
    grouped = components(links)

    heads = FIRST_HEADS
    while True:
        placed = (lists.join(grouped, lists.set_id == grouped.node, "left")
                  .select("set_id", F.col("n_shingles").alias("n"), F.coalesce("component", "set_id").alias("component"), F.explode("held.value").alias("value")))
        mixed = written(_mixed(placed), "mixed-lists")
        more = written(_confirmed(_across(mixed, full, percent, heads), full, percent), "cross-links")
        if not more.isEmpty():
            grouped = components(more.union(grouped.select("node", "component")))
        if mixed.groupBy("value").count().where(F.col("count") > heads).isEmpty():
            break
        heads *= MORE_HEADS

    member = (rows.where("n_shingles > 0 AND key IS NOT NULL").join(grouped, F.col("set_id") == F.col("node"), "left")
              .select("set_id", F.coalesce("component", "set_id").alias("component"), "key"))
    smallest = member.groupBy("component").agg(F.min("key").alias("component_id"))
    by_set = member.select("set_id", "component").distinct().join(smallest, "component").select("set_id", "component_id")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key"))
    return (rows.join(by_set, "set_id", "left")
            .select(F.col("key").alias(key), "n_shingles", F.when(F.col("key").isNotNull(), alone).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents by shingles of three words and a similarity of 85 percent."""
    return near_duplicates(documents(spark, data_dir), width=3, percent=85)
