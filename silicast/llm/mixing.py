"""Mixes sources of documents to target weights.

The documents of a source are shuffled and laid end to end, and this run of words is cut into
blocks of equal size. A schedule of slots says which source gives the next block: slot t has
the point t with its binary digits mirrored (van der Corput's sequence), and each source owns a
stretch of the points as long as its number of blocks. So every part of the schedule, long or
short, holds the sources in nearly their target shares. The n-th slot of a source takes its
n-th block, and the first one again after the last. All of it is column expressions."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silicast.llm.common import documents, written

BLOCK_WORDS = 1024
#: Weights of the sources in their order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the documents, and the most often that a source is used.
MIX_SIZE, MOST_USES = 1.5, 2
#: Parts into which the points are cut to find their sources.
CELLS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, mix_size: float = MIX_SIZE, most_uses: int = MOST_USES) -> DataFrame:
    """Adds target, the words that each source gives to the mix, to rows of weight and source_size.

    The mix has ``mix_size`` times all words, shared by weight. A source stops at ``most_uses``
    times its size, and what it leaves is shared again by weight. Sources sorted by their limit
    for each unit of weight stop in this order, so running sums tell where that ends."""
    limit = F.col("source_size") * F.lit(float(most_uses))
    order = Window.orderBy(F.col("_limit") / F.col("weight"), "source_number")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(mix_size)) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    return (sources.withColumn("_limit", limit).withColumn("_level", left / F.sum("weight").over(rest))
            .withColumn("_open", F.when(F.col("_limit") > F.col("_level") * F.col("weight"), F.col("_level")))
            .withColumn("target", F.least("_limit", F.coalesce(F.first("_open", ignorenulls=True).over(everything) * F.col("weight"), "_limit")))
            .drop("_limit", "_level", "_open"))


def _laid_out(docs: DataFrame, n_docs: int) -> DataFrame:
    """Adds start, the words before the document in the shuffled run of its source. Sums for
    parts of a source come first, so no task sees a whole one."""
    parts = isqrt(n_docs) + 1
    placed = docs.withColumn("_part", F.floor((F.shiftrightunsigned("place", 33) * parts) / F.lit(float(1 << 31))).cast("int"))
    order = Window.partitionBy("source_number").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (placed.groupBy("source_number", "_part").agg(F.sum("size").alias("_sum"))
            .select("source_number", "_part", F.coalesce(F.sum("_sum").over(order), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("source_number", "_part").orderBy(F.shiftrightunsigned("place", 1), "key", "row")
    within = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (placed.withColumn("_within", within).join(sums, ["source_number", "_part"])
            .withColumn("start", F.col("_before") + F.col("_within")).drop("place", "_part", "_before", "_within"))


def _mirrored(number: Column, digits: int) -> Column:
    """The number with its binary digits in reverse order."""
    return F.conv(F.reverse(F.lpad(F.bin(number), digits, "0")), 2, 10).cast("long") if digits else number


def schedule(sources: DataFrame, blocks: int) -> DataFrame:
    """slot, source_number and nth (from 0) of every slot, in the order of the mix, for sources
    with a number of ``blocks`` each, ``blocks`` in all.

    There are up to twice as many points as blocks, which gives every source at least one point
    for each of its blocks; what is over is left out."""
    digits = max(blocks - 1, 0).bit_length()
    points, cells = 1 << digits, min(CELLS, 1 << digits)
    scaled = lambda end: F.ceil(end.cast("decimal(19,0)") * F.lit(points).cast("decimal(19,0)") / F.lit(max(blocks, 1))).cast("long")
    order = Window.orderBy("source_number")
    end = F.sum("blocks").over(order)
    owners = (sources.where("blocks > 0").select("source_number", F.col("blocks").alias("_own"), end.alias("_end"))
              .withColumns({"_low": scaled(F.col("_end") - F.col("_own")), "_high": scaled(F.col("_end"))})
              .withColumn("_cell", F.explode(F.sequence(F.floor(F.col("_low") * cells / points), F.floor((F.col("_high") - 1) * cells / points)))))
    slots = (sources.sparkSession.range(points if blocks else 0).withColumnRenamed("id", "slot")
             .withColumn("_point", _mirrored(F.col("slot"), digits))
             .withColumn("_cell", F.floor(F.col("_point") * cells / points))
             .join(owners, "_cell").where("_point >= _low AND _point < _high"))

    # Slots are ranked within stretches of the schedule, then the stretches before are added.
    stretch = isqrt(points)
    slots = slots.withColumn("_stretch", F.floor(F.col("slot") / stretch))
    counts = slots.groupBy("source_number", "_stretch").agg(F.count("*").alias("_count"))
    before = Window.partitionBy("source_number").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("source_number", "_stretch", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("source_number", "_stretch").orderBy("slot")) - 1
    return (slots.withColumn("_rank", rank).join(counts, ["source_number", "_stretch"])
            .withColumn("nth", F.col("_before") + F.col("_rank")).where("nth < _own").select("slot", "source_number", "nth"))


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[float, ...] = WEIGHTS, mix_size: float = MIX_SIZE, most_uses: int = MOST_USES) -> tuple[DataFrame, DataFrame]:
    """The documents (key, size, source_number, start) and the sources (source_number, source,
    source_size, weight, target) of a mix."""
    sized = written(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.monotonically_increasing_id().alias("row"),
                                F.xxhash64(F.col(key).cast("string"), text).alias("place"),
                                F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sums = sums.withColumn("source_number", number)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_number") % len(weights) + 1).cast("int"))
    sources = written(source_targets(sums.withColumn("weight", weight), mix_size, most_uses), "source-targets")
    numbered = sized.join(sources.select(F.col("source").alias("_source"), "source_number"), F.col("source").eqNullSafe(F.col("_source")))
    return written(_laid_out(numbered.drop("source", "_source"), sized.count()), "source-runs"), sources.drop("n_docs")


def mixed(laid: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix, piece by piece: slot, source_number, key, row, and the words first to last
    (exclusive, from 0) that the slot takes from the document."""
    wanted = F.round("target").cast("long")
    per_run = F.ceil(F.col("source_size") / block_words)
    runs = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    sources = sources.withColumns({"_wanted": wanted, "_per_run": per_run, "_runs": runs}).withColumn(
        "blocks", F.col("_runs") * F.col("_per_run") + F.ceil((F.col("_wanted") - F.col("_runs") * F.col("source_size")) / block_words))
    total = sources.agg(F.coalesce(F.sum("blocks"), F.lit(0)).cast("long")).first()[0]
    taken = (schedule(sources, total).join(sources.select("source_number", "source_size", "_wanted", "_per_run"), "source_number")
             .withColumn("_run", F.floor(F.col("nth") / F.col("_per_run"))).withColumn("_block", F.col("nth") % F.col("_per_run"))
             # The last block of a source ends where its target is reached.
             .withColumn("_stop", F.least((F.col("_block") + 1) * block_words, F.col("_wanted") - F.col("_run") * F.col("source_size")))
             .select("source_number", "_block", "slot", "_stop"))
    end = F.col("start") + F.col("size")
    pieces = laid.where("size > 0").withColumn("_block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))))
    return (pieces.join(taken, ["source_number", "_block"])
            .withColumns({"first": F.greatest(F.col("_block") * block_words, "start") - F.col("start"),
                          "last": F.least("_stop", end) - F.col("start")})
            .where("last > first").select("slot", "source_number", "key", "row", "first", "last"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those of its source, the target of its source, and the words
    that the mix takes from it, repeats counted.

    Null and empty texts have no words and are never taken; a null source is one of its own.
    Rows that repeat are documents of their own. Other columns are ignored."""
    laid, sources = measured(documents(spark, data_dir))
    taken = mixed(laid, sources).groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return (laid.join(taken, "row", "left").join(sources, "source_number")
            .select(F.col("key").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
