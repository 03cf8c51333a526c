"""Removes lines that repeat an earlier line, exactly or but for a few edits.

Two lines within t edits, one of them cut into t+1 segments, share a segment unedited. So
every line is indexed by its segments and its length, and probes the index with the pieces
of its own text that can be a segment of a line up to t shorter. Pairs that meet there are
verified by a banded, bit-parallel edit distance. All of it is column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silicast.llm.common import documents, written

#: Edits (letters changed, added or left out) between lines that count as the same.
MAX_EDITS = 1
#: Shorter lines, such as headings and list marks, recur in clean text and always stay.
MIN_CHARS = 40
#: Letters whose counts are compared before a pair is verified.
LETTERS = "enrtoi"


def _segment(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start, from 0, and length of a segment of a line; the last segments take what is over."""
    size, over = F.floor(length / (edits + 1)).cast("int"), length % (edits + 1)
    longer = F.greatest(F.lit(0), number - (edits + 1 - over))
    return number * size + longer, size + F.when(number >= edits + 1 - over, 1).otherwise(0)


def segment_keys(line: Column, length: Column, edits: int) -> tuple[list[Column], list[Column]]:
    """Keys under which a line is indexed, and further keys with which it probes: for each
    segment of a line ``shorter`` letters shorter, the places where this line can hold it,
    given that the edits before and after it add up to ``edits``."""
    index, probes = [], []
    for shorter in range(edits + 1):
        for number in range(edits + 1):
            start, size = _segment(length - shorter, number, edits)
            after = edits - number
            for shift in range(max(-number, shorter - after), min(number, shorter + after) + 1):
                key = F.xxhash64(F.lit(number), length - shorter, line.substr(start + (shift + 1), size))
                (probes if shorter or shift else index).append(key)
    return index, probes


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two strings are within ``edits`` (4 at most) edits of each other.

    For each number of errors there is a bit field over the 2*edits+1 diagonals next to the
    main one: bit q is set if the first j letters of ``b`` match the first j+q-edits of ``a``
    with so many errors. One letter of ``b`` moves all diagonals on at once."""
    width = 2 * edits + 1
    full = (1 << width) - 1
    first = sum(((full >> (edits - e)) & (full << edits) & full) << (e * width) for e in range(edits + 1))
    margin = F.array_repeat(F.lit(None).cast("string"), edits)
    padded = F.concat(margin, F.split(a, ""), margin)
    # Each letter of b with the letters of a on the diagonals.
    steps = F.arrays_zip(F.split(b, "").alias("letter"), *[F.slice(padded, q + 1, F.length(b)).alias(f"d{q}") for q in range(width)])
    steps = F.when(F.length(b) > 0, steps).otherwise(F.slice(steps, 1, 0))

    def step(state: Column, letters: Column) -> Column:
        same = reduce(lambda x, y: x.bitwiseOR(y), [
            F.when(letters[f"d{q}"] == letters["letter"], F.lit(1 << q).cast("long")).otherwise(F.lit(0).cast("long"))
            for q in range(width)])
        old = [F.shiftright(state, e * width).bitwiseAND(F.lit(full)) for e in range(edits + 1)]
        new = [old[0].bitwiseAND(same)]
        for e in range(1, edits + 1):
            moved = old[e - 1].bitwiseOR(F.shiftright(old[e - 1], 1)).bitwiseOR(F.shiftleft(new[-1], 1))
            new.append(old[e].bitwiseAND(same).bitwiseOR(moved).bitwiseAND(F.lit(full)))
        return reduce(lambda x, y: x.bitwiseOR(y), [F.shiftleft(field, e * width) for e, field in enumerate(new)])

    last = F.aggregate(steps, F.lit(first).cast("long"), step)
    apart = F.length(a) - F.length(b)
    bit = F.pow(F.lit(2.0), apart + (edits + edits * width)).cast("long")
    return (F.abs(apart) <= edits) & (last.bitwiseAND(bit) != 0)


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The lines that may be removed: key, number from 0, line, length and two hashes."""
    return (docs.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("number", "line"))
            .withColumn("length", F.length("line")).where(F.col("length") >= MIN_CHARS)
            .withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit("second"), "line")}))


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key and number (from 0) of every line that repeats an earlier one, in the order of keys
    and lines, exactly or within ``edits`` edits. Lines under ``MIN_CHARS`` letters never count.
    Of a chain of lines, each near the one before it, the first stays."""
    lines = _lines(docs, key, text)
    index, probes = segment_keys(F.col("line"), F.col("length"), edits)
    keys = {f"k{i}": column for i, column in enumerate(index + probes)}
    letters = reduce(lambda x, y: x * 1024 + y, [F.least(F.col("length") - F.length(F.replace("line", F.lit(x))), F.lit(1023)).cast("long") for x in LETTERS])
    place = F.struct("key", "number")
    kinds = written(lines.withColumns(keys | {"letters": letters}).groupBy("h1", "h2").agg(
        F.min(place).alias("first"), F.count("*").alias("copies"), *[F.first(x).alias(x) for x in [*keys, "letters"]]), "distinct-lines")

    own = [F.struct(F.col(k).alias("segment"), F.lit(i < len(index)).alias("indexed")) for i, k in enumerate(keys)]
    entries = kinds.select("h1", "letters", F.explode(F.array(*own)).alias("e")).select("h1", "letters", "e.*")
    count = lambda side, i: F.shiftright(F.col(f"{side}.letters"), 10 * i).bitwiseAND(F.lit(1023))
    apart = reduce(lambda x, y: x + y, [F.abs(count("a", i) - count("b", i)) for i in range(len(LETTERS))])
    a, b = entries.where("indexed").drop("indexed").alias("a"), entries.alias("b")
    pairs = written(a.join(b, (F.col("a.segment") == F.col("b.segment")) & (F.col("a.h1") != F.col("b.h1")) & (apart <= 2 * edits))
                    .select(F.least("a.h1", "b.h1").alias("a"), F.greatest("a.h1", "b.h1").alias("b")).distinct(), "line-pairs")

    # The texts of the few lines in pairs. Spark broadcasts the list of lines if it is small.
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("h1")).distinct(), "lines-in-pairs")
    texts = written(lines.select("h1", "h2", "line", place.alias("place")).join(wanted, "h1", "left_semi")
                    .groupBy("h1", "h2", "line").agg(F.min("place").alias("first")), "line-texts")
    left, right = texts.select([F.col(c).alias(f"{c}_a") for c in texts.columns]), texts.select([F.col(c).alias(f"{c}_b") for c in texts.columns])
    near = (pairs.join(left, F.col("a") == F.col("h1_a")).join(right, F.col("b") == F.col("h1_b"))
            .where(within_edits(F.col("line_a"), F.col("line_b"), edits)))
    later = F.col("first_a") > F.col("first_b")
    echoes = near.select(F.when(later, F.col("h1_a")).otherwise(F.col("h1_b")).alias("h1"), F.when(later, F.col("h2_a")).otherwise(F.col("h2_b")).alias("h2")).distinct()

    repeats = (kinds.select("h1", "h2", "first", "copies").join(echoes.withColumn("echo", F.lit(True)), ["h1", "h2"], "left")
               .where("copies > 1 OR echo"))
    return (lines.select("h1", "h2", "key", "number").join(repeats, ["h1", "h2"])
            .where(F.coalesce("echo", F.lit(False)) | ~place.eqNullSafe(F.col("first"))).select(F.col("key").alias(key), "number"))


def without_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the lines that repeat an earlier line, and removed_lines, their
    number. All documents stay, also those left without text; null texts stay null. Rows that
    share a key lose the same line numbers. Other columns are untouched."""
    removed = written(repeated_lines(docs, edits, key, text).where(F.col(key).isNotNull())
                      .groupBy(F.col(key).alias("_key")).agg(F.collect_set("number").alias("_numbers")), "removed-lines")
    kept = F.filter(F.split(text, "\n"), lambda line, number: ~F.array_contains("_numbers", number))
    return (docs.drop("removed_lines").join(removed, F.col(key) == F.col("_key"), "left")
            .withColumn(text, F.when(F.col("_numbers").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
            .withColumn("removed_lines", F.greatest(F.size("_numbers"), F.lit(0))).drop("_key", "_numbers"))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without repeated lines: doc_id, text and the number of lines removed."""
    return without_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
