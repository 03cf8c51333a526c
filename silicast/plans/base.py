"""Shared derived tables of the jobs, each materialised once per input.

Every job starts from the raw readings and needs some prefix of
readings -> clean readings -> hourly table -> features -> training frame.
Those prefixes are written as Parquet tables in the shared folder, keyed by a
fingerprint of the input files and the spec, so each is built once and then
read by every later job.  Writing them also cuts the lineage: a lost executor
recomputes from the stored table, not from the raw scan.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import slot_start
from ..operators import reference, rollup
from ..operators.features import add_features, all_present, core_names, extended_names, null_count
from ..operators.splits import chronological_split
from ..sources import store
from ..sources.tables import read_readings, read_table
from ..spec import DEFAULT_SPEC, SeriesSpec, feature_names


#: Latest train rows of a line that make its reference state.
REFERENCE_WINDOW = 720


def _key(spark: SparkSession, data_dir: str, tables: list[str], spec: SeriesSpec, **extra) -> str:
    paths = [f"{data_dir.rstrip('/')}/{t}.parquet" for t in tables]
    return store.fingerprint(spark, paths, {"spec": asdict(spec), **extra})


def readings(spark: SparkSession, data_dir: str, spec: SeriesSpec = DEFAULT_SPEC, table: str = "readings") -> DataFrame:
    return read_readings(spark, data_dir, spec, table)


def hourly_by_day(spark: SparkSession, data_dir: str, spec: SeriesSpec = DEFAULT_SPEC, table: str = "readings") -> DataFrame:
    """The wide hourly table with ``day``, by which its files are partitioned, so that a filter on
    day reads no other days. How many duplicate readings were removed is stored beside.

    Rows are gathered by day before writing, and Spark splits days that are too large for one file."""
    key = _key(spark, data_dir, [table], spec)

    def build():
        return rollup.hourly_wide(readings(spark, data_dir, spec, table), spec) \
            .withColumn("day", F.to_date("hour")).hint("rebalance", "day")

    df, reused = store.stored(spark, f"hourly_{table}", key, build, partition_by=["day"])
    if not reused:
        duplicates_removed(spark, data_dir, spec, table)
    return df


def duplicates_removed(spark: SparkSession, data_dir: str, spec: SeriesSpec = DEFAULT_SPEC, table: str = "readings") -> DataFrame:
    """Rows in, kept and removed per line by the deduplication of the hourly table (stored)."""
    key = _key(spark, data_dir, [table], spec, job="duplicates")
    df, _ = store.stored(spark, "duplicates_removed", key, lambda: rollup.duplicate_counts(readings(spark, data_dir, spec, table), spec))
    return df


def hourly_wide(spark: SparkSession, data_dir: str, spec: SeriesSpec = DEFAULT_SPEC, table: str = "readings") -> DataFrame:
    """The wide hourly table, one row per line and hour."""
    return hourly_by_day(spark, data_dir, spec, table).drop("day")


def featured(spark: SparkSession, data_dir: str, spec: SeriesSpec = DEFAULT_SPEC, table: str = "readings") -> DataFrame:
    """The hourly table with all 309 features (present hours only)."""
    key = _key(spark, data_dir, [table], spec)

    def build():
        return add_features(hourly_wide(spark, data_dir, spec, table), spec)

    df, _ = store.stored(spark, "featured", key, build)
    return df


def training_frame(spark: SparkSession, data_dir: str, spec: SeriesSpec = DEFAULT_SPEC, table: str = "readings") -> DataFrame:
    """Rows with every core feature and the target; position and 70/15/15 split per line.

    Columns: keys, hour, slot, position, split, target, the 309 features and
    ``n_null_extended``.  The leak column and ``n_samples`` are not carried."""
    key = _key(spark, data_dir, [table], spec)
    keys = list(spec.keys)
    names = feature_names(spec)

    def build():
        f = featured(spark, data_dir, spec, table)
        kept = f.where(all_present(core_names(spec)) & F.col(spec.target).isNotNull())
        kept = chronological_split(kept, keys, "hour")
        return kept.select(*keys, "hour", "slot", "position", "split", F.col(spec.target).alias("target"),
                           *names, null_count(extended_names(spec)).alias("n_null_extended"))

    df, _ = store.stored(spark, "training_frame", key, build)
    return df


def time_grid(hourly: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, time_name: str = "hour") -> DataFrame:
    """Every slot of each series from its first to its last bucket, left-joined
    to the bucket table; ``present`` marks buckets that exist.

    The slot ranges are generated per series with ``sequence`` from the series'
    own bounds, so the grid is built where the series lives."""
    keys = list(spec.keys)
    bounds = hourly.groupBy(*keys).agg(F.min("slot").alias("_lo"), F.max("slot").alias("_hi"))
    grid = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("slot"))
    cols = [c for c in hourly.columns if c not in set(keys) | {"slot", time_name}]
    out = grid.join(hourly.withColumn("_present", F.lit(True)), keys + ["slot"], "left")
    return out.select(*keys, slot_start("slot", spec.step_seconds).alias(time_name), "slot",
                      F.coalesce("_present", F.lit(False)).alias("present"),
                      *[c for c in cols])


def inference_frame(spark: SparkSession, data_dir: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """All 309 features on every grid hour of every line, nothing dropped, no target."""
    key = _key(spark, data_dir, ["readings"], spec)
    keys = list(spec.keys)

    def build():
        g = time_grid(hourly_wide(spark, data_dir, spec), spec)
        f = add_features(g, spec)
        return f.select(*keys, "hour", "slot", "present", *feature_names(spec),
                        null_count(core_names(spec)).alias("n_null_core"))

    df, _ = store.stored(spark, "inference_frame", key, build)
    return df


def reference_wide(spark: SparkSession, data_dir: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per line, the median of each feature over its latest 720 train rows (stored)."""
    key = _key(spark, data_dir, ["readings"], spec, window=REFERENCE_WINDOW)
    keys = list(spec.keys)

    def build():
        train = training_frame(spark, data_dir, spec).where(F.col("split") == "train")
        return reference.medians_wide(reference.latest_rows(train, keys, REFERENCE_WINDOW), keys, feature_names(spec))

    df, _ = store.stored(spark, "reference_wide", key, build)
    return df


def plant_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plant_lines")
