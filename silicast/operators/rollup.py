"""Deduplication and bucket rollup of raw readings.

Plan shape: the readings are hash-partitioned once on (series key, slot).  Exact
duplicates can only occur inside one (key, slot) group, so the deduplication and
the rollup both run inside that single exchange; no second shuffle on all
columns is needed.  Each (key, slot) group is bounded by the logger rate (a few
thousand rows an hour at most), so a line that holds a large share of all rows
is still spread over many groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import slot_of, slot_start
from ..spec import DEFAULT_SPEC, STAT_SUFFIXES, SeriesSpec


def with_slot(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, step_seconds: int | None = None) -> DataFrame:
    step = step_seconds or spec.step_seconds
    return readings.withColumn("slot", slot_of(spec.time, step))


def distinct_readings(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC,
                      step_seconds: int | None = None) -> DataFrame:
    """Readings without exact duplicates (NULLs equal; NaN must already be NULL),
    with a ``slot`` column, hash-partitioned on (keys, slot)."""
    cols = readings.columns
    df = with_slot(readings, spec, step_seconds)
    return df.repartition(*spec.keys, "slot").dropDuplicates(cols + ["slot"])


def duplicate_counts(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per key: rows_in, rows_kept, rows_removed, removed_share.

    Counting is two-level (rows per distinct content, then per key) in the same
    (key, slot) partitioning, so only small count rows reach the second shuffle."""
    cols = readings.columns
    per_row = (with_slot(readings, spec).repartition(*spec.keys, "slot")
               .groupBy(*cols, "slot").agg(F.count(F.lit(1)).alias("k")))
    return (per_row.groupBy(*spec.keys)
            .agg(F.sum("k").alias("rows_in"), F.count(F.lit(1)).alias("rows_kept"))
            .withColumn("rows_removed", F.col("rows_in") - F.col("rows_kept"))
            .withColumn("removed_share", F.col("rows_removed") / F.col("rows_in")))


def rollup_aggregates(spec: SeriesSpec = DEFAULT_SPEC) -> list:
    aggs = [F.avg(c).alias(c) for c in spec.mean_only]
    for s in spec.sensors:
        aggs += [F.avg(s).alias(f"{s}__mean"),
                 F.coalesce(F.stddev_samp(s), F.lit(0.0)).alias(f"{s}__std"),
                 F.min(s).alias(f"{s}__min"),
                 F.max(s).alias(f"{s}__max")]
    aggs.append(F.count(F.lit(1)).alias("n_samples"))
    return aggs


def bucket_rollup(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, step_seconds: int | None = None,
                  time_name: str = "hour") -> DataFrame:
    """Wide bucket table from clean readings that carry a ``slot`` column:
    one row per (keys, slot) with the 80 statistics and ``n_samples``."""
    step = step_seconds or spec.step_seconds
    out = clean.groupBy(*spec.keys, "slot").agg(*rollup_aggregates(spec))
    return out.select(*spec.keys, slot_start("slot", step).alias(time_name), "slot",
                      *spec.statistics, "n_samples")


def hourly_wide(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, step_seconds: int | None = None,
                time_name: str = "hour") -> DataFrame:
    """Deduplicate, then roll each bucket up.  ``readings`` must have NaN as NULL."""
    return bucket_rollup(distinct_readings(readings, spec, step_seconds), spec, step_seconds, time_name)


def to_long(wide: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, time_name: str = "hour",
            extra: tuple[str, ...] = ("n_samples",)) -> DataFrame:
    """Unpivot the wide bucket table to (keys, time, statistic, value, extra...)."""
    return wide.unpivot([*spec.keys, time_name, *extra], list(spec.statistics), "statistic", "value") \
        .select(*spec.keys, time_name, "statistic", "value", *extra)


def stat_names_for(sensor: str) -> list[str]:
    return [f"{sensor}__{a}" for a in STAT_SUFFIXES]
