"""Ingest jobs: CSV exports (batch and streaming), streaming hourly and feature
tables, and the merge of late readings into a stored hourly table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rollup
from ..operators.features import core_names, feature_long
from ..sources import csv_exports, store
from ..sources.tables import read_table
from ..spec import DEFAULT_SPEC
from ..streaming import hourly as streaming
from . import base

SPEC = DEFAULT_SPEC
KEYS = list(SPEC.keys)


def _run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder of this run in the shared folder."""
    return f"{store.shared_dir(spark)}/silicast-runs/{job}/{uuid.uuid4().hex}"


# ---- CSV exports ------------------------------------------------------------

def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings parsed from the raw export lines.  The readings and the
    quarantine of invalid lines are written to the shared store, together with
    the NULL cell count per column."""
    key = base._key(spark, data_dir, ["reading_lines"], SPEC, job="csv")
    lines = read_table(spark, data_dir, "reading_lines")
    readings, quarantine = csv_exports.parse_lines(lines, SPEC)
    parsed, _ = store.stored(spark, "csv_readings", key, lambda: readings)
    store.stored(spark, "csv_quarantine", key, lambda: quarantine)
    store.stored(spark, "csv_null_cells", key, lambda: csv_exports.null_cells(parsed, SPEC))
    return parsed


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "reading_lines")
    return csv_exports.parse_lines(lines, SPEC)[1]


def csv_null_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_exports.null_cells(ingest_csv_exports(spark, data_dir), SPEC)


def streaming_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files land one by one in file-name order and are parsed by a file
    stream; the run stops half-way and resumes from its checkpoint, and each
    batch's rows and quarantine are appended under the batch id, so a replayed
    batch rewrites its own rows and a line is never lost or repeated."""
    run = _run_dir(spark, "streaming_csv_ingest")
    lines = read_table(spark, data_dir, "reading_lines")
    files = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    landing, sink, quarantine_sink, ck = f"{run}/landing", f"{run}/readings", f"{run}/quarantine", f"{run}/checkpoint"

    def land(names):
        for i, name in names:
            lines.where(F.col("file_name") == name).coalesce(1).write.mode("overwrite") \
                .parquet(f"{landing}/file={i:06d}")

    def batch(df: DataFrame, epoch: int) -> None:
        readings, quarantine = csv_exports.parse_lines(df, SPEC)
        readings.write.mode("overwrite").parquet(f"{sink}/batch={epoch}")
        quarantine.write.mode("overwrite").parquet(f"{quarantine_sink}/batch={epoch}")

    def run_stream():
        src = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        q = src.writeStream.foreachBatch(batch).option("checkpointLocation", ck).trigger(availableNow=True).start()
        q.awaitTermination()

    indexed = list(enumerate(files))
    half = max(1, len(indexed) // 2)
    land(indexed[:half])
    run_stream()
    land(indexed[half:])
    run_stream()
    if not store.path_exists(spark, sink):
        return csv_exports.parse_lines(lines.limit(0), SPEC)[0]
    return spark.read.parquet(sink).drop("batch")


# ---- streaming hourly and feature tables -------------------------------------

def by_arrival_day(raw: DataFrame, path: str) -> list:
    """Writes readings to a folder for each day of arrival, in one pass, and returns the days in order.
    A day is one file, unless Spark splits it for its size."""
    raw.where("ingested_at IS NOT NULL").withColumn("arrival_day", F.to_date("ingested_at")).hint("rebalance", "arrival_day") \
        .write.partitionBy("arrival_day").parquet(path)
    days = raw.sparkSession.read.parquet(path).select(F.col("arrival_day").cast("string")).distinct()
    return sorted(r[0] for r in days.collect())


def _stream_twice(spark, data_dir, run, feature_store=None):
    """Replays readings by arrival day; processes the first half, stops, then
    resumes from the checkpoint for the rest. Each day is read from its own folder."""
    raw = read_table(spark, data_dir, "readings")
    landing = f"{run}/landing"
    hourly_store, ck = f"{run}/hourly", f"{run}/checkpoint"
    days = by_arrival_day(raw, f"{run}/arrivals")
    half = max(1, len(days) // 2)
    for i, d in enumerate(days):
        spark.read.schema(raw.schema).parquet(f"{run}/arrivals/arrival_day={d}").write.mode("overwrite").parquet(f"{landing}/arrival={i:06d}")
        if i == half - 1:
            streaming.run_hourly_stream(spark, f"{landing}/*", raw.schema, hourly_store, ck, SPEC, feature_store)
    streaming.run_hourly_stream(spark, f"{landing}/*", raw.schema, hourly_store, ck, SPEC, feature_store)
    return hourly_store


def streaming_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, "streaming_hourly_rollup")
    hourly_store = _stream_twice(spark, data_dir, run)
    wide = streaming.latest_versions(spark, hourly_store, [*KEYS, "slot"])
    return rollup.to_long(wide, SPEC)


def streaming_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, "streaming_feature_refresh")
    feature_store = f"{run}/features"
    _stream_twice(spark, data_dir, run, feature_store)
    wide = streaming.latest_versions(spark, feature_store, [*KEYS, "slot"])
    return feature_long(wide, core_names(SPEC), SPEC)


# ---- late rows --------------------------------------------------------------

def arrival_cutoff(raw: DataFrame, share: float = 0.9, coarse_seconds: int = 3600):
    """Smallest ingested_at C with at least ``share`` of rows at or before it.

    Exact and two-level: counts per coarse arrival bucket locate the bucket
    where the running share crosses, then counts per distinct value inside
    that one bucket give C.  Only bucket counts reach the driver."""
    n = raw.count()
    need = int(-(-share * n // 1))
    # Zone-less throughout, so the session's time zone can't shift the cutoff.
    seconds = F.unix_date(F.to_date("ingested_at")) * F.lit(86_400).cast("long") + F.hour("ingested_at") * 3600
    bucket = F.floor(seconds / coarse_seconds)
    buckets = raw.groupBy(bucket.alias("b")).count().orderBy("b").collect()
    run = 0
    target_b, before = None, 0
    for r in buckets:
        if run + r["count"] >= need:
            target_b, before = r["b"], run
            break
        run += r["count"]
    inside = raw.where(bucket == target_b).groupBy("ingested_at").count() \
        .orderBy("ingested_at").collect()
    for r in inside:
        before += r["count"]
        if before >= need:
            return r["ingested_at"]
    return inside[-1]["ingested_at"] if inside else None


def late_row_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the hourly table from the first 90% of arrivals, then merges the
    late rows: every (line, hour) they touch is recomputed from all its clean
    readings and replaces the stored rows, day partitions are rewritten in
    place (dynamic partition overwrite), other hours are untouched."""
    run = _run_dir(spark, "late_row_upsert")
    table = f"{run}/hourly"
    raw = base.readings(spark, data_dir, SPEC)
    cutoff = F.lit(str(arrival_cutoff(raw))).cast("timestamp_ntz")
    early = raw.where(F.col("ingested_at") <= cutoff)
    late = raw.where(F.col("ingested_at") > cutoff)
    first = rollup.hourly_wide(early, SPEC).withColumn("changed", F.lit(False)).withColumn("day", F.to_date("hour"))
    first.write.mode("overwrite").partitionBy("day").parquet(table)

    touched = rollup.with_slot(late, SPEC).select(*KEYS, "slot").distinct()
    recomputed = rollup.bucket_rollup(
        rollup.distinct_readings(raw, SPEC).join(touched, [*KEYS, "slot"], "left_semi"), SPEC) \
        .withColumn("changed", F.lit(True)).withColumn("day", F.to_date("hour"))
    days = recomputed.select("day").distinct()
    stored = spark.read.parquet(table).join(days, "day", "left_semi")
    kept = stored.join(recomputed.select(*KEYS, "slot"), [*KEYS, "slot"], "left_anti")
    merged = kept.unionByName(recomputed.select(*kept.columns)).checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)
    final = spark.read.parquet(table).drop("day")
    return rollup.to_long(final, SPEC, extra=("n_samples", "changed"))
