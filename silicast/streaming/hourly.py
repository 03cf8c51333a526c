"""Structured Streaming maintenance of the hourly table and the feature table.

Readings arrive as files in a landing folder.  The stream removes exact
duplicates across all batches (state keyed by the full row, no watermark, so a
row arriving days late still updates its hour), rolls hours up with built-in
streaming aggregates in update mode, and upserts each batch's changed hours
into a versioned store: every batch writes its changed rows under its own
``version=`` folder (rewriting that folder if the batch is replayed after a
restart), and readers take the newest version per key (merge on read).

A batch takes the waiting files up to a volume, not a number of files: each batch
has a fixed cost (it commits the state of every partition), which a backlog of many
small files would pay over and over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import nan_to_null, slot_of, slot_start
from ..operators.features import add_features, core_names
from ..operators.rollup import rollup_aggregates
from ..sources import store
from ..spec import DEFAULT_SPEC, SeriesSpec

#: Bytes of files that one batch takes (at least one file).
BATCH_BYTES = 256 << 20


def latest_versions(spark: SparkSession, path: str, keys: list[str], only: DataFrame | None = None) -> DataFrame | None:
    """Current view of a versioned store: the newest version of each key, or of the keys in ``only``."""
    if not store.path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if only is not None:
        df = df.join(only, keys, "left_semi")
    w = Window.partitionBy(*keys).orderBy(F.col("version").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "version")


def _write_version(df: DataFrame, path: str, version: int) -> None:
    files = df.sparkSession.sparkContext.defaultParallelism
    df.coalesce(files).write.mode("overwrite").parquet(f"{path}/version={version}")


def hourly_stream(spark: SparkSession, landing: str, schema: T.StructType, spec: SeriesSpec = DEFAULT_SPEC,
                  batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Streaming wide hourly statistics of the readings landing in ``landing``."""
    raw = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(landing)
    measures = set(spec.measures)
    clean = raw.select([nan_to_null(c).alias(c) if c in measures else F.col(c) for c in raw.columns])
    clean = clean.withColumn("slot", slot_of(spec.time, spec.step_seconds)).dropDuplicates(raw.columns + ["slot"])
    agg = clean.groupBy(*spec.keys, "slot").agg(*rollup_aggregates(spec))
    return agg


def run_hourly_stream(spark: SparkSession, landing: str, schema: T.StructType, hourly_store: str, checkpoint: str,
                      spec: SeriesSpec = DEFAULT_SPEC, feature_store: str | None = None, batch_bytes: int = BATCH_BYTES) -> None:
    """Processes everything in ``landing`` and stops; rerun to resume from the checkpoint."""
    keys = list(spec.keys)
    step = spec.step_seconds

    def upsert(batch: DataFrame, epoch: int) -> None:
        changed = batch.select(*keys, slot_start("slot", step).alias("hour"), "slot", *spec.statistics, "n_samples")
        changed = changed.persist()
        if changed.isEmpty():
            changed.unpersist()
            return
        _write_version(changed, hourly_store, epoch)
        if feature_store:
            refresh_features(spark, changed, hourly_store, feature_store, epoch, spec)
        changed.unpersist()

    q = (hourly_stream(spark, landing, schema, spec, batch_bytes).writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def refresh_features(spark: SparkSession, changed: DataFrame, hourly_store: str, feature_store: str, epoch: int,
                     spec: SeriesSpec = DEFAULT_SPEC, follow: int = 6) -> None:
    """Recomputes the core features of the changed hours and of the ``follow``
    hours after each, from the current hourly table, and upserts them."""
    keys = list(spec.keys)
    lookback = max(max(spec.rolling_windows), max(spec.sensor_lags), max(spec.target_lags))

    def around(before: int) -> DataFrame:
        """Hours from ``before`` ahead of a changed one to ``follow`` after it."""
        return changed.select(*keys, F.explode(F.sequence(F.col("slot") - before, F.col("slot") + follow)).alias("slot")).distinct()

    window = latest_versions(spark, hourly_store, [*keys, "slot"], only=around(lookback))
    feats = add_features(window, spec, keys, core_only=True).join(around(0), [*keys, "slot"])
    names = core_names(spec)
    _write_version(feats.select(*keys, "hour", "slot", *names), feature_store, epoch)


def land_in_order(df: DataFrame, landing: str, order_col: str, bucket_seconds: int = 86400) -> list[str]:
    """Replays a table as arriving files: one landing folder per arrival bucket,
    written in arrival order so the file stream sees them in that order.

    Returns the folders written.  The loop runs once per arrival bucket (days),
    not per row."""
    b = df.withColumn("_bucket", F.floor(F.unix_micros(F.col(order_col).cast("timestamp")) / (bucket_seconds * 1e6)))
    buckets = [r[0] for r in b.select("_bucket").distinct().orderBy("_bucket").collect()]
    written = []
    for i, k in enumerate(buckets):
        p = f"{landing}/arrival={i:06d}"
        b.where(F.col("_bucket") == k).drop("_bucket").write.mode("overwrite").parquet(p)
        written.append(p)
    return written
