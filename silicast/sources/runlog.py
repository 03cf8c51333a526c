"""Append-only run log of experiment results in the shared folder.

Each job appends long rows (run, job, series, model, subset, metric, value,
params) as Parquet; readers pick the best trials back with grouped
aggregates.  Appends of one run go to their own ``run=`` partition, so a
retried job overwrites only its own rows."""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import store

LOG_COLUMNS = ["job", "line_id", "model", "subset", "metric", "value", "params"]


def log_path(spark: SparkSession) -> str:
    return f"{store.shared_dir(spark)}/{store.namespace(spark)}/run_log"


def log_metrics(spark: SparkSession, job: str, metrics: DataFrame, model_col: str = "model",
                subset_col: str | None = "split", params: dict | None = None,
                metric_cols=("n", "mae", "rmse", "r2")) -> str:
    """Unpivot a metrics table into the log; returns the run id."""
    run = f"{job}-{datetime.utcnow():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    subset = F.col(subset_col).cast("string") if subset_col else F.lit(None).cast("string")
    model = F.col(model_col) if model_col in metrics.columns else F.lit(model_col)
    present = [c for c in metric_cols if c in metrics.columns]
    long = metrics.select("line_id", model.alias("model"), subset.alias("subset"),
                          *[F.col(c).cast("double").alias(c) for c in present]) \
        .unpivot(["line_id", "model", "subset"], present, "metric", "value")
    out = long.select(F.lit(job).alias("job"), "line_id", "model", "subset", "metric", "value",
                      F.lit(json.dumps(params or {}, sort_keys=True)).alias("params"),
                      F.lit(run).alias("run"), F.current_timestamp().alias("logged_at"))
    out.write.mode("append").partitionBy("run").parquet(log_path(spark))
    return run


def read_log(spark: SparkSession) -> DataFrame | None:
    p = log_path(spark)
    if not store.path_exists(spark, p):
        return None
    return spark.read.parquet(p)
