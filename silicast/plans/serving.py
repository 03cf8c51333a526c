"""Scoring jobs: the scoring bundle, completed points, history requests,
latest-hour predictions and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import reference, requests
from ..operators.features import add_features, known_count
from ..operators.models import FittedModel
from ..sources import store
from ..sources.tables import read_table
from ..spec import DEFAULT_SPEC, feature_names
from . import base, modeling, rejects

SPEC = DEFAULT_SPEC
KEYS = list(SPEC.keys)
NAMES = feature_names(SPEC)


def write_bundle(spark: SparkSession, data_dir: str, model: FittedModel, tf: DataFrame, preds: DataFrame) -> str:
    """Stores what scoring needs beside the model: test residuals (level scale),
    the reference state and each line's last 720 frame rows."""
    path = f"{modeling.champion_path(spark, data_dir)}/bundle"
    if store.path_exists(spark, f"{path}/last_rows/_SUCCESS"):
        return path
    preds.where(F.col("split") == "test").select(*KEYS, "hour", "actual", "predicted", "residual") \
        .write.mode("overwrite").parquet(f"{path}/test_residuals")
    base.reference_wide(spark, data_dir).write.mode("overwrite").parquet(f"{path}/reference_state")
    reference.latest_rows(tf, KEYS, base.REFERENCE_WINDOW).write.mode("overwrite").parquet(f"{path}/last_rows")
    return path


def scoring_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the bundle, reloads it and reports each component with a check that
    the reloaded model reproduces the stored test predictions."""
    tf = base.training_frame(spark, data_dir, SPEC)
    model = modeling.champion(spark, data_dir)
    preds = modeling.predictions(model, tf)
    path = write_bundle(spark, data_dir, model, tf, preds)
    reloaded = FittedModel.load(spark, modeling.champion_path(spark, data_dir))
    res = spark.read.parquet(f"{path}/test_residuals")
    again = modeling.predictions(reloaded, tf.where(F.col("split") == "test")) \
        .select(*KEYS, "hour", F.col("predicted").alias("_again"))
    diff = res.join(again, [*KEYS, "hour"]).agg(F.max(F.abs(F.col("predicted") - F.col("_again"))).alias("d")).first()
    last = spark.read.parquet(f"{path}/last_rows")
    refw = spark.read.parquet(f"{path}/reference_state")
    rows = [("model", len(reloaded.names), float(diff["d"] or 0.0)),
            ("test_residuals", res.count(), None),
            ("reference_state", refw.count(), None),
            ("last_rows", last.count(), None)]
    return spark.createDataFrame(rows, "component string, items long, max_abs_prediction_change double") \
        .withColumn("path", F.lit(path)) \
        .withColumn("feature_order", F.when(F.col("component") == "model",
                                            F.lit(",".join(reloaded.names))))


# ---- operating points -------------------------------------------------------

def checked_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests with their unknown names and the reason for a rejection, if any."""
    return requests.check_points(read_table(spark, data_dir, "score_requests"), base.reference_wide(spark, data_dir), SPEC)


def completed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = checked_points(spark, data_dir).where(F.col("reason").isNull()).select("point_id", *KEYS, "features")
    return requests.complete_points(acc, base.reference_wide(spark, data_dir), SPEC).drop("features")


def fill_from_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature of each accepted point, given or filled. Rejected points go to the quarantine
    table; how many features were given and filled for each point is stored beside."""
    rejects.keep(spark, data_dir, "score_requests")
    fill_counts(spark, data_dir)
    acc = checked_points(spark, data_dir).where(F.col("reason").isNull()).select("point_id", *KEYS, "features")
    return requests.filled_long(acc, base.reference_wide(spark, data_dir), SPEC)


def fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Given and filled features per accepted point (stored)."""
    key = base._key(spark, data_dir, ["readings", "score_requests"], SPEC, job="fill_counts")
    given = F.size(F.filter(F.map_values("features"), lambda v: v.isNotNull() & ~F.isnan(v)))
    df, _ = store.stored(spark, "fill_counts", key, lambda: checked_points(spark, data_dir).where("reason IS NULL").select(
        "point_id", *KEYS, given.alias("n_given"), (F.lit(len(NAMES)) - given).alias("n_filled")))
    return df


def validate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    from . import backtest
    return requests.validate_points(read_table(spark, data_dir, "score_requests"),
                                    backtest.feature_ranges(spark, data_dir), SPEC) \
        .select("point_id", *KEYS, "issues", "route")


def score_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the accepted points; the others go to the quarantine table."""
    rejects.keep(spark, data_dir, "score_requests")
    model = modeling.champion(spark, data_dir)
    pts = completed_points(spark, data_dir)
    p = model.transform(pts, ["point_id", *KEYS, "n_given", "n_filled"])
    return p.select("point_id", *KEYS, F.round("prediction", 4).alias("prediction"), "n_given", "n_filled")


# ---- history requests -------------------------------------------------------

def _checked_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_history(read_table(spark, data_dir, "history_requests"), SPEC)


def validate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and issues of every history request. Rejected ones go to the quarantine table, the
    completed hourly records of the valid ones are stored."""
    rejects.keep(spark, data_dir, "history_requests")
    completed_history(spark, data_dir)
    return _checked_history(spark, data_dir)


def completed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed hourly records of valid requests (stored)."""
    key = base._key(spark, data_dir, ["readings", "history_requests"], SPEC, job="completed_history")
    df, _ = store.stored(spark, "completed_history", key, lambda: requests.history_hourly(
        read_table(spark, data_dir, "history_requests"), _checked_history(spark, data_dir), base.reference_wide(spark, data_dir), SPEC))
    return df


def latest_hour_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request: the 309 features at its last record's hour, computed from
    its own records by clock, then completed from the line's reference state.
    Adds n_computed and n_filled."""
    recs = completed_history(spark, data_dir)
    feats = add_features(recs, SPEC, keys=["request_id"])
    w = Window.partitionBy("request_id").orderBy(F.col("seq").desc())
    last = feats.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    ref = base.reference_wide(spark, data_dir).select(*KEYS, *[F.col(n).alias(f"_ref__{n}") for n in NAMES])
    x = last.join(ref, KEYS, "left")
    n_comp = known_count(NAMES)
    return x.select("request_id", *KEYS, "hour",
                    *[F.coalesce(F.col(n), F.col(f"_ref__{n}")).alias(n) for n in NAMES],
                    *[F.col(n).isNotNull().alias(f"_c__{n}") for n in NAMES],
                    n_comp.alias("n_computed"), (F.lit(len(NAMES)) - n_comp).alias("n_filled"))


def latest_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = latest_hour_wide(spark, data_dir)
    arr = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("value"),
                             F.when(F.col(f"_c__{n}"), "computed").otherwise("filled").alias("source"))
                    for n in NAMES])
    return wide.select("request_id", *KEYS, "hour", F.inline(arr))


def score_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-hour predictions of every valid history request, and of the last
    grid hour of every line (request_id NULL), in one scoring pass. Rejected requests go
    to the quarantine table."""
    rejects.keep(spark, data_dir, "history_requests")
    model = modeling.champion(spark, data_dir)
    req = latest_hour_wide(spark, data_dir).select("request_id", *KEYS, "hour", *NAMES, "n_computed", "n_filled")
    inf = base.inference_frame(spark, data_dir, SPEC)
    w = Window.partitionBy(*KEYS).orderBy(F.col("hour").desc())
    last = inf.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    ref = base.reference_wide(spark, data_dir).select(*KEYS, *[F.col(n).alias(f"_ref__{n}") for n in NAMES])
    n_comp = known_count(NAMES)
    lines = last.join(ref, KEYS, "left").select(
        F.lit(None).cast("long").alias("request_id"), *KEYS, "hour",
        *[F.coalesce(F.col(n), F.col(f"_ref__{n}")).alias(n) for n in NAMES],
        n_comp.alias("n_computed"), (F.lit(len(NAMES)) - n_comp).alias("n_filled"))
    both = req.unionByName(lines)
    p = model.transform(both, ["request_id", *KEYS, "hour", "n_computed", "n_filled"])
    return p.select("request_id", *KEYS, "hour", F.round("prediction", 4).alias("prediction"),
                    "n_computed", "n_filled")


def spec_alerts(spark: SparkSession, data_dir: str, default_limit: float = 2.0) -> DataFrame:
    """red above the line's limit, amber above limit - test MAE, else green."""
    scored = score_latest(spark, data_dir)
    lines = base.plant_lines(spark, data_dir).select(*KEYS, "spec_limit_pct")
    tf = base.training_frame(spark, data_dir, SPEC)
    model = modeling.champion(spark, data_dir)
    from ..operators import metrics
    test = modeling.predictions(model, tf.where(F.col("split") == "test"))
    margin = metrics.regression_metrics(test, KEYS).select(*KEYS, F.col("mae").alias("margin"))
    x = scored.join(lines, KEYS, "left").join(margin, KEYS, "left") \
        .withColumn("threshold", F.coalesce("spec_limit_pct", F.lit(default_limit)))
    level = (F.when(F.col("prediction") > F.col("threshold"), "red")
             .when(F.col("prediction") > F.col("threshold") - F.coalesce("margin", F.lit(0.0)), "amber")
             .otherwise("green"))
    return x.select("request_id", *KEYS, "hour", "prediction", "threshold", "margin", level.alias("level"))
