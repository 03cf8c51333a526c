"""Feature tables, baselines, splits, folds and reference statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics, reference
from ..operators.features import core_names, extended_names, feature_long, full_window_mean
from ..operators.splits import walk_forward_folds as assign_folds
from ..spec import DEFAULT_SPEC, feature_names
from . import base

SPEC = DEFAULT_SPEC
KEYS = list(SPEC.keys)
Y = SPEC.target
ANCHOR = SPEC.anchor


# ---- feature tables ---------------------------------------------------------

def core_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 188 core features of every line and hour of the hourly table, long form."""
    return feature_long(base.featured(spark, data_dir, SPEC), core_names(SPEC), SPEC)


def ewm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [f"{c}__ewm{h}h" for c in SPEC.history_columns for h in SPEC.ewm_halflives]
    return feature_long(base.featured(spark, data_dir, SPEC), names, SPEC)


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [n for n in extended_names(SPEC) if "__ewm" not in n]
    return feature_long(base.featured(spark, data_dir, SPEC), names, SPEC)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept for modelling with position, split and target.  The wide frame
    of 309 named features and the target is the stored table it reads."""
    tf = base.training_frame(spark, data_dir, SPEC)
    return tf.select(*KEYS, "hour", "position", "split", "target", "n_null_extended")


def inference_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return base.inference_frame(spark, data_dir, SPEC).select(*KEYS, "hour", "present", "n_null_core")


# ---- baselines --------------------------------------------------------------

def _forecast(df: DataFrame, predicted) -> DataFrame:
    return df.select(*KEYS, "hour", F.col(Y).alias("actual"), predicted.alias("predicted")) \
        .withColumn("residual", F.col("actual") - F.col("predicted"))


def persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction = the target exactly one hour earlier (NULL after a hole)."""
    h = base.hourly_wide(spark, data_dir, SPEC)
    return _forecast(h, full_window_mean(Y, -1, -1, KEYS))


def moving_average_forecast(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    h = base.hourly_wide(spark, data_dir, SPEC)
    return _forecast(h, full_window_mean(Y, -n, -1, KEYS))


def _train_mean(tf: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    w = Window.partitionBy(*KEYS)
    return tf.withColumn("predicted", F.avg(F.when(F.col("split") == "train", F.col("target"))).over(w))


def train_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    tf = _train_mean(base.training_frame(spark, data_dir, SPEC))
    return tf.select(*KEYS, "hour", F.col("target").alias("actual"), "predicted",
                     (F.col("target") - F.col("predicted")).alias("residual"), "split")


def mean_change_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor plus the mean train change of the line: a change model whose scoring
    needs no label."""
    from pyspark.sql import Window
    tf = base.training_frame(spark, data_dir, SPEC)
    w = Window.partitionBy(*KEYS)
    d = F.avg(F.when(F.col("split") == "train", F.col("target") - F.col(ANCHOR))).over(w)
    out = tf.withColumn("predicted", F.col(ANCHOR) + d)
    return out.select(*KEYS, "hour", "split", F.col("target").alias("actual"), "predicted",
                      (F.col("target") - F.col("predicted")).alias("residual"))


def _baseline_predictions(tf: DataFrame) -> DataFrame:
    """Persistence, 3-hour moving average and train mean on the frame's rows.

    On the training frame the target lags are present by construction, so
    persistence is the 1-hour lag and the moving average the mean of lags 1-3."""
    tm = _train_mean(tf)
    rows = tm.select(*KEYS, "hour", "split", F.col("target").alias("actual"),
                     F.col(f"{Y}__lag1h").alias("persistence"),
                     ((F.col(f"{Y}__lag1h") + F.col(f"{Y}__lag2h") + F.col(f"{Y}__lag3h")) / 3).alias("moving_average_3"),
                     F.col("predicted").alias("train_mean"))
    return rows.unpivot([*KEYS, "hour", "split", "actual"], ["persistence", "moving_average_3", "train_mean"],
                        "model", "predicted")


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tf = base.training_frame(spark, data_dir, SPEC)
    preds = _baseline_predictions(tf).join(metrics.train_range(tf, KEYS), KEYS)
    return metrics.regression_metrics(preds, [*KEYS, "model", "split"], target_range="target_range")


def tercile_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    tf = base.training_frame(spark, data_dir, SPEC).where(F.col("split") == "test")
    preds = tf.select(*KEYS, F.col("target").alias("actual"), F.col(f"{Y}__lag1h").alias("predicted"))
    return metrics.tercile_errors(preds, KEYS).select(*KEYS, "tercile", "n", "mae", "mean_residual", "q1", "q2")


def target_weights(spark: SparkSession, data_dir: str, strengths=(1.0, 2.0)) -> DataFrame:
    from pyspark.sql import Window
    tf = base.training_frame(spark, data_dir, SPEC).where(F.col("split") == "train")
    w = Window.partitionBy(*KEYS)
    lo, hi = F.min("target").over(w), F.max("target").over(w)
    x = tf.select(*KEYS, "hour", "target", lo.alias("lo"), hi.alias("hi")) \
        .withColumn("strength", F.explode(F.array(*[F.lit(float(s)) for s in strengths])))
    weight = F.when(F.col("hi") > F.col("lo"),
                    1 + F.col("strength") * (F.col("target") - F.col("lo")) / (F.col("hi") - F.col("lo"))) \
        .otherwise(F.lit(1.0))
    return x.select(*KEYS, "hour", "strength", weight.alias("weight"))


# ---- folds ------------------------------------------------------------------

def fold_rows(spark: SparkSession, data_dir: str, schemes=("expanding", "sliding"), gaps=(0, 3)) -> DataFrame:
    """Train and validation rows of the frame assigned to walk-forward folds,
    with every feature carried along."""
    tf = base.training_frame(spark, data_dir, SPEC).where(F.col("split").isin("train", "validation"))
    return assign_folds(tf, KEYS, "hour", schemes, gaps).withColumn("gap", F.col("gap").cast("int")) \
        .withColumn("fold", F.col("fold").cast("int"))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fold_rows(spark, data_dir)
    return f.select(*KEYS, "scheme", "gap", "fold", "hour", F.col("p").alias("position"), "role")


def cross_validate_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward scores of the zero-change model (prediction = anchor)."""
    f = fold_rows(spark, data_dir)
    g = [*KEYS, "scheme", "gap", "fold"]
    counts = f.groupBy(*g).agg(F.count_if(F.col("role") == "train").alias("n_train"),
                               F.count_if(F.col("role") == "validation").alias("n_val"))
    val = f.where(F.col("role") == "validation").select(*g, F.col("target").alias("actual"),
                                                        F.col(ANCHOR).alias("predicted"))
    m = metrics.regression_metrics(val, g)
    return counts.join(m, g, "left").select(*g, "n_train", "n_val", F.coalesce("n", F.lit(0)).alias("n"),
                                            "mae", "rmse", "r2")


# ---- reference statistics ---------------------------------------------------

def _train(spark, data_dir):
    return base.training_frame(spark, data_dir, SPEC).where(F.col("split") == "train")


def reference_state(spark: SparkSession, data_dir: str, window: int = 720) -> DataFrame:
    recent = reference.latest_rows(_train(spark, data_dir), KEYS, window)
    return reference.medians(recent, KEYS, feature_names(SPEC))


def approx_reference_state(spark: SparkSession, data_dir: str, window: int = 720) -> DataFrame:
    recent = reference.latest_rows(_train(spark, data_dir), KEYS, window)
    return reference.medians(recent, KEYS, feature_names(SPEC), approx=True)


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = _train(spark, data_dir).withColumn(Y, F.col("target"))
    return reference.ranges(tr, KEYS, feature_names(SPEC) + [Y])


def approx_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = _train(spark, data_dir).withColumn(Y, F.col("target"))
    return reference.ranges(tr, KEYS, feature_names(SPEC) + [Y], approx=True).drop("span")


def response_grid(spark: SparkSession, data_dir: str, steps: int = 21) -> DataFrame:
    """Evenly spaced settings of each lever from its p05 to its p95, per line."""
    r = feature_ranges(spark, data_dir).where(F.col("feature").isin(*SPEC.levers)) \
        .where(F.col("p05").isNotNull() & F.col("p95").isNotNull())
    return lever_grid(r, steps)


def lever_grid(ranges: DataFrame, steps: int) -> DataFrame:
    g = ranges.select(*KEYS, "feature", "p05", "p95", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step"))
    return g.select(*KEYS, "feature", F.col("step").cast("int").alias("step"),
                    (F.col("p05") + F.col("step") * (F.col("p95") - F.col("p05")) / F.lit(steps - 1)).alias("value"))
