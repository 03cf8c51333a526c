"""Model training, comparison and walk-forward validation jobs.

Walk-forward fits are made for each line on its own rows. Elsewhere one pooled
model serves every line (lines share the feature definitions and the physics);
metrics are per line.  The champion - a boosted-tree change
model stopped early on validation error - is fitted once per input and stored
in the shared folder with its feature order, so every scoring job reloads it.
Independent pooled fits are submitted concurrently from
driver threads; each fit is itself a distributed MLlib job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics
from ..operators.features import family_names
from ..operators.models import FittedModel, fit_boosted, fit_forest, fit_linear
from ..operators.series_models import fit_folds, fit_series, model_rows, score_series
from ..sources import runlog, store
from ..spec import DEFAULT_SPEC, ModelSettings, feature_names
from . import backtest, base

SPEC = DEFAULT_SPEC
KEYS = list(SPEC.keys)
ANCHOR = SPEC.anchor
SETTINGS = ModelSettings()
PARALLEL_FITS = 8


def _parallel(fns):
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as ex:
        return list(ex.map(lambda f: f(), fns))


def frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return base.training_frame(spark, data_dir, SPEC)


def _split(tf: DataFrame, name: str) -> DataFrame:
    return tf.where(F.col("split") == name)


def champion(spark: SparkSession, data_dir: str, settings: ModelSettings = SETTINGS) -> FittedModel:
    """The stored boosted-tree change model, fitted on train, stopped on validation."""
    key = base._key(spark, data_dir, ["readings"], SPEC, settings=asdict(settings), model="champion")
    path = store.table_path(spark, "champion", key)
    if store.path_exists(spark, f"{path}/meta/_SUCCESS"):
        return FittedModel.load(spark, path)
    tf = frame(spark, data_dir)
    m = fit_boosted(_split(tf, "train"), _split(tf, "validation"), feature_names(SPEC), settings,
                    anchor=ANCHOR, kind="boosted_trees_delta")
    m.save(path)
    return FittedModel.load(spark, path)


def champion_path(spark: SparkSession, data_dir: str, settings: ModelSettings = SETTINGS) -> str:
    key = base._key(spark, data_dir, ["readings"], SPEC, settings=asdict(settings), model="champion")
    return store.table_path(spark, "champion", key)


def predictions(model: FittedModel, tf: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Scores every frame row: keys, hour, split, actual, predicted, residual."""
    p = model.transform(tf, [*KEYS, "hour", "split", "target", *extra], out="predicted")
    return p.withColumnRenamed("target", "actual").withColumn("residual", F.col("actual") - F.col("predicted"))


def scored_metrics(preds: DataFrame, tf: DataFrame, group: list[str]) -> DataFrame:
    return metrics.regression_metrics(preds.join(metrics.train_range(tf, KEYS), KEYS), group,
                                      target_range="target_range")


def train_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main training job: metrics per line and split of the stored champion.

    Writes the hourly table and training frame (shared stored tables), stores
    the model with its feature order, the scoring bundle (test residuals,
    reference state, last 720 rows per line) and logs the run."""
    from . import serving
    tf = frame(spark, data_dir)
    model = champion(spark, data_dir)
    preds = predictions(model, tf)
    out = scored_metrics(preds, tf, [*KEYS, "split"])
    serving.write_bundle(spark, data_dir, model, tf, preds)
    runlog.log_metrics(spark, "train_champion", out.withColumn("model", F.lit(model.kind)),
                       params={**SETTINGS.as_map(), "input": store.input_id(spark, data_dir), "rounds": model.info["rounds"], "scale": model.scale},
                       metric_cols=("n", "mae", "rmse", "r2", "mae_pct_range"))
    return out.select(*KEYS, "split", "n", "mae", "rmse", "r2", "mae_pct_range")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-target boosted trees, early-stopped on validation; every frame row scored."""
    key = base._key(spark, data_dir, ["readings"], SPEC, settings=asdict(SETTINGS), model="level")
    path = store.table_path(spark, "boosted_trees", key)
    if store.path_exists(spark, f"{path}/meta/_SUCCESS"):
        m = FittedModel.load(spark, path)
    else:
        tf = frame(spark, data_dir)
        m = fit_boosted(_split(tf, "train"), _split(tf, "validation"), feature_names(SPEC), SETTINGS)
        m.save(path)
    return predictions(m, frame(spark, data_dir)).select(*KEYS, "hour", "split", "actual", "predicted", "residual")


def _candidates(tf: DataFrame, names: list[str] | None = None) -> dict[str, FittedModel]:
    names = names or feature_names(SPEC)
    tr, va = _split(tf, "train"), _split(tf, "validation")
    fns = {
        "boosted_trees": lambda: fit_boosted(tr, va, names, SETTINGS),
        "boosted_trees_delta": lambda: fit_boosted(tr, va, names, SETTINGS, anchor=ANCHOR),
        "ridge": lambda: fit_linear(tr, names, "ridge", alpha=1.0),
    }
    fitted = _parallel(list(fns.values()))
    return dict(zip(fns, fitted))


MODEL_JOBS = {"boosted_trees": "candidates", "boosted_trees_delta": "candidates", "ridge": "candidates",
              "elastic_net": "linear", "random_forest": "forest"}


def model_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Where the pooled candidates are stored."""
    key = base._key(spark, data_dir, ["readings"], SPEC, settings=asdict(SETTINGS), model="stored_candidates")
    return {name: store.table_path(spark, f"{job}_{name}", key) for name, job in MODEL_JOBS.items()}


def all_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of every pooled candidate, read from what their jobs have stored."""
    return candidate_predictions(spark, data_dir) \
        .unionByName(linear_predictions(spark, data_dir).where("model = 'elastic_net'")) \
        .unionByName(forest_predictions(spark, data_dir).withColumn("model", F.lit("random_forest")))


def candidate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the three candidate families on every frame row (stored)."""
    key = base._key(spark, data_dir, ["readings"], SPEC, settings=asdict(SETTINGS), model="candidates")

    def build():
        tf = frame(spark, data_dir)
        ms = _candidates(tf)
        for name, m in ms.items():
            m.save(model_paths(spark, data_dir)[name])
        parts = [predictions(m, tf).withColumn("model", F.lit(name)) for name, m in ms.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    df, _ = store.stored(spark, "candidate_predictions", key, build)
    return df


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    tf = frame(spark, data_dir)
    preds = candidate_predictions(spark, data_dir).where(F.col("split").isin("validation", "test"))
    m = metrics.regression_metrics(preds, [*KEYS, "model", "split"])
    val = m.where(F.col("split") == "validation").select(*KEYS, "model", F.col("mae").alias("_vm"))
    ranked = metrics.rank_within(val, KEYS, [F.col("_vm").asc_nulls_last(), "model"])
    out = m.join(ranked.drop("_vm"), [*KEYS, "model"])
    runlog.log_metrics(spark, "compare_models", out, params={"input": store.input_id(spark, data_dir)})
    return out.select(*KEYS, "model", "split", "n", "mae", "rmse", "r2", "rank")


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of ridge and elastic net on every frame row (stored)."""
    key = base._key(spark, data_dir, ["readings"], SPEC, model="linear")

    def build():
        tf = frame(spark, data_dir)
        names = feature_names(SPEC)
        tr = _split(tf, "train")
        ridge, enet = _parallel([lambda: fit_linear(tr, names, "ridge", alpha=1.0),
                                 lambda: fit_linear(tr, names, "elastic_net", alpha=0.01, l1_ratio=0.5)])
        enet.save(model_paths(spark, data_dir)["elastic_net"])
        return predictions(ridge, tf).withColumn("model", F.lit("ridge")) \
            .unionByName(predictions(enet, tf).withColumn("model", F.lit("elastic_net")))

    df, _ = store.stored(spark, "linear_predictions", key, build)
    return df


def linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge and elastic net on train-fitted imputation and scaling, scored per split."""
    out = metrics.regression_metrics(linear_predictions(spark, data_dir), [*KEYS, "model", "split"])
    runlog.log_metrics(spark, "linear_models", out, params={"input": store.input_id(spark, data_dir)})
    return out


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the random forest on every frame row (stored)."""
    key = base._key(spark, data_dir, ["readings"], SPEC, model="forest")

    def build():
        tf = frame(spark, data_dir)
        rf = fit_forest(_split(tf, "train"), feature_names(SPEC), num_trees=300, min_leaf=5)
        rf.save(model_paths(spark, data_dir)["random_forest"])
        return predictions(rf, tf)

    df, _ = store.stored(spark, "forest_predictions", key, build)
    return df


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (300 trees, 5 rows per leaf, half the features per split)."""
    out = metrics.regression_metrics(forest_predictions(spark, data_dir), [*KEYS, "split"])
    runlog.log_metrics(spark, "random_forest", out.withColumn("model", F.lit("random_forest")), params={"input": store.input_id(spark, data_dir)})
    return out


# ---- walk-forward validation ----------------------------------------------

def settings_map(settings: ModelSettings) -> Column:
    values = settings.as_map() | {"seed": float(settings.seed)}
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


def variants(series: DataFrame, settings: list[ModelSettings]) -> DataFrame:
    """A row for each series and settings: variant, its number, settings, and features, null for all."""
    options = F.array(*[F.struct(F.lit(i).alias("variant"), settings_map(x).alias("settings")) for i, x in enumerate(settings)])
    return series.select(*series.columns, F.inline(options)).withColumn("features", F.lit(None).cast("array<string>"))


def fit_lines(tf: DataFrame, models: DataFrame) -> DataFrame:
    """A change model for each row of ``models``, fitted on the train rows of its line and stopped on
    validation: the nodes of its trees."""
    known = tf.where("split IN ('train', 'validation')")
    return fit_series(model_rows(known, KEYS, feature_names(SPEC), ANCHOR, F.col("split")), models, KEYS, feature_names(SPEC))


def scored_by_line(points: DataFrame, nodes: DataFrame, keep: list[str]) -> DataFrame:
    """Scores each point with the model of its line."""
    return score_series(points, nodes, KEYS, keep, feature_names(SPEC), ANCHOR)


def line_predictions(nodes: DataFrame, tf: DataFrame) -> DataFrame:
    """Scores frame rows with the model of their line: keys, hour, split, anchor, actual, predicted, residual."""
    p = scored_by_line(tf, nodes, [*KEYS, "hour", "split", "target", ANCHOR]).withColumnRenamed("target", "actual")
    return p.withColumn("residual", F.col("actual") - F.col("predicted"))


def fitted_folds(spark: SparkSession, data_dir: str, trials: list[ModelSettings], schemes: tuple[str, ...] = ("expanding",),
                 gaps: tuple[int, ...] = (3,)) -> DataFrame:
    """Validation predictions of the change model of every trial and fold, stored.

    Each line's folds are fitted on its own rows, so no train row is later than a validation
    row. Folds are dealt to tasks; all trials of a fold share its prepared rows."""
    key = base._key(spark, data_dir, ["readings"], SPEC, trials=[asdict(t) for t in trials], schemes=schemes, gaps=gaps)
    group = [*KEYS, "scheme", "gap", "fold"]

    def build():
        rows = model_rows(backtest.fold_rows(spark, data_dir, schemes, gaps), group, feature_names(SPEC), ANCHOR, F.col("role"))
        return fit_folds(rows, variants(rows.select(*group).distinct(), trials), group, feature_names(SPEC)).withColumnRenamed("variant", "trial")

    df, _ = store.stored(spark, "fold_predictions", key, build)
    return df


def fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of every walk-forward fit: the default settings (trial NULL) on
    the folds of every scheme and gap, and every searched setting on expanding folds with a gap of 3."""
    default = fitted_folds(spark, data_dir, [SETTINGS], ("expanding", "sliding"), (0, 3)).withColumn("trial", F.lit(None).cast("int"))
    return default.unionByName(fitted_folds(spark, data_dir, search_space())) \
        .select(*KEYS, "scheme", "gap", "fold", "trial", "hour", "actual", "predicted")


def cv_scores(spark: SparkSession, data_dir: str, preds: DataFrame, schemes: tuple[str, ...] = ("expanding",),
              gaps: tuple[int, ...] = (3,)) -> DataFrame:
    """Per line, scheme, gap, fold and trial of these predictions: n_train, n_val, n, mae, rmse, r2.
    A fold that could not be scored has n = 0 and a null trial."""
    g = [*KEYS, "scheme", "gap", "fold"]
    counts = backtest.fold_rows(spark, data_dir, schemes, gaps).groupBy(*g).agg(
        F.count_if(F.col("role") == "train").alias("n_train"), F.count_if(F.col("role") == "validation").alias("n_val"))
    return counts.join(metrics.regression_metrics(preds, [*g, "trial"]), g, "left") \
        .select(*g, "trial", "n_train", "n_val", F.coalesce("n", F.lit(0)).alias("n"), "mae", "rmse", "r2")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = fitted_folds(spark, data_dir, [SETTINGS], ("expanding", "sliding"), (0, 3)).where("scheme = 'expanding' AND gap = 3")
    out = cv_scores(spark, data_dir, preds)
    runlog.log_metrics(spark, "cross_validate", out.withColumn("model", F.lit("boosted_trees_delta")),
                       subset_col="fold")
    return out.select(*KEYS, "fold", "n_train", "n_val", "n", "mae", "rmse", "r2")


def cv_scheme_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    schemes, gaps = ("expanding", "sliding"), (0, 3)
    cv = cv_scores(spark, data_dir, fitted_folds(spark, data_dir, [SETTINGS], schemes, gaps), schemes, gaps)
    return cv.where(F.col("n") > 0).groupBy(*KEYS, "scheme", "gap").agg(
        F.count(F.lit(1)).cast("int").alias("folds"), F.avg("mae").alias("mean_mae"),
        F.stddev_samp("mae").alias("std_mae"), F.avg("r2").alias("mean_r2"), F.stddev_samp("r2").alias("std_r2"))


def search_space(n_trials: int = 20, seed: int = 7) -> list[ModelSettings]:
    """A seeded candidate list of boosted-tree settings."""
    import random
    rnd = random.Random(seed)
    out = []
    for _ in range(n_trials):
        out.append(replace(SETTINGS, step_size=rnd.choice([0.03, 0.05, 0.1, 0.2]),
                           max_depth=rnd.choice([2, 3, 4, 5]),
                           min_instances_per_node=rnd.choice([2, 5, 10, 20]),
                           subsampling_rate=rnd.choice([0.6, 0.8, 1.0]),
                           feature_subset_strategy=rnd.choice(["all", "0.5", "0.8"]),
                           min_info_gain=rnd.choice([0.0, 0.001, 0.01])))
    return out


def parameter_search(spark: SparkSession, data_dir: str, n_trials: int = 20) -> DataFrame:
    """Every trial's walk-forward error (expanding, gap 3) on train + validation rows.

    The trials table and the best parameters per line are stored; a rerun over
    unchanged input reads them back without fitting."""
    trials = search_space(n_trials)
    key = base._key(spark, data_dir, ["readings"], SPEC, trials=[asdict(t) for t in trials])

    def build():
        cv = cv_scores(spark, data_dir, fitted_folds(spark, data_dir, trials))
        agg = cv.where(F.col("n") > 0).groupBy(*KEYS, "trial").agg(
            F.count(F.lit(1)).cast("int").alias("folds"), F.avg("mae").alias("mean_mae"),
            F.stddev_samp("mae").alias("std_mae"))
        params = F.element_at(F.array(*[
            F.create_map(*[x for k, v in t.as_map().items() for x in (F.lit(k), F.lit(float(v)))])
            for t in trials]), F.col("trial") + 1)
        ranked = metrics.rank_within(agg.withColumn("params", params), KEYS,
                                     [F.col("mean_mae").asc_nulls_last(), "trial"], "_r")
        res = ranked.withColumn("best", F.col("_r") == 1).drop("_r")
        return res.select(*KEYS, "trial", "params", "folds", "mean_mae", "std_mae", "best")

    trials_table, reused = store.stored(spark, "parameter_search", key, build)
    best_path = store.table_path(spark, "best_parameters", key)
    if not reused or not store.path_exists(spark, f"{best_path}/_SUCCESS"):
        trials_table.where("best").write.mode("overwrite").parquet(best_path)
    return trials_table
