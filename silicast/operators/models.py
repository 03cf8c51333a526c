"""Model fitting and batch scoring on MLlib.

* Learned preprocessing (median imputation, standardisation) is fitted on the
  train rows only, as one Spark aggregate whose single result row (a few
  hundred numbers) is the only thing brought to the driver. Medians come from
  quantile sketches of bounded size, which merge across partitions.
* A change model is fitted on ``label - anchor``, and :class:`FittedModel` adds the
  anchor back, so scoring never needs the label.  A learner that predicts no
  change reproduces persistence.
* Boosting has no fixed number of rounds. It goes on until it has run twice as
  long as its best round on held-out rows, then MLlib fits that number of rounds.
* A change model's trees are also scaled by a factor chosen on the held-out rows,
  down to zero, which is persistence: noise is not taken for a change.
* One model is fitted across all series; scores are computed per series.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (GBTRegressionModel, GBTRegressor, LinearRegression, LinearRegressionModel,
                                   RandomForestRegressionModel, RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import ModelSettings
from .boosting_rounds import BoostingRounds

VEC = "_features"


def _by_feature(train: DataFrame, names: list[str], *statistics: str) -> list:
    """One row per feature, in order, with SQL aggregates of its values ``x``."""
    values = ", ".join(f"CAST(`{c}` AS DOUBLE)" for c in names)
    return train.selectExpr(f"posexplode(array({values})) AS (i, x)").groupBy("i") \
        .agg(*[F.expr(s) for s in statistics]).orderBy("i").collect()


def train_medians(train: DataFrame, names: list[str]) -> dict[str, float]:
    """Median of each feature over the train rows (0.0 where all NULL), off by at
    most a ten-thousandth of the rows in rank."""
    found = {r[0]: r[1] for r in _by_feature(train, names, "percentile_approx(x, 0.5, 10000)")}
    return {c: float(found.get(i) or 0.0) for i, c in enumerate(names)}


def train_moments(train: DataFrame, names: list[str]) -> tuple[dict, dict]:
    """Train mean and population std of each (already imputed) feature."""
    found = {r[0]: r for r in _by_feature(train, names, "avg(x)", "stddev_pop(x)")}
    mean = {c: float(found[i][1] or 0.0) if i in found else 0.0 for i, c in enumerate(names)}
    std = {c: float(found[i][2] or 0.0) if i in found else 0.0 for i, c in enumerate(names)}
    return mean, std


@dataclass
class Preprocess:
    """Preprocessing as SQL expressions: impute, optionally standardise, assemble.

    SQL text reaches Spark in one call; hundreds of column objects take it seconds."""

    names: list[str]
    medians: dict[str, float]
    mean: dict[str, float] | None = None
    std: dict[str, float] | None = None

    def columns(self) -> list[str]:
        """The completed features as ``_x0``, ``_x1``, ..."""
        out = []
        for i, c in enumerate(self.names):
            x = f"coalesce(CAST(`{c}` AS DOUBLE), {self.medians.get(c, 0.0)!r}D)"
            if self.mean is not None:
                x = f"({x} - ({self.mean[c]!r}D)) / {self.std.get(c) or 1.0!r}D"
            out.append(f"{x} AS _x{i}")
        return out

    def assemble(self, df: DataFrame, keep: list[str]) -> DataFrame:
        x = df.selectExpr(*[f"`{c}`" for c in keep], *self.columns())
        va = VectorAssembler(inputCols=[f"_x{i}" for i in range(len(self.names))], outputCol=VEC,
                             handleInvalid="keep")
        return va.transform(x).select(*keep, VEC)

    def to_json(self) -> dict:
        return {"names": self.names, "medians": self.medians, "mean": self.mean, "std": self.std}

    @staticmethod
    def from_json(d: dict) -> "Preprocess":
        return Preprocess(d["names"], d["medians"], d.get("mean"), d.get("std"))


@dataclass
class FittedModel:
    """A fitted learner with its preprocessing and, for a change model, its anchor.

    ``transform`` keeps the given pass-through columns and adds ``prediction`` on
    the level scale."""

    kind: str
    pre: Preprocess
    model: object
    anchor: str | None = None
    info: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return self.pre.names

    @property
    def scale(self) -> float:
        """Factor of the learner's output (below 1 for a shrunk change model)."""
        return float(self.info.get("scale", 1.0))

    def transform(self, df: DataFrame, keep: list[str], out: str = "prediction") -> DataFrame:
        src = df.withColumn("_anchor", F.col(self.anchor) if self.anchor else F.lit(0.0))
        return self.score(self.pre.assemble(src, keep + ["_anchor"]), out)

    def score(self, vectors: DataFrame, out: str = "prediction") -> DataFrame:
        """Scores rows already assembled by this model's preprocessing, with their ``_anchor``."""
        p = self.model.transform(vectors)
        return p.withColumn(out, F.col("_raw") * F.lit(self.scale) + F.col("_anchor")).drop("_raw", "_anchor", VEC)

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/model")
        spark = SparkSession.getActiveSession()
        meta = {"kind": self.kind, "anchor": self.anchor, "pre": self.pre.to_json(), "info": self.info,
                "learner": type(self.model).__name__}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        cls = {"GBTRegressionModel": GBTRegressionModel, "LinearRegressionModel": LinearRegressionModel,
               "RandomForestRegressionModel": RandomForestRegressionModel}[meta["learner"]]
        return FittedModel(meta["kind"], Preprocess.from_json(meta["pre"]), cls.load(f"{path}/model"),
                           meta["anchor"], meta.get("info", {}))


def _label(df: DataFrame, label: str, anchor: str | None) -> DataFrame:
    y = F.col(label) - F.col(anchor) if anchor else F.col(label)
    return df.withColumn("_label", y.cast("double"))


def _gbt(settings: ModelSettings, max_iter: int, weight: str | None, loss: str) -> GBTRegressor:
    g = GBTRegressor(featuresCol=VEC, labelCol="_label", predictionCol="_raw", maxIter=max_iter,
                     stepSize=settings.step_size, maxDepth=settings.max_depth,
                     minInstancesPerNode=settings.min_instances_per_node,
                     subsamplingRate=settings.subsampling_rate,
                     featureSubsetStrategy=settings.feature_subset_strategy,
                     minInfoGain=settings.min_info_gain, lossType=loss, seed=settings.seed, maxBins=32,
                     cacheNodeIds=False)
    if weight:
        g = g.setWeightCol(weight)
    return g


SCALES = (1.0, 0.5, 0.25, 0.1)
CELLS_PER_PARTITION = 8_000_000


@dataclass
class BoostingRows:
    """Label and feature vector of the rows of one fit, cached for any number of settings.

    ``final`` holds the rows of the final trees: the fitted ones, or those and the
    held-out ones."""

    pre: Preprocess
    fit: DataFrame
    held_out: DataFrame | None
    final: DataFrame
    anchor: str | None
    weight: str | None

    def release(self) -> None:
        self.fit.unpersist()
        if self.held_out is not None:
            self.held_out.unpersist()


def boosting_rows(train: DataFrame, held_out: DataFrame | None, names: list[str], label: str = "target",
                  anchor: str | None = None, weight: str | None = None, use_all: bool = False) -> BoostingRows:
    """Prepares rows for :func:`boost`. With ``use_all`` the held-out rows are
    training rows too: they choose the rounds first and are then fitted."""
    known = train.unionByName(held_out) if use_all and held_out is not None else train
    pre = Preprocess(names, train_medians(known, names))
    keep = ["_label"] + ([weight] if weight else [])

    def vectors(rows: DataFrame) -> tuple[DataFrame, int, int]:
        x = pre.assemble(_label(rows, label, anchor), keep)
        n = x.count()
        parts = 1 + n * len(names) // CELLS_PER_PARTITION
        return x.repartition(parts).persist(), n, parts

    fit, _, parts = vectors(train)
    if held_out is None:
        return BoostingRows(pre, fit, None, fit, anchor, weight)
    stop, n_stop, _ = vectors(held_out)
    final = fit.unionByName(stop).coalesce(parts) if use_all else fit
    return BoostingRows(pre, fit, stop if n_stop else None, final, anchor, weight)


def _best_round(rounds: BoostingRounds, rows: BoostingRows) -> tuple[float, int, float]:
    """Lowest mean absolute error on the held-out rows, with its round and scale."""
    found = []
    if rows.anchor:
        found.append((rows.held_out.agg(F.avg(F.abs("_label"))).first()[0], 0, 0.0))
    scales = SCALES if rows.anchor else (1.0,)
    for i, errors in enumerate(rounds.errors(scales)):
        found += [(float(error), i + 1, scale) for error, scale in zip(errors, scales)]
    return min(found)


def boost(rows: BoostingRows, settings: ModelSettings = ModelSettings(), kind: str | None = None) -> FittedModel:
    """Gradient-boosted trees with the rounds and scale that held-out rows prefer.

    Without held-out rows, ``settings.max_iter`` rounds at full scale. Otherwise that is
    the first attempt, doubled until the best round lies in its first half or doubling
    lowers the error by less than a thousandth. Doubling goes on from the last tree."""
    loss = "absolute" if settings.loss == "absolute" else "squared"
    best, scale, tried = settings.max_iter, 1.0, settings.max_iter
    if rows.held_out is not None:
        error, rounds = float("inf"), BoostingRounds(rows.fit, rows.held_out, VEC, rows.weight, settings)
        while True:
            rounds.go_on(tried)
            last, (error, best, scale) = error, _best_round(rounds, rows)
            if 2 * best <= tried or error > 0.999 * last:
                break
            tried *= 2
        rounds.release()
    model = _gbt(settings, max(best, 1), rows.weight, loss).fit(rows.final)
    return FittedModel(kind or ("boosted_trees_delta" if rows.anchor else "boosted_trees"), rows.pre, model,
                       rows.anchor, {"rounds": best, "scale": scale, "settings": settings.as_map()})


def fit_boosted(train: DataFrame, val: DataFrame | None, names: list[str], settings: ModelSettings = ModelSettings(),
                label: str = "target", anchor: str | None = None, weight: str | None = None,
                kind: str | None = None, use_all: bool = False) -> FittedModel:
    """Gradient-boosted trees on the level (``anchor=None``) or on the change
    ``label - anchor``, stopped at the round with the lowest validation MAE."""
    rows = boosting_rows(train, val, names, label, anchor, weight, use_all)
    model = boost(rows, settings, kind)
    rows.release()
    return model


def fit_linear(train: DataFrame, names: list[str], kind: str = "ridge", alpha: float = 1.0, l1_ratio: float = 0.5,
               label: str = "target", anchor: str | None = None, huber: bool = False) -> FittedModel:
    """Ridge or elastic net on train-median-imputed, train-standardised features.

    The penalties follow the usual least-squares forms (ridge: sum of squares +
    alpha * |b|^2; elastic net: 1/(2n) sum of squares + alpha * (r |b|_1 +
    (1 - r)/2 |b|^2)), converted to MLlib's scaled objective with the label's
    population std and the row count."""
    med = train_medians(train, names)
    imputed = train.selectExpr(*[f"coalesce(CAST(`{c}` AS DOUBLE), {med[c]!r}D) AS `{c}`" for c in names])
    mean, std = train_moments(imputed, names)
    pre = Preprocess(names, med, mean, std)
    tr = pre.assemble(_label(train, label, anchor), ["_label"]).persist()
    stats = tr.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("_label").alias("sy")).first()
    n, sy = float(stats["n"]), float(stats["sy"] or 0.0)
    if huber:
        lr = LinearRegression(featuresCol=VEC, labelCol="_label", predictionCol="_raw", loss="huber",
                              regParam=0.0, standardization=False, epsilon=1.35, maxIter=200)
    elif kind == "ridge":
        lr = LinearRegression(featuresCol=VEC, labelCol="_label", predictionCol="_raw", solver="normal",
                              regParam=alpha * sy / n if n > 0 and sy > 0 else 0.0, elasticNetParam=0.0,
                              standardization=False)
    else:
        reg = alpha * (l1_ratio + sy * (1 - l1_ratio))
        lr = LinearRegression(featuresCol=VEC, labelCol="_label", predictionCol="_raw",
                              regParam=reg, elasticNetParam=(alpha * l1_ratio / reg) if reg > 0 else 0.0,
                              standardization=False, maxIter=200)
    model = lr.fit(tr)
    tr.unpersist()
    return FittedModel(kind, pre, model, anchor, {"alpha": alpha})


def fit_forest(train: DataFrame, names: list[str], num_trees: int = 300, min_leaf: int = 5,
               label: str = "target", seed: int = 42) -> FittedModel:
    """Random forest whose trees grow until a leaf would hold fewer than ``min_leaf`` rows
    (or to depth 30, the deepest that MLlib builds)."""
    pre = Preprocess(names, train_medians(train, names))
    tr = pre.assemble(_label(train, label, None), ["_label"]).persist()
    rf = RandomForestRegressor(featuresCol=VEC, labelCol="_label", predictionCol="_raw", numTrees=num_trees,
                               minInstancesPerNode=min_leaf, featureSubsetStrategy="0.5", seed=seed,
                               maxDepth=30, subsamplingRate=1.0, bootstrap=True)
    model = rf.fit(tr)
    tr.unpersist()
    return FittedModel("random_forest", pre, model, None, {"num_trees": num_trees})
