"""Boosting that goes on from its last tree, compared with MLlib's fits from the first one."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from silicast.operators import models
from silicast.operators.boosting_rounds import BoostingRounds
from silicast.spec import ModelSettings


@pytest.fixture(scope="module")
def rows(spark):
    random = np.random.default_rng(11)
    x = random.normal(size=(260, 3))
    y = np.sin(x[:, 0]) + 0.5 * x[:, 1] + random.normal(0, 0.1, 260)
    table = [(i, *map(float, row), 1.0 + i % 3, float(label)) for i, (row, label) in enumerate(zip(x, y))]
    return spark.createDataFrame(table, "t int, flow double, level double, noise double, weight double, target double").persist()


@pytest.mark.parametrize("weight", [None, "weight"])
def test_errors_after_each_round_equal_those_of_mllib(rows, weight):
    vectors = VectorAssembler(inputCols=["flow", "level", "noise"], outputCol="x").transform(rows.withColumn("_label", F.col("target")))
    fit, held_out = vectors.where("t < 180"), vectors.where("t >= 180")
    settings = ModelSettings(max_depth=3, step_size=0.3)
    rounds = BoostingRounds(fit, held_out, "x", weight, settings)
    rounds.go_on(5)
    first = rounds.trees[:]
    rounds.go_on(12)
    assert len(rounds.trees) == 12 and all(a is b for a, b in zip(first, rounds.trees))
    plain = GBTRegressor(featuresCol="x", labelCol="_label", maxIter=12, stepSize=0.3, maxDepth=3, seed=settings.seed,
                         minInstancesPerNode=settings.min_instances_per_node)
    model = (plain.setWeightCol(weight) if weight else plain).fit(fit.coalesce(1))
    assert np.allclose(rounds.errors((1.0,))[:, 0], model.evaluateEachIteration(held_out, "absolute"), atol=1e-9)
    rounds.release()


def test_trying_more_rounds_fits_the_model_only_once(rows, monkeypatch):
    fits, learner = [], models._gbt
    monkeypatch.setattr(models, "_gbt", lambda settings, rounds, *rest: fits.append(rounds) or learner(settings, rounds, *rest))
    steps = rows.withColumn("target", (F.col("flow") > 0).cast("double") + (F.col("level") > 0).cast("double") / 2 + F.col("noise") / 10)
    model = models.fit_boosted(steps.where("t < 180"), steps.where("t >= 180"), ["flow", "level"],
                               ModelSettings(max_iter=1, max_depth=1, step_size=0.5))
    assert model.info["rounds"] > 1 and fits == [model.info["rounds"]]
