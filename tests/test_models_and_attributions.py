"""Attributions against brute-force Shapley values, the change model and a
planted-signal series."""

import itertools
import math
import random
from math import factorial

import numpy as np
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import functions as F
from silicast.operators.models import VEC, FittedModel, Preprocess, fit_boosted, train_medians
from silicast.operators.splits import hold_out_latest


def _tree(rnd, depth, n_features, nid=0, cover=100.0, nodes=None):
    nodes = {} if nodes is None else nodes
    if depth == 0:
        nodes[nid] = {"prediction": rnd.gauss(0, 1), "cover": cover, "left": -1, "right": -1,
                      "feature": -1, "threshold": None}
        return nodes
    left_cover = cover * rnd.uniform(0.2, 0.8)
    left, right = 2 * nid + 1, 2 * nid + 2
    nodes[nid] = {"prediction": 0.0, "cover": cover, "left": left, "right": right,
                  "feature": rnd.randrange(n_features), "threshold": rnd.uniform(-1, 1)}
    _tree(rnd, depth - 1, n_features, left, left_cover, nodes)
    _tree(rnd, depth - 1, n_features, right, cover - left_cover, nodes)
    return nodes


def _expected(nodes, x, S, nid=0):
    node = nodes[nid]
    if node["left"] < 0:
        return node["prediction"]
    f = node["feature"]
    if f in S:
        child = node["left"] if x[f] <= node["threshold"] else node["right"]
        return _expected(nodes, x, S, child)
    lc, rc = nodes[node["left"]]["cover"], nodes[node["right"]]["cover"]
    return (lc * _expected(nodes, x, S, node["left"]) + rc * _expected(nodes, x, S, node["right"])) / node["cover"]


def _brute_shapley(trees, weights, x, p):
    phi = np.zeros(p)
    for i in range(p):
        others = [j for j in range(p) if j != i]
        for k in range(p):
            for S in itertools.combinations(others, k):
                w = factorial(k) * factorial(p - k - 1) / factorial(p)
                with_i = sum(wt * _expected(t, x, set(S) | {i}) for t, wt in zip(trees, weights))
                without = sum(wt * _expected(t, x, set(S)) for t, wt in zip(trees, weights))
                phi[i] += w * (with_i - without)
    return phi


def test_model_of_no_change_predicts_its_anchor(spark):
    learner = LinearRegressionModel
    rows = [(float(i % 7), 4.0 + (i % 5) / 10, 4.0 + (i % 5) / 10) for i in range(60)]
    table = spark.createDataFrame(rows, "flow double, last_assay double, assay double")
    pre = Preprocess(["flow"], {"flow": 0.0})
    fitted = LinearRegression(featuresCol=VEC, labelCol="change", predictionCol="_raw").fit(
        pre.assemble(table.withColumn("change", F.lit(0.0)), ["change"]))
    assert isinstance(fitted, learner)
    out = FittedModel("linear", pre, fitted, "last_assay").transform(table, ["last_assay"]).collect()
    assert len(out) == 60 and all(abs(r.prediction - r.last_assay) < 1e-12 for r in out)


def _planted(spark, n_series=2, hours=300, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_series):
        y_prev = 2.0
        for t in range(hours):
            x1, x2, noise = rng.normal(size=3)
            y = 2 + 0.8 * (y_prev - 2) + 0.3 * x1 - 0.2 * x2 + rng.normal(0, 0.1)
            rows.append((f"S{s}", t, float(x1), float(x2), float(noise), float(y_prev), float(y)))
            y_prev = y
    return spark.createDataFrame(rows, "series_id string, t long, x1 double, x2 double, noise double, "
                                       "anchor double, target double")


def test_change_model_beats_persistence_on_planted_signal(spark):
    df = _planted(spark)
    tr, va = df.where("t < 200"), df.where("t >= 200 and t < 250")
    te = df.where("t >= 250")
    from silicast.spec import ModelSettings
    m = fit_boosted(tr, va, ["x1", "x2", "noise", "anchor"], ModelSettings(max_iter=40, max_depth=3),
                    anchor="anchor")
    p = m.transform(te, ["series_id", "t", "target", "anchor"])
    mae_model = p.select(F.avg(F.abs(F.col("target") - F.col("prediction")))).first()[0]
    mae_persist = p.select(F.avg(F.abs(F.col("target") - F.col("anchor")))).first()[0]
    assert mae_model < mae_persist


def test_boosted_model_equals_a_plain_fit_with_its_rounds_and_scale(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor
    from silicast.spec import ModelSettings
    df = _planted(spark, n_series=1, hours=240)
    tr, va = df.where("t < 160"), df.where("t >= 160")
    names = ["x1", "x2", "noise", "anchor"]
    s = ModelSettings(max_iter=12, max_depth=3, step_size=0.5)
    for use_all, fitted in ((False, tr), (True, df)):
        m = fit_boosted(tr, va, names, s, anchor="anchor", use_all=use_all)
        assert m.info["rounds"] >= 1 and 0 < m.scale <= 1
        got = {r.t: r.prediction for r in m.transform(va, ["t"]).collect()}
        assemble = VectorAssembler(inputCols=names, outputCol="v").transform
        plain = GBTRegressor(featuresCol="v", labelCol="change", maxIter=m.info["rounds"], stepSize=0.5, maxDepth=3,
                             minInstancesPerNode=s.min_instances_per_node, seed=s.seed)
        ref = plain.fit(assemble(fitted.withColumn("change", F.col("target") - F.col("anchor")).coalesce(1)))
        for r in ref.transform(assemble(va)).collect():
            assert math.isclose(got[r.t], r.anchor + m.scale * r.prediction, abs_tol=1e-9)


def test_change_model_falls_back_to_persistence(spark):
    """Changes seen in training that never occur in the held-out rows are not predicted."""
    from silicast.spec import ModelSettings
    df = _planted(spark, n_series=1, hours=120)
    still = df.where("t >= 80").withColumn("target", F.col("anchor"))
    m = fit_boosted(df.where("t < 80"), still, ["x1", "x2"], ModelSettings(max_iter=3, max_depth=2), anchor="anchor")
    assert m.info["rounds"] == 0
    assert all(r.prediction == r.anchor for r in m.transform(df, ["anchor"]).collect())


def test_train_medians_skip_nulls(spark):
    df = spark.createDataFrame([(1.0, None), (9.0, None), (2.0, None), (None, None)], "flow double, level double")
    assert train_medians(df, ["flow", "level"]) == {"flow": 2.0, "level": 0.0}


def test_latest_rows_of_each_series_are_held_out(spark):
    df = spark.createDataFrame([(k, t) for k, n in (("a", 20), ("b", 1)) for t in range(n)], "k string, t int")
    early, late = hold_out_latest(df, ["k"], "t")
    assert sorted(map(tuple, late.collect())) == [("a", 17), ("a", 18), ("a", 19), ("b", 0)]
    assert early.count() == 17
