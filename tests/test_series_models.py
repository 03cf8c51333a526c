"""Models of single series: the learner, fits side by side, scoring and the registry. All series are made up for the test."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from silicast.operators import series_models as sm
from silicast.sources import registry

SETTINGS = {"max_depth": 3.0, "min_instances_per_node": 5.0, "subsampling_rate": 1.0, "feature_fraction": 1.0,
            "min_info_gain": 0.0, "step_size": 0.2, "seed": 1.0}
NAMES = ["a", "b", "c"]


def _signal(seed, n):
    random = np.random.default_rng(seed)
    x = random.normal(size=(n, 3))
    x[random.random((n, 3)) < 0.05] = np.nan
    return x, np.where(x[:, 0] > 0.3, 1.0, -1.0) + 0.3 * np.nan_to_num(x[:, 1]) + random.normal(size=n) * 0.3


def test_a_tree_makes_the_best_first_split():
    x, change = _signal(1, 80)
    codes = sm.binned(x, sm.cut_points(x))
    tree = sm.grow(codes, change, SETTINGS | {"max_depth": 1.0}, np.random.default_rng(0))
    error = lambda left: sum(((change[side] - change[side].mean()) ** 2).sum() for side in (left, ~left))
    splits = [codes[:, f] <= cut for f in range(3) for cut in range(codes.max())]
    lowest = min(error(left) for left in splits if 5 <= left.sum() <= len(change) - 5)
    assert error(codes[:, tree.feature[0]] <= tree.cut[0]) == pytest.approx(lowest)


def test_a_tree_of_few_features_splits_on_the_best_of_them():
    x, change = _signal(2, 80)
    codes = sm.binned(x, sm.cut_points(x))
    error = lambda left: sum(((change[side] - change[side].mean()) ** 2).sum() for side in (left, ~left))
    for seed in range(8):
        allowed = np.flatnonzero(np.random.default_rng(seed).random(3) < 0.5)
        tree = sm.grow(codes, change, SETTINGS | {"max_depth": 1.0, "feature_fraction": 0.5}, np.random.default_rng(seed))
        splits = [codes[:, f] <= cut for f in allowed for cut in range(codes.max())]
        errors = [error(left) for left in splits if 5 <= left.sum() <= len(change) - 5]
        assert (tree.feature[0] in allowed) if errors else tree.feature[0] == -1
        if errors:
            assert error(codes[:, tree.feature[0]] <= tree.cut[0]) == pytest.approx(min(errors))


def test_chosen_round_is_the_minimum_of_a_long_curve():
    for seed in range(4):
        x, change = _signal(seed, 400)
        codes = sm.binned(x, sm.cut_points(x[:250]))
        chosen = sm.boost(codes[:250], change[:250], SETTINGS, (codes[250:], change[250:]))
        long = sm.boost(codes[:250], change[:250], SETTINGS, rounds=200)
        curve = np.abs(change[250:] - np.cumsum([sm.leaves(tree, codes[250:]) for tree in long], axis=0)).mean(axis=1)
        assert len(chosen) == curve.argmin() + 1
        assert all(np.array_equal(a.value, b.value) for a, b in zip(chosen, long))


def _rows(series):
    start = datetime(2026, 1, 1)
    for line, seed, n in series:
        x, change = _signal(seed, n)
        for i in range(n):
            split = "train" if i < n * 0.7 else "validation" if i < n * 0.85 else "test"
            yield (line, start + timedelta(hours=i), split, 2.0, 2.0 + float(change[i]), *[None if np.isnan(v) else float(v) for v in x[i]])


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(list(_rows([("one", 1, 300), ("two", 2, 200), ("short", 3, 1)])),
                                 "line_id string, hour timestamp_ntz, split string, anchor double, target double, a double, b double, c double").cache()


def _models(spark, variants):
    return spark.createDataFrame([(line, i, SETTINGS, features) for line in ("one", "two", "short", "unknown") for i, features in enumerate(variants)],
                                 "line_id string, variant int, settings map<string,double>, features array<string>")


def test_stored_nodes_score_like_the_fitted_trees(spark, frame, monkeypatch):
    monkeypatch.setattr(sm, "POINTS_PER_TASK", 50)
    rows = sm.model_rows(frame, ["line_id"], NAMES, "anchor", F.col("split"))
    nodes = sm.fit_series(rows, _models(spark, [None, ["b"]]), ["line_id"], NAMES).cache()
    assert {r.feature for r in nodes.where("variant = 1").collect()} <= {"b", None}
    got = {(r.line_id, r.hour): r.predicted for r in
           sm.score_series(frame, nodes.where("variant = 0"), ["line_id"], ["line_id", "hour"], NAMES, "anchor").collect()}
    assert len(got) == 501 and got["short", datetime(2026, 1, 1)] == 2.0
    x, change = _signal(1, 300)
    codes = sm.binned(x, sm.cut_points(x[:210]))
    trees = sm.boost(codes[:210], change[:210], SETTINGS, (codes[210:255], change[210:255]))
    expected = 2.0 + sum(sm.leaves(tree, codes) for tree in trees)
    assert np.allclose([got["one", datetime(2026, 1, 1) + timedelta(hours=i)] for i in range(300)], expected)
    error = np.abs(change[255:] + 2 - expected[255:]).mean()
    assert error < 0.6 * np.abs(change[255:]).mean()
    lone = frame.limit(3).withColumn("line_id", F.lit("never fitted"))
    assert {r.predicted for r in sm.score_series(lone, nodes, ["line_id"], ["line_id"], NAMES, "anchor").collect()} == {None}


def test_folds_score_validation_rows_once_for_each_setting(spark, frame):
    folds = frame.where("split <> 'test'").withColumn("fold", F.lit(0))
    rows = sm.model_rows(folds, ["line_id", "fold"], NAMES, "anchor", F.col("split"))
    models = _models(spark, [None, None]).withColumn("fold", F.lit(0))
    scored = sm.fit_folds(rows, models, ["line_id", "fold"], NAMES)
    counts = {(r.line_id, r.variant): r["count"] for r in scored.groupBy("line_id", "variant").count().collect()}
    assert counts == {(line, v): n for line, n in (("one", 45), ("two", 30)) for v in (0, 1)}
    assert scored.where("predicted IS NULL OR actual IS NULL").count() == 0


def test_registry_keeps_runs_and_names_the_best(spark):
    table = lambda *rows: spark.createDataFrame(rows, "line_id string, val_mae double")
    nodes = lambda tag: spark.createDataFrame([("x", tag), ("y", tag)], "line_id string, tag string")
    for run, x, y in (("r1", 0.5, 0.2), ("r2", 0.4, 0.3), ("r2", 0.4, 0.3)):
        registry.publish(spark, "made-up", run, table(("x", x), ("y", y)), models=nodes(run))
    assert {(r.line_id, r.run) for r in registry.champions(spark, "made-up", ["line_id"]).collect()} == {("x", "r2"), ("y", "r1")}
    assert {(r.line_id, r.tag) for r in registry.of_champions(spark, "made-up", "models", ["line_id"]).collect()} == {("x", "r2"), ("y", "r1")}
    assert registry.published(spark, "made-up", "r1") and not registry.published(spark, "made-up", "r3")
