"""Published fold and split sizes, and the rollup and dedup rules on small built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from silicast.operators import rollup
from silicast.operators.splits import chronological_split, walk_forward_folds
from silicast.spec import DEFAULT_SPEC, feature_names


def _positions(spark, n, key="s1"):
    return spark.createDataFrame([(key, i) for i in range(n)], "line_id string, hour long")


def _fold_sizes(spark, n, gap, scheme):
    f = walk_forward_folds(_positions(spark, n), ["line_id"], "hour", (scheme,), (gap,)).collect()
    val = {k: sum(1 for r in f if r.fold == k and r.role == "validation") for k in range(5)}
    tr = {k: sum(1 for r in f if r.fold == k and r.role == "train") for k in range(5)}
    return val, tr


def test_fold_sizes_match_published_schemes(spark):
    val, tr = _fold_sizes(spark, 1000, 3, "expanding")
    assert set(val.values()) == {166}
    assert [tr[k] for k in range(5)] == [167, 333, 499, 665, 831]
    val, tr = _fold_sizes(spark, 3473, 0, "expanding")
    assert set(val.values()) == {578}
    assert [tr[k] for k in range(5)] == [583, 1161, 1739, 2317, 2895]
    _, tr = _fold_sizes(spark, 3473, 3, "expanding")
    assert [tr[k] for k in range(5)] == [580, 1158, 1736, 2314, 2892]
    _, tr = _fold_sizes(spark, 3473, 3, "sliding")
    assert set(tr.values()) == {580}


def test_folds_respect_order_and_purge(spark):
    f = walk_forward_folds(_positions(spark, 200), ["line_id"], "hour", ("expanding", "sliding"), (3,)).collect()
    for k in range(5):
        for s in ("expanding", "sliding"):
            tr = [r.p for r in f if r.fold == k and r.scheme == s and r.role == "train"]
            va = [r.p for r in f if r.fold == k and r.scheme == s and r.role == "validation"]
            assert max(tr) + 3 < min(va)


def test_split_sizes_use_double_products(spark):
    out = chronological_split(_positions(spark, 90), ["line_id"], "hour").groupBy("split").count().collect()
    sizes = {r.split: r["count"] for r in out}
    assert sizes == {"train": 62, "validation": 13, "test": 15}


def test_split_is_per_series(spark):
    df = _positions(spark, 90).unionByName(_positions(spark, 10, "s2"))
    out = chronological_split(df, ["line_id"], "hour").where("line_id = 's2'").groupBy("split").count().collect()
    assert {r.split: r["count"] for r in out} == {"train": 7, "validation": 1, "test": 2}


def _readings(spark, hours=3, per_hour=180, seed=0):
    """Readings of one line whose columns count up by steps of their own."""
    start = dt.datetime(2026, 3, 4)
    rows = []
    for i in range(hours * per_hour):
        hour = start + dt.timedelta(hours=i // per_hour)
        values = [seed + 10.0 * k + (i % (k + 5)) + i / 1000 for k in range(len(DEFAULT_SPEC.measures))]
        rows.append(("NORTH", "NORTH-2", hour, *values, hour + dt.timedelta(minutes=70)))
    cols = ["plant_id string", "line_id string", "ts timestamp_ntz", *[f"{c} double" for c in DEFAULT_SPEC.measures],
            "ingested_at timestamp_ntz"]
    return spark.createDataFrame(rows, ", ".join(cols)), rows, cols


def test_resent_readings_count_once(spark):
    df, rows, cols = _readings(spark, hours=2, per_hour=6)
    both = df.unionByName(spark.createDataFrame(rows[:4], ", ".join(cols)))
    assert rollup.distinct_readings(both, DEFAULT_SPEC).count() == 12


def test_hourly_means_of_a_known_ramp(spark):
    df, rows, _ = _readings(spark, hours=2, per_hour=7)
    column = DEFAULT_SPEC.sensors[0]
    place = 3 + list(DEFAULT_SPEC.measures).index(column)
    hours = rollup.hourly_wide(df).orderBy("hour").collect()
    assert [r.n_samples for r in hours] == [7, 7]
    for i, r in enumerate(hours):
        values = [row[place] for row in rows[7 * i:7 * i + 7]]
        assert abs(r[f"{column}__mean"] - sum(values) / 7) < 1e-9 and r[f"{column}__max"] == max(values)


def test_stuck_hour_and_short_hour_and_subhour_times(spark):
    df, rows, cols = _readings(spark, hours=1, per_hour=5)
    stuck = [rows[0][:2] + (dt.datetime(2026, 3, 4, 5, 0),) + rows[0][3:]] * 4
    sub = [rows[1][:2] + (dt.datetime(2026, 3, 4, 6, 59, 59, 999999),) + rows[1][3:]]
    extra = spark.createDataFrame(stuck + sub, ", ".join(cols))
    h = {r.hour: r for r in rollup.hourly_wide(df.unionByName(extra)).collect()}
    five = h[dt.datetime(2026, 3, 4, 5)]
    assert five.n_samples == 1 and five.starch_flow__std == 0.0
    assert h[dt.datetime(2026, 3, 4, 6)].n_samples == 1
    assert h[dt.datetime(2026, 3, 4, 0)].n_samples == 5


def test_nan_counts_as_null_in_dedup_and_stats(spark):
    df, rows, cols = _readings(spark, hours=1, per_hour=2)
    nan_row = list(rows[0])
    nan_row[4] = float("nan")  # silica_feed_pct
    null_row = list(rows[0])
    null_row[4] = None
    x = spark.createDataFrame([tuple(nan_row), tuple(null_row)], ", ".join(cols))
    from silicast.functions.columns import nan_to_null
    clean = x.select([nan_to_null(c).alias(c) if c in DEFAULT_SPEC.measures else F.col(c) for c in x.columns])
    assert rollup.hourly_wide(clean).first().n_samples == 1


def test_feature_counts():
    assert len(feature_names(DEFAULT_SPEC)) == 309
    assert len(feature_names(DEFAULT_SPEC, "core")) == 188
    assert len(feature_names(DEFAULT_SPEC, "extended")) == 121
