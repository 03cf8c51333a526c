"""Features against brute-force formulas on a built hourly table with holes,
NULLs and two series."""

import datetime as dt
import math
import random

import pytest

from silicast.functions.columns import slot_start
from silicast.operators.features import add_features
from silicast.spec import DEFAULT_SPEC, feature_names

SPEC = DEFAULT_SPEC
EPOCH = dt.datetime(1970, 1, 1)


def _hourly(spark, slots_by_line, seed=1, null_rate=0.1):
    rnd = random.Random(seed)
    cols = list(SPEC.statistics)
    rows = []
    for line, slots in slots_by_line.items():
        for s in slots:
            vals = [None if rnd.random() < null_rate else rnd.gauss(10, 2) for _ in cols]
            rows.append((line, EPOCH + dt.timedelta(hours=s), s, *vals, 100))
    schema = ", ".join(["line_id string", "hour timestamp_ntz", "slot long", *[f"{c} double" for c in cols],
                        "n_samples long"])
    return spark.createDataFrame(rows, schema), rows, cols


@pytest.fixture(scope="module")
def built(spark):
    base = 490000
    slots = {"A": [base + i for i in range(12)] + [base + 14, base + 15, base + 16] + [base + 3000 + i for i in range(8)],
             "B": [base + 5 + i for i in range(20)]}
    df, rows, cols = _hourly(spark, slots)
    feats = {(r.line_id, r.slot): r.asDict() for r in add_features(df, SPEC).collect()}
    raw = {(r[0], r[2]): dict(zip(cols, r[3:-1])) for r in rows}
    return feats, raw, slots


def _val(raw, line, slot, c):
    return raw.get((line, slot), {}).get(c)


def test_lags_are_by_clock(built):
    feats, raw, slots = built
    for (line, s), f in feats.items():
        for c in SPEC.history_columns[:5]:
            for k in (1, 2, 3):
                assert f[f"{c}__lag{k}h"] == _val(raw, line, s - k, c)


def test_rolling_means_are_all_or_nothing(built):
    feats, raw, _ = built
    for (line, s), f in feats.items():
        for c in SPEC.history_columns[:5]:
            for n in (3, 6):
                vals = [_val(raw, line, s - j, c) for j in range(n)]
                exp = None if any(v is None for v in vals) else sum(vals) / n
                got = f[f"{c}__roll{n}h_mean"]
                assert (got is None and exp is None) or abs(got - exp) < 1e-9


def test_target_windows_exclude_current_hour(built):
    feats, raw, _ = built
    y = SPEC.target
    for (line, s), f in feats.items():
        for n in (6, 12):
            vals = [_val(raw, line, s - j, y) for j in range(1, n + 1)]
            exp = None if any(v is None for v in vals) else sum(vals) / n
            got = f[f"{y}__lagroll{n}h_mean"]
            assert (got is None and exp is None) or abs(got - exp) < 1e-9


def test_ewm_matches_decayed_weights_across_holes(built):
    feats, raw, slots = built
    for (line, s), f in feats.items():
        for c in SPEC.history_columns[:4]:
            for h in SPEC.ewm_halflives:
                num = den = 0.0
                for i in slots[line]:
                    v = _val(raw, line, i, c)
                    if i <= s and v is not None:
                        w = 2.0 ** (-(s - i) / h)
                        num += v * w
                        den += w
                exp = num / den if den > 0 else None
                got = f[f"{c}__ewm{h}h"]
                if exp is None:
                    assert got is None
                else:
                    assert got is not None and math.isclose(got, exp, rel_tol=1e-9, abs_tol=1e-9)


def test_no_look_ahead(spark, built):
    feats, _, slots = built
    base = 490000
    df, rows, cols = _hourly(spark, slots)
    cut = base + 10
    kept = df.where(~((df.line_id == "A") & (df.slot > cut)))
    again = {(r.line_id, r.slot): r.asDict() for r in add_features(kept, SPEC).collect()}
    names = feature_names(SPEC)
    for key, f in again.items():
        for n in names:
            a, b = f[n], feats[key][n]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (key, n)


def test_series_do_not_affect_each_other(spark, built):
    feats, _, slots = built
    df, _, _ = _hourly(spark, slots)
    only_b = {(r.line_id, r.slot): r.asDict() for r in add_features(df.where("line_id = 'B'"), SPEC).collect()}
    for key, f in only_b.items():
        for n in feature_names(SPEC):
            a, b = f[n], feats[key][n]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_zero_divisor_ratio_is_null(spark):
    df, rows, cols = _hourly(spark, {"A": [100, 101]}, null_rate=0.0)
    df = df.withColumn("ore_pulp_flow__mean", df.slot * 0.0)
    r = add_features(df, SPEC).collect()
    assert all(x.ratio_amina_pulp is None and x.ratio_air_total_pulp is None for x in r)


def test_slot_start_round_trip(spark):
    from pyspark.sql import functions as F
    row = spark.range(1).select(slot_start(F.lit(490000).cast("long")).alias("t")).first()
    assert row.t == EPOCH + dt.timedelta(hours=490000)
