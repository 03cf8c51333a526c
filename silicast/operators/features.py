"""Leak-free temporal features over a bucket table.

Semantics kept by every feature:

* At bucket t the sensors and feeds up to t are known, the target only up to
  t - 1.  The current target and the leak column never enter a feature.
* Lags are by clock: lag k is the value at exactly slot t - k, or NULL.  They
  are RANGE frames on the integer ``slot`` column, never row offsets.
* Rolling windows are all-or-nothing: one missing bucket makes them NULL.
* Holes are never interpolated.  Exponential means do cross holes, decayed by
  the elapsed clock time.

All window features share one partitioning (series key) and one ordering
(slot), so Spark computes them after a single exchange and sort.  The series
key of an hourly table is bounded by the clock (one row per hour), not by the
volume of raw readings.

Exponential means are block-rebased running sums (no Python on rows): with
blocks of ``EWM_BLOCK`` slots and g = 2^((slot mod B) / h), the mean is
(running sum of g*x + carry) / (running sum of g + carry), where the carry
from earlier blocks comes from a tiny per-series recursion over block totals.
No exponent ever exceeds B / h, so nothing overflows however long the series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import DEFAULT_SPEC, STAT_SUFFIXES, SeriesSpec, feature_catalog, feature_names

EWM_BLOCK = 128


def _w(keys):
    return Window.partitionBy(*keys).orderBy("slot")


def clock_lag(c: str, k: int, keys) -> Column:
    """Value of ``c`` at exactly slot - k (NULL if that bucket is absent)."""
    return F.max(c).over(_w(keys).rangeBetween(-k, -k))


def full_window_mean(c: str, lo: int, hi: int, keys) -> Column:
    """Mean over slots [t+lo, t+hi], NULL unless every slot has a non-NULL value."""
    w = _w(keys).rangeBetween(lo, hi)
    return F.when(F.count(c).over(w) == (hi - lo + 1), F.avg(c).over(w))


def full_window_std(c: str, lo: int, hi: int, keys) -> Column:
    w = _w(keys).rangeBetween(lo, hi)
    return F.when(F.count(c).over(w) == (hi - lo + 1), F.stddev_samp(c).over(w))


def _ewm_carry_schema(keys_schema: list[T.StructField], cols: list[str]) -> T.StructType:
    fields = list(keys_schema) + [T.StructField("blk", T.LongType())]
    for c in cols:
        fields += [T.StructField(f"{c}__C", T.DoubleType()), T.StructField(f"{c}__D", T.DoubleType()),
                   T.StructField(f"{c}__B", T.LongType())]
    return T.StructType(fields)


def _ewm_carry_fn(keys: list[str], pairs: list[tuple[str, int]]):
    """Per series, over its block totals in order: the decayed sums of all earlier
    blocks, scaled to the latest earlier block that had a value."""
    names = [f"{c}__ewm{h}h" for c, h in pairs]
    rates = np.array([EWM_BLOCK / h for _, h in pairs])

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("blk")
        blks = pdf["blk"].to_numpy()
        S = pdf[[f"{n}__S" for n in names]].to_numpy(dtype=float)
        Tt = pdf[[f"{n}__T" for n in names]].to_numpy(dtype=float)
        m = len(names)
        E = np.zeros(m)
        D = np.zeros(m)
        last = np.full(m, -1, dtype=np.int64)
        outC = np.empty_like(S)
        outD = np.empty_like(S)
        outB = np.empty(S.shape, dtype=np.int64)
        for i, b in enumerate(blks):
            outC[i], outD[i], outB[i] = E, D, last
            has = np.nan_to_num(Tt[i]) > 0
            decay = np.where(last >= 0, np.exp2((last - b) * rates), 0.0)
            E = np.where(has, E * decay + np.nan_to_num(S[i]), E)
            D = np.where(has, D * decay + np.nan_to_num(Tt[i]), D)
            last = np.where(has, b, last)
        cols = {k: pdf[k].to_numpy() for k in keys + ["blk"]}
        for j, n in enumerate(names):
            valid = outB[:, j] >= 0
            cols[f"{n}__C"] = np.where(valid, outC[:, j], np.nan)
            cols[f"{n}__D"] = np.where(valid, outD[:, j], np.nan)
            cols[f"{n}__B"] = pd.array(np.where(valid, outB[:, j], 0), dtype="Int64")
            cols[f"{n}__B"][~valid] = pd.NA
        return pd.DataFrame(cols)

    return fn


def add_ewm(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, keys: list[str] | None = None) -> DataFrame:
    """Adds ``{c}__ewm{h}h`` for every history column and half-life."""
    keys = list(keys or spec.keys)
    pairs = [(c, h) for c in spec.history_columns for h in spec.ewm_halflives]
    B = EWM_BLOCK
    base = df.withColumn("blk", F.floor(F.col("slot") / B).cast("long")) \
             .withColumn("_off", (F.col("slot") - F.col("blk") * B).cast("double"))
    gexpr = {h: F.pow(F.lit(2.0), F.col("_off") / h) for h in spec.ewm_halflives}
    wb = Window.partitionBy(*keys, "blk").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    running = []
    block_aggs = []
    for c, h in pairs:
        n = f"{c}__ewm{h}h"
        gx = F.when(F.col(c).isNotNull(), F.col(c) * gexpr[h])
        g = F.when(F.col(c).isNotNull(), gexpr[h])
        running += [F.sum(gx).over(wb).alias(f"{n}__P"), F.sum(g).over(wb).alias(f"{n}__Q")]
        block_aggs += [F.sum(gx).alias(f"{n}__S"), F.sum(g).alias(f"{n}__T")]
    rows = base.select("*", *running)
    blocks = base.groupBy(*keys, "blk").agg(*block_aggs)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    key_fields = sorted(key_fields, key=lambda f: keys.index(f.name))
    carry = blocks.groupBy(*keys).applyInPandas(
        _ewm_carry_fn(keys, pairs), _ewm_carry_schema(key_fields, [f"{c}__ewm{h}h" for c, h in pairs]))
    joined = rows.join(carry, keys + ["blk"], "left")
    outs = []
    drop = ["_off"]
    for c, h in pairs:
        n = f"{c}__ewm{h}h"
        P, Q, C, D, Bs = (F.col(f"{n}__{s}") for s in "PQCDB")
        scale = F.pow(F.lit(2.0), (Bs - F.col("blk")).cast("double") * (B / h))
        old_num = F.coalesce(C * scale, F.lit(0.0))
        old_den = F.coalesce(D * scale, F.lit(0.0))
        val = F.when(F.coalesce(Q, F.lit(0.0)) > 0, (P + old_num) / (Q + old_den)) \
               .when(D > 0, C / D)
        outs.append(val.alias(n))
        drop += [f"{n}__{s}" for s in "PQCDB"]
    keep = [c for c in joined.columns if c not in set(drop) and c != "blk"]
    return joined.select(*keep, *outs)


def _cross_stats(cols: list[str], prefix: str) -> dict[str, Column]:
    """Row-wise mean, sample std, min and max over the non-NULL values of ``cols``."""
    arr = F.filter(F.array(*[F.col(c) for c in cols]), lambda x: x.isNotNull())
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    mean = F.when(n > 0, total / n)
    ss = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return {f"{prefix}_mean": mean,
            f"{prefix}_std": F.when(n >= 2, F.sqrt(ss / (n - 1))),
            f"{prefix}_min": F.array_min(arr),
            f"{prefix}_max": F.array_max(arr)}


def _div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def add_features(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, keys: list[str] | None = None,
                 time_name: str = "hour", core_only: bool = False) -> DataFrame:
    """All 309 features as columns (or the 188 core ones), in one select after
    the EWM join.

    ``df`` holds ``keys``, ``slot``, ``time_name``, the process statistics and the
    target (any may be NULL).  Rows are kept as they are; callers filter."""
    keys = list(keys or spec.keys)
    y = spec.target
    hist = spec.history_columns
    base = df if core_only else add_ewm(df, spec, keys)
    lag = {(c, k): clock_lag(c, k, keys) for c in hist for k in sorted(set(spec.sensor_lags) | {1, 3})}
    ylag = {k: clock_lag(y, k, keys) for k in sorted(set(spec.target_lags) | {1, 2})}
    cols: dict[str, Column] = {}
    for c in spec.process_statistics:
        cols[c] = F.col(c)
    for c in hist:
        for k in spec.sensor_lags:
            cols[f"{c}__lag{k}h"] = lag[(c, k)]
    for c in hist:
        for n in spec.rolling_windows:
            cols[f"{c}__roll{n}h_mean"] = full_window_mean(c, 1 - n, 0, keys)
    for k in spec.target_lags:
        cols[f"{y}__lag{k}h"] = ylag[k]
    angle = F.lit(2 * math.pi) * F.hour(time_name) / F.lit(24.0)
    cols["hour_sin"] = F.sin(angle)
    cols["hour_cos"] = F.cos(angle)
    if core_only:
        names = feature_names(spec, "core")
        carried = [c for c in base.columns if c not in set(cols)]
        return base.select(*carried, *[cols[n].cast("double").alias(n) for n in names])
    for c in hist:
        for h in spec.ewm_halflives:
            cols[f"{c}__ewm{h}h"] = F.col(f"{c}__ewm{h}h")
    for c in hist:
        cols[f"{c}__diff1h"] = F.col(c) - lag[(c, 1)]
        cols[f"{c}__slope3h"] = (F.col(c) - lag[(c, 3)]) / F.lit(3.0)
    for group, gname in ((spec.air_group, "air_flow"), (spec.level_group, "level")):
        cols.update(_cross_stats([f"{s}__mean" for s in group], f"cross_{gname}"))
    den = F.col(f"{spec.ratio_divisor}__mean")
    for name, num in spec.ratio_numerators:
        cols[name] = _div(F.col(f"{num}__mean"), den)
    air_total = sum((F.coalesce(F.col(f"{s}__mean"), F.lit(0.0)) for s in spec.air_group), F.lit(0.0))
    cols["ratio_air_total_pulp"] = _div(air_total, den)
    cols[f"{y}__mom1h"] = ylag[1] - ylag[2]
    for n in spec.target_rolling_windows:
        cols[f"{y}__lagroll{n}h_mean"] = full_window_mean(y, -n, -1, keys)
        cols[f"{y}__lagroll{n}h_std"] = full_window_std(y, -n, -1, keys)
    names = feature_names(spec)
    missing = [n for n in names if n not in cols]
    if missing:
        raise ValueError(f"features without an expression: {missing[:5]}")
    carried = [c for c in base.columns if c not in set(cols) and "__ewm" not in c]
    return base.select(*carried, *[cols[n].cast("double").alias(n) for n in names])


def known_count(values: list[str | Column]) -> Column:
    """How many of these are not NULL. An array, as a sum of hundreds of terms can overflow the driver's stack."""
    return F.size(F.array_compact(F.array(*values)))


def null_count(names: list[str]) -> Column:
    return (F.lit(len(names)) - known_count(names)).cast("long")


def all_present(names: list[str]) -> Column:
    """True when none of the columns is NULL."""
    return known_count(names) == len(names)


def feature_long(df: DataFrame, names: list[str], spec: SeriesSpec = DEFAULT_SPEC, time_name: str = "hour",
                 keys: list[str] | None = None) -> DataFrame:
    keys = list(keys or spec.keys)
    return df.unpivot([*keys, time_name], names, "feature", "value").select(*keys, time_name, "feature", "value")


def core_names(spec: SeriesSpec = DEFAULT_SPEC) -> list[str]:
    return feature_names(spec, "core")


def extended_names(spec: SeriesSpec = DEFAULT_SPEC) -> list[str]:
    return feature_names(spec, "extended")


def family_names(spec: SeriesSpec, families: set[str]) -> list[str]:
    return [f.name for f in feature_catalog(spec) if f.family in families]


__all__ = ["add_features", "add_ewm", "null_count", "all_present", "feature_long", "core_names",
           "extended_names", "STAT_SUFFIXES"]
