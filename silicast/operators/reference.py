"""Per-series reference statistics of the training split: recent medians and
observed ranges.  Both are grouped aggregates over a wide frame followed by one
unpivot, so each feature column is scanned once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: list[str], n: int, order: str = "hour") -> DataFrame:
    """The ``n`` latest rows of each series (all of them if fewer)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def stack(df: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Long (keys, feature, value) rows, one per feature of every row (NULLs kept,
    so a feature without values still forms its group).

    Per-feature statistics then run as one grouped aggregate on (keys, feature)
    with a handful of expressions, instead of hundreds of wide aggregates."""
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names])
    return df.select(*keys, F.inline(arr))


def medians(df: DataFrame, keys: list[str], names: list[str], approx: bool = False,
            accuracy: int = 10000) -> DataFrame:
    """Per key and feature: median of the non-NULL values (mean of the two middle
    ones) and the count used.  ``approx`` uses a bounded-memory quantile sketch."""
    med = F.percentile_approx("value", 0.5, accuracy) if approx else F.median("value")
    agg = stack(df, keys, names).groupBy(*keys, "feature").agg(med.alias("median_value"),
                                                               F.count("value").alias("n"))
    return agg.select(*keys, "feature", "median_value", "n")


def medians_wide(df: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """One row per key with the median of each feature as a column of the same name."""
    long = medians(df, keys, names)
    return long.groupBy(*keys).pivot("feature", names).agg(F.first("median_value"))


def ranges(df: DataFrame, keys: list[str], names: list[str], approx: bool = False,
           accuracy: int = 10000) -> DataFrame:
    """Per key and feature: min, max, p05, p95 (linear interpolation, or a sketch)."""
    q = F.percentile_approx("value", [0.05, 0.95], accuracy) if approx else \
        F.percentile("value", F.array(F.lit(0.05), F.lit(0.95)))
    agg = stack(df, keys, names).groupBy(*keys, "feature").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), q.alias("_q"))
    return agg.select(*keys, "feature", "min_value", "max_value", F.col("_q")[0].alias("p05"),
                      F.col("_q")[1].alias("p95"), (F.col("max_value") - F.col("min_value")).alias("span"))
