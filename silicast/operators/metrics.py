"""Regression metrics and error breakdowns as grouped aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, group: list[str], actual: str = "actual", predicted: str = "predicted",
                       target_range: str | None = None) -> DataFrame:
    """n, mae, rmse, r2 (and mae_pct_range) per group over pairs with both values.

    r2 = 1 - SSE / SST; for a constant actual it is 1 when predictions are
    exact and 0 otherwise; NULL under two pairs.  All metrics are NULL at n = 0.
    ``target_range`` names a column constant within the group."""
    both = F.col(actual).isNotNull() & F.col(predicted).isNotNull()
    a = F.when(both, F.col(actual))
    e = F.when(both, F.col(actual) - F.col(predicted))
    aggs = [F.count(e).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
            F.sum(e * e).alias("_sse"), (F.var_pop(a) * F.count(a)).alias("_sst")]
    if target_range:
        aggs.append(F.first(target_range, ignorenulls=True).alias("_range"))
    out = df.groupBy(*group).agg(*aggs)
    r2 = (F.when(F.col("n") < 2, F.lit(None).cast("double"))
          .when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
          .when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    out = out.withColumn("r2", r2)
    cols = [*group, "n", "mae", "rmse", "r2"]
    if target_range:
        out = out.withColumn("mae_pct_range", F.when(F.col("_range") != 0, 100 * F.col("mae") / F.col("_range")))
        cols.append("mae_pct_range")
    return out.select(*cols)


def train_range(df: DataFrame, keys: list[str], target: str = "target", split_col: str = "split") -> DataFrame:
    """Per key: max - min of the train target."""
    t = F.when(F.col(split_col) == "train", F.col(target))
    return df.groupBy(*keys).agg((F.max(t) - F.min(t)).alias("target_range"))


def tercile_errors(df: DataFrame, keys: list[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Error per tercile of the actual value, bins closed on the right so ties
    share a bin; cut points interpolate linearly.  Empty bins are absent."""
    ok = df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    cuts = ok.groupBy(*keys).agg(F.percentile(actual, F.array(F.lit(1 / 3), F.lit(2 / 3))).alias("_q"))
    x = ok.join(cuts, keys).withColumn("q1", F.col("_q")[0]).withColumn("q2", F.col("_q")[1])
    tercile = F.when(F.col(actual) <= F.col("q1"), "low").when(F.col(actual) <= F.col("q2"), "mid").otherwise("high")
    res = F.col(actual) - F.col(predicted)
    return (x.withColumn("tercile", tercile).groupBy(*keys, "tercile")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(res)).alias("mae"), F.avg(res).alias("mean_residual"),
                 F.first("q1").alias("q1"), F.first("q2").alias("q2")))


def rank_within(df: DataFrame, keys: list[str], order_cols: list, name: str = "rank") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)).cast("int"))
