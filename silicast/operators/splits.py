"""Time-ordered splits and walk-forward folds.  Positions count rows, not hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCHEMES = ("expanding", "sliding")


def with_position(df: DataFrame, keys: list[str], order: str = "hour", name: str = "position") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("long"))


def chronological_split(df: DataFrame, keys: list[str], order: str = "hour",
                        train_frac: float = 0.7, val_frac: float = 0.15, test_frac: float = 0.15) -> DataFrame:
    """Adds ``position`` and ``split``: first floor(n*train) rows train, next
    floor(n*val) validation, the rest test.  Products are double precision."""
    if abs(train_frac + val_frac + test_frac - 1.0) > 1e-9:
        raise ValueError("split fractions must sum to 1")
    w_all = Window.partitionBy(*keys)
    df = with_position(df, keys, order).withColumn("_n", F.count(F.lit(1)).over(w_all))
    n_train = F.floor(F.col("_n").cast("double") * F.lit(float(train_frac)))
    n_val = F.floor(F.col("_n").cast("double") * F.lit(float(val_frac)))
    split = (F.when(F.col("position") < n_train, "train")
             .when(F.col("position") < n_train + n_val, "validation").otherwise("test"))
    return df.withColumn("split", split).drop("_n")


def fold_configs(schemes=SCHEMES, gaps=(0, 3), n_folds: int = 5) -> list[tuple[str, int, int]]:
    for s in schemes:
        if s not in SCHEMES:
            raise ValueError(f"unknown fold scheme {s!r}")
    return [(s, g, k) for s in schemes for g in gaps for k in range(n_folds)]


def walk_forward_folds(df: DataFrame, keys: list[str], order: str = "hour", schemes=SCHEMES,
                       gaps=(0, 3), n_folds: int = 5) -> DataFrame:
    """Assigns rows to folds: v = n div (K+1), f = n - K*v; fold k validates
    [f + k*v, f + (k+1)*v) and trains on [0 or k*v, f + k*v - gap).

    Adds scheme, gap, fold, ``p`` (position among the given rows) and role; rows
    outside a fold are absent.  The fold table is a constant of at most
    |schemes| x |gaps| x K entries, exploded per row and filtered at once."""
    cfg = fold_configs(schemes, gaps, n_folds)
    arr = F.array(*[F.struct(F.lit(s).alias("scheme"), F.lit(g).alias("gap"), F.lit(k).alias("fold"))
                    for s, g, k in cfg])
    w_all = Window.partitionBy(*keys)
    base = with_position(df, keys, order, "p").withColumn("_n", F.count(F.lit(1)).over(w_all))
    v = F.floor(F.col("_n") / (n_folds + 1)).cast("long")
    f = F.col("_n") - F.lit(n_folds) * v
    x = base.withColumn("_v", v).withColumn("_f", f).withColumn("_c", F.explode(arr)).select("*", "_c.*").drop("_c")
    vstart = F.col("_f") + F.col("fold") * F.col("_v")
    vend = vstart + F.col("_v")
    tend = vstart - F.col("gap")
    tstart = F.when(F.col("scheme") == "expanding", F.lit(0)).otherwise(F.col("fold") * F.col("_v"))
    role = (F.when((F.col("p") >= vstart) & (F.col("p") < vend), "validation")
            .when((F.col("p") >= tstart) & (F.col("p") < tend), "train"))
    ok = (F.col("_v") > 0) & (F.col("_f") > F.col("gap"))
    return x.withColumn("role", role).where(ok & F.col("role").isNotNull()) \
            .drop("_n", "_v", "_f")


def hold_out_latest(rows: DataFrame, keys: list[str], order: str, share: float = 0.15) -> tuple[DataFrame, DataFrame]:
    """Splits the rows of each series into the earlier ones and the latest ``share`` of them."""
    w = Window.partitionBy(*keys)
    x = rows.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_q", F.row_number().over(w.orderBy(order)) - 1)
    late = F.col("_q") >= F.floor(F.col("_n") * (1 - share))
    return x.where(~late).drop("_n", "_q"), x.where(late).drop("_n", "_q")
