"""Boosted-tree change models, one for each series, fitted and scored side by side.

Spark deals the series and folds to tasks; all settings tried on the same rows are fitted
where these rows are. A series has one row for each hour, so a decade of one series is
under 90,000 rows. Models are tables: a row for each node of each tree, keyed by series, so
one pass over any number of points scores each with the model of its own series.

Boosting starts from no change, which is persistence. Each tree is fitted to what the trees
before it left over; the running predictions are kept, so going on costs only the new tree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most bins of a feature's values.
BINS = 32
#: Boosting ends when the rounds since the best one, times the step size, exceed this. By then
#: any later tree could only fit the last 1% (e to the power of -5) of what was left over.
PATIENCE = 5.0
#: Share of the latest train rows that choose the rounds of a fold.
LATEST = 0.15
#: Points that one task scores at once.
POINTS_PER_TASK = 10_000

SETTINGS = "map<string,double>"
NODE_FIELDS = [T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()),
               T.StructField("feature", T.StringType()), T.StructField("threshold", T.DoubleType()),
               T.StructField("value", T.DoubleType())]


class Tree(NamedTuple):
    """Nodes in heap order: the children of i are 2i+1 and 2i+2. Leaves have feature -1."""
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray


def cut_points(x: np.ndarray) -> list[np.ndarray]:
    """For each feature the values between its bins, halfway between two train values."""
    cuts = []
    for column in x.T:
        values = np.unique(column[~np.isnan(column)])
        if len(values) > BINS:
            values = np.unique(np.nanquantile(column, np.linspace(0, 1, BINS), method="nearest"))
        cuts.append((values[1:] + values[:-1]) / 2)
    return cuts


def binned(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The bin of each value. Missing values have the last one, which always goes right."""
    codes = np.column_stack([np.searchsorted(cut, column) for cut, column in zip(cuts, x.T)]).astype(np.int32)
    codes[np.isnan(x)] = max(map(len, cuts)) + 1
    return codes


def leaves(tree: Tree, codes: np.ndarray) -> np.ndarray:
    """The value that each row gets from a tree."""
    node, rows = np.zeros(len(codes), dtype=np.int64), np.arange(len(codes))
    for _ in range(len(tree.feature).bit_length() - 1):
        feature = tree.feature[node]
        left = codes[rows, feature] <= tree.cut[node]
        node = np.where(feature < 0, node, 2 * node + 2 - left)
    return tree.value[node]


def grow(codes: np.ndarray, rest: np.ndarray, settings: dict[str, float], random: np.random.Generator) -> Tree:
    """A regression tree for ``rest``, grown level by level from sums of each node, feature and bin.

    Gains are computed only where a split can be made: after a bin that holds rows of the
    node, with rows enough on both sides, and for the features that the tree may use."""
    depth, least = int(settings["max_depth"]), int(np.ceil(max(settings["min_instances_per_node"], 1)))
    n_features, bins, size = codes.shape[1], int(codes.max()) + 1, 2 ** (depth + 1) - 1
    if (share := settings["subsampling_rate"]) < 1:
        chosen = random.random(len(rest)) < share
        codes, rest = codes[chosen], rest[chosen]
    allowed = np.arange(n_features)
    if 0 < settings["feature_fraction"] < 1:
        allowed = np.flatnonzero(random.random(n_features) < settings["feature_fraction"])
    width = len(allowed) * bins
    place = codes.T[allowed] + np.arange(0, width, bins)[:, None]
    tree = Tree(np.full(size, -1), np.zeros(size, dtype=np.int32), np.zeros(size))
    node, rows = np.zeros(len(rest), dtype=np.int64), np.arange(len(rest))
    for level in range(depth + 1):
        n, total = (np.bincount(node, weights, size) for weights in (None, rest))
        tree.value[n > 0] = total[n > 0] / n[n > 0]
        # Only nodes with rows enough for two children go on.
        open_ = np.flatnonzero(n >= 2 * least)
        if level == depth or not len(open_) or not width:
            break
        if not (staying := n[node] >= 2 * least).all():
            node, rest, rows, place = node[staying], rest[staying], rows[staying], place[:, staying]
        n, total = n[open_], total[open_]
        flat = (place + np.searchsorted(open_, node) * width).ravel()
        filled = np.bincount(flat, minlength=len(open_) * width).reshape(-1, bins)
        left = np.bincount(flat, np.broadcast_to(rest, place.shape).ravel(), len(open_) * width).reshape(-1, bins).cumsum(1)
        n_left = filled.cumsum(1).reshape(len(open_), width)
        at = np.flatnonzero((filled.reshape(n_left.shape) > 0) & (n_left >= least) & (n_left <= (n - least)[:, None]))
        ends = np.searchsorted(at, np.arange(len(open_) + 1) * width)
        left, n_left = left.ravel()[at], n_left.ravel()[at].astype(float)
        right, n_right = np.repeat(total, np.diff(ends)) - left, np.repeat(n, np.diff(ends)) - n_left
        gain = left ** 2 / n_left + right ** 2 / n_right
        for i in np.flatnonzero(np.diff(ends)):
            best = ends[i] + gain[ends[i]:ends[i + 1]].argmax()
            if (gain[best] - total[i] ** 2 / n[i]) / n[i] > max(settings["min_info_gain"], 1e-12):
                feature, tree.cut[open_[i]] = divmod(at[best] - i * width, bins)
                tree.feature[open_[i]] = allowed[feature]
        if not (moving := tree.feature[node] >= 0).all():
            node, rest, rows, place = node[moving], rest[moving], rows[moving], place[:, moving]
        node = 2 * node + 2 - (codes[rows, tree.feature[node]] <= tree.cut[node])
    return tree


def boost(codes: np.ndarray, change: np.ndarray, settings: dict[str, float], stop: tuple[np.ndarray, np.ndarray] | None = None,
          rounds: int | None = None) -> list[Tree]:
    """Trees whose sum, each scaled by the step size, predicts ``change``. Either ``rounds`` of
    them, or those up to the round with the lowest mean absolute error on the ``stop`` rows
    (codes and changes); none if no change at all is best there."""
    random, step = np.random.default_rng(int(settings.get("seed", 42))), settings["step_size"]
    trees: list[Tree] = []
    left_over = change.copy()
    if stop is not None:
        stop_left_over = stop[1].copy()
        lowest, best = np.abs(stop_left_over).mean(), 0
    while len(trees) < rounds if stop is None else step * (len(trees) - best) < PATIENCE:
        tree = grow(codes, left_over, settings, random)
        tree.value[:] *= step
        trees.append(tree)
        left_over -= leaves(tree, codes)
        if stop is not None:
            stop_left_over -= leaves(tree, stop[0])
            if (error := np.abs(stop_left_over).mean()) < lowest:
                lowest, best = error, len(trees)
    return trees if stop is None else trees[:best]


def model_rows(rows: DataFrame, keep: list[str], names: list[str], anchor: str, role: str | Column, target: str = "target") -> DataFrame:
    """Rows as fits take them: ``keep``, _role, _order (the hour), _anchor, _target and _x, the features."""
    values = ", ".join(f"coalesce(CAST(`{name}` AS DOUBLE), DOUBLE('NaN'))" for name in names)
    return rows.select(*keep, F.lit(role).alias("_role") if isinstance(role, str) else role.alias("_role"), F.col("hour").alias("_order"),
                       F.col(anchor).cast("double").alias("_anchor"), F.col(target).cast("double").alias("_target"),
                       F.expr(f"array({values})").alias("_x"))


def _of(names: list[str], chosen: list[str] | None) -> list[int]:
    return list(range(len(names))) if chosen is None else [names.index(name) for name in chosen]


def _fields(df: DataFrame, names: list[str]) -> list[T.StructField]:
    return [df.schema[name] for name in names]


def _dealt(df: DataFrame, keys: list[str]):
    """The table grouped by ``keys``. Fits take long on few bytes, so the partitions are fixed,
    which keeps Spark from merging small ones. Columns are renamed to themselves, so that a
    table can be grouped beside one it was derived from."""
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.sparkSession.sparkContext.defaultParallelism)
    return df.select([F.col(name).alias(name) for name in df.columns]).repartition(parts, *keys).groupBy(*keys)


def fit_series(rows: DataFrame, models: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """The trees of every row of ``models`` (keys, variant, settings, features) as rows of
    nodes, fitted on the rows with _role train and stopped on those with _role validation.

    Null features mean all of ``names``. A model that predicts no change is one leaf of 0. Series
    without train rows get no model; without validation rows the latest train rows choose the rounds."""
    schema = T.StructType([*_fields(models, [*keys, "variant"]), *NODE_FIELDS])

    def fit(group: pd.DataFrame, variants: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_order", kind="stable")
        change = (group["_target"] - group["_anchor"]).to_numpy(dtype=float)
        usable = ~np.isnan(change)
        train, late = (usable & (group["_role"] == role).to_numpy() for role in ("train", "validation"))
        if not len(variants) or not train.any():
            return pd.DataFrame(columns=schema.names)
        x = np.stack(group["_x"].to_numpy())
        cuts = cut_points(x[train])
        codes = binned(x, cuts)
        found = []
        for variant in variants.to_dict("records"):
            own = _of(names, variant["features"])
            settings = dict(variant["settings"])
            if late.any():
                trees = boost(codes[train][:, own], change[train], settings, (codes[late][:, own], change[late]))
            else:
                trees = boost_all(codes[train][:, own], change[train], settings)
            for number, tree in enumerate(trees or [Tree(np.array([-1]), np.array([0]), np.zeros(1))]):
                # Nodes below a leaf are never reached.
                reached = [i for i in range(len(tree.feature)) if i == 0 or tree.feature[(i - 1) // 2] >= 0]
                for i in reached:
                    feature = own[tree.feature[i]] if tree.feature[i] >= 0 else None
                    cut = None if feature is None else cuts[feature][tree.cut[i]] if tree.cut[i] < len(cuts[feature]) else np.inf
                    found.append((*[variant[key] for key in keys], variant["variant"], number, i,
                                  None if feature is None else names[feature], cut, tree.value[i]))
        return pd.DataFrame(found, columns=schema.names)

    return _dealt(rows, keys).cogroup(_dealt(models, keys)).applyInPandas(fit, schema)


def boost_all(codes: np.ndarray, change: np.ndarray, settings: dict[str, float]) -> list[Tree]:
    """The latest rows choose the number of rounds, then all rows are fitted."""
    early = max(int(len(change) * (1 - LATEST)), 1)
    if early == len(change):
        return []
    rounds = len(boost(codes[:early], change[:early], settings, (codes[early:], change[early:])))
    return boost(codes, change, settings, rounds=rounds)


def fit_folds(rows: DataFrame, models: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Predictions of every row of ``models`` (keys, variant, settings, features) for the rows with
    _role validation: keys, variant, hour, actual and predicted. ``keys`` name the series and
    the fold. Only train rows of the fold are fitted; the latest of them choose the rounds."""
    schema = T.StructType([*_fields(models, [*keys, "variant"]), T.StructField("hour", rows.schema["_order"].dataType),
                           T.StructField("actual", T.DoubleType()), T.StructField("predicted", T.DoubleType())])

    def fit(group: pd.DataFrame, variants: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_order", kind="stable")
        change = (group["_target"] - group["_anchor"]).to_numpy(dtype=float)
        train, scored = ((group["_role"] == role).to_numpy() for role in ("train", "validation"))
        train &= ~np.isnan(change)
        if not len(variants) or not scored.any() or not train.any():
            return pd.DataFrame(columns=schema.names)
        x = np.stack(group["_x"].to_numpy())
        codes = binned(x, cut_points(x[train]))
        out, parts = group[scored], []
        for variant in variants.to_dict("records"):
            own = _of(names, variant["features"])
            predicted = out["_anchor"].to_numpy(dtype=float).copy()
            for tree in boost_all(codes[train][:, own], change[train], dict(variant["settings"])):
                predicted += leaves(tree, codes[scored][:, own])
            parts.append(pd.DataFrame({**{key: variant[key] for key in keys}, "variant": variant["variant"], "hour": out["_order"].to_numpy(),
                                       "actual": out["_target"].to_numpy(), "predicted": predicted}))
        return pd.concat(parts)

    return _dealt(rows, keys).cogroup(_dealt(models, keys)).applyInPandas(fit, schema)


def score_series(points: DataFrame, nodes: DataFrame, keys: list[str], keep: list[str], names: list[str], anchor: str,
                 out: str = "predicted") -> DataFrame:
    """``keep`` columns of the points with the prediction of their own series' model, null for a
    series without one. Series with many points are split, and each part gets the model's nodes."""
    values = ", ".join(f"coalesce(CAST(`{name}` AS DOUBLE), DOUBLE('NaN'))" for name in names)
    parts = points.groupBy(*keys).agg((F.floor(F.count("*") / POINTS_PER_TASK) + 1).alias("_parts"))
    x = (points.select(*keep, F.col(anchor).cast("double").alias("_anchor"), F.expr(f"array({values})").alias("_x"))
         .join(parts, keys).withColumn("_part", F.pmod(F.xxhash64(*keep), F.col("_parts"))).drop("_parts"))
    models = nodes.join(parts, keys).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    schema = T.StructType([*_fields(points, keep), T.StructField(out, T.DoubleType())])

    def score(group: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        predicted = group["_anchor"].to_numpy(dtype=float).copy()
        if len(group) and len(model):
            x, rows = np.stack(group["_x"].to_numpy()), np.arange(len(group))
            for _, tree in model.sort_values(["tree", "node"]).groupby("tree"):
                size = int(tree["node"].max()) + 1
                feature, threshold, value = np.full(size, -1), np.zeros(size), np.zeros(size)
                at = tree["node"].to_numpy()
                feature[at] = [names.index(name) if name is not None else -1 for name in tree["feature"]]
                threshold[at], value[at] = tree["threshold"], tree["value"]
                node = np.zeros(len(group), dtype=np.int64)
                while (inner := feature[node] >= 0).any():
                    node = np.where(inner, 2 * node + 2 - (x[rows, feature[node]] <= threshold[node]), node)
                predicted += value[node]
        else:
            predicted[:] = np.nan
        return group[keep].assign(**{out: predicted})

    return (_dealt(x, [*keys, "_part"]).cogroup(_dealt(models, [*keys, "_part"])).applyInPandas(score, schema)
            .withColumn(out, F.nanvl(F.col(out), F.lit(None).cast("double"))))
