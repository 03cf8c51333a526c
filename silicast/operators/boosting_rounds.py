"""Boosted regression trees over partitioned rows that go on from their last tree.

MLlib fits boosted trees from the first one each time, so trying ever more rounds repeats all
earlier ones. Here MLlib's trees are grown one by one, to learn how many are best: partitions
add up labels by node, feature and bin, and the driver picks the splits from these sums, whose
size depends on the features alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..spec import ModelSettings
from .series_models import BINS, Tree, leaves

#: Rows from which the bins are made, as many as MLlib takes. All rows are fitted.
ROWS_FOR_BINS = 10_000
#: Feature values for which another task is worth its start.
CELLS_PER_TASK = 2_000_000
#: Most tasks whose sums the driver adds up itself.
TASKS_ADDED_AT_ONCE = 16
#: Trees after which their sum is stored with the rows.
TREES_KEPT_APART = 10


def split_points(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The values between the bins of a feature, which hold about equal weights."""
    distinct, place = np.unique(values, return_inverse=True)
    between = (distinct[1:] + distinct[:-1]) / 2
    if len(between) < BINS:
        return between
    reached = np.bincount(place, weights).cumsum()
    stride = reached[-1] / BINS
    found, goal = [], stride
    for i, (before, after) in enumerate(zip(reached[:-1].tolist(), reached[1:].tolist())):
        if abs(before - goal) < abs(after - goal):
            found.append(i)
            goal += stride
    return between[found]


def _cuts(rows: DataFrame, n: int, seed: int) -> list[np.ndarray]:
    """Split points of each feature of ``rows`` (x, label, weight)."""
    some = rows if n <= ROWS_FOR_BINS else rows.sample(ROWS_FOR_BINS / n, seed)

    def points(feature: pd.DataFrame) -> pd.DataFrame:
        cuts = split_points(feature["value"].to_numpy(), feature["weight"].to_numpy())
        return pd.DataFrame({"i": [feature["i"].iloc[0]], "cuts": [cuts]})

    found = some.select("weight", F.posexplode("x").alias("i", "value")).groupBy("i").applyInPandas(points, "i int, cuts array<double>")
    return [np.array(row.cuts) for row in found.orderBy("i").collect()]


def _blocks(rows: DataFrame, cuts: list[np.ndarray]) -> RDD:
    """The rows as blocks: bins (a row for each row), labels, weights and the sum of the trees so far."""

    def pack(batches):
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_numpy())
                codes = np.column_stack([np.searchsorted(cut, column) for cut, column in zip(cuts, x.T)]).astype(np.uint8)
                yield pd.DataFrame({"codes": [codes.tobytes()], "label": [batch["label"].to_numpy().tobytes()],
                                    "weight": [batch["weight"].to_numpy().tobytes()]})

    def unpack(row):
        label = np.frombuffer(row.label)
        return np.frombuffer(row.codes, np.uint8).reshape(len(label), -1), label, np.frombuffer(row.weight), np.zeros(len(label))

    return rows.mapInPandas(pack, "codes binary, label binary, weight binary").rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


class BoostingRounds:
    """Trees for the label of ``fit``, as many as asked for, and their errors on ``held_out``.

    Both tables have a feature vector, ``_label`` and, if named, a weight."""

    def __init__(self, fit: DataFrame, held_out: DataFrame, vector: str, weight: str | None, settings: ModelSettings):
        self.settings, self.trees, self.random = settings, [], np.random.default_rng(settings.seed)

        def rows(df: DataFrame) -> DataFrame:
            return df.select(vector_to_array(vector).alias("x"), F.col("_label").alias("label"),
                             (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("weight"))

        n = fit.count()
        self.cuts = _cuts(rows(fit), n, settings.seed)
        tasks = min(1 + n * len(self.cuts) // CELLS_PER_TASK, fit.sparkSession.sparkContext.defaultParallelism)
        self.bins = 1 + max(map(len, self.cuts), default=0)
        self.fit = self.fitted = _blocks(rows(fit).repartition(tasks), self.cuts)
        self.held_out = _blocks(rows(held_out), self.cuts)

    def release(self) -> None:
        for blocks in (self.fit, self.fitted, self.held_out):
            blocks.unpersist()

    def go_on(self, rounds: int) -> None:
        """Grows trees until there are so many."""
        while len(self.trees) < rounds:
            apart = len(self.trees) % TREES_KEPT_APART
            if self.trees and not apart:
                self._add_to_rows(self.trees[:])
            self.trees.append(self._grow(self.trees[len(self.trees) - apart:]))

    def _add_to_rows(self, trees: list[Tree]) -> None:
        """Stores the sum of these trees with the rows. It is always made from the first rows, as a
        chain of all earlier sums would travel with every task."""
        before = self.fitted
        self.fitted = self.fit.map(lambda block: (*block[:3], sum((leaves(tree, block[0]) for tree in trees), block[3]))) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        self.fitted.count()
        if before is not self.fit:
            before.unpersist()

    def _sums(self, tree: Tree, nodes: np.ndarray, latest: list[Tree]) -> np.ndarray:
        """Rows, weights and weighted labels of these nodes of a tree, by feature and bin."""
        first, bins, number = not self.trees, self.bins, len(self.trees)
        absolute, share, seed = self.settings.loss == "absolute", self.settings.subsampling_rate, self.settings.seed
        slots = np.full(len(tree.feature), -1)
        slots[nodes] = np.arange(len(nodes))
        place = tree._replace(value=slots)

        def add_up(partition: int, blocks):
            random, total = np.random.default_rng([seed, number, partition]), 0
            for codes, label, weight, fitted in blocks:
                rest = label - sum((leaves(tree, codes) for tree in latest), fitted)
                if not first:
                    rest = np.where(rest < 0, -1.0, 1.0) if absolute else 2 * rest
                slot = leaves(place, codes)
                chosen = slot >= 0
                if share < 1:
                    chosen &= random.random(len(label)) < share
                codes, rest, weight, slot = codes[chosen], rest[chosen], weight[chosen], slot[chosen]
                width = codes.shape[1] * bins
                flat = np.add(codes, np.arange(0, width, bins), dtype=np.intp)
                flat += slot[:, None].astype(np.intp) * width
                flat, size = flat.ravel(), len(nodes) * width
                rows = np.bincount(flat, minlength=size).astype(float)
                weights = rows if (weight == 1).all() else np.bincount(flat, np.repeat(weight, codes.shape[1]), size)
                total = total + np.stack([rows, weights, np.bincount(flat, np.repeat(weight * rest, codes.shape[1]), size)])
            if not isinstance(total, int):
                yield total

        depth = 1 if self.fitted.getNumPartitions() <= TASKS_ADDED_AT_ONCE else 2
        return self.fitted.mapPartitionsWithIndex(add_up).treeReduce(np.add, depth).reshape(3, len(nodes), -1, bins)

    def _grow(self, latest: list[Tree]) -> Tree:
        s = self.settings
        size = 2 ** (s.max_depth + 1) - 1
        tree = Tree(np.full(size, -1), np.zeros(size, dtype=np.int32), np.zeros(size))
        step = s.step_size if self.trees else 1.0
        nodes = np.array([0])
        for _ in range(s.max_depth):
            sums = self._sums(tree, nodes, latest)
            left = sums.cumsum(3)
            whole = left[..., -1:]
            right = whole - left
            able = (left[0] >= s.min_instances_per_node) & (right[0] >= s.min_instances_per_node) & (left[1] > 0) & (right[1] > 0)
            if 0 < (share := s.as_map()["feature_fraction"]) < 1:
                able &= self.random.random(able.shape[:2])[..., None] < share
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = (left[2] ** 2 / left[1] + right[2] ** 2 / right[1] - whole[2] ** 2 / whole[1]) / whole[1]
            gain = np.where(able, gain, -np.inf).reshape(len(nodes), -1)
            further = []
            for i, (node, best) in enumerate(zip(nodes, gain.argmax(1))):
                if node == 0:
                    tree.value[0] = step * whole[2, 0, 0, 0] / whole[1, 0, 0, 0]
                if gain[i, best] <= 0 or gain[i, best] < s.min_info_gain:
                    continue
                feature, cut = divmod(best, self.bins)
                tree.feature[node], tree.cut[node] = feature, cut
                for child, side in ((2 * node + 1, left), (2 * node + 2, right)):
                    rows, weight, total = side[:, i, feature, cut]
                    tree.value[child] = step * total / weight
                    if rows >= 2 * s.min_instances_per_node:
                        further.append(child)
            if not further:
                break
            nodes = np.array(further)
        return tree

    def errors(self, scales: tuple[float, ...]) -> np.ndarray:
        """Mean absolute error on the held-out rows after each round (rows), for each factor by
        which the trees are scaled (columns)."""
        trees = self.trees

        def add_up(block):
            codes, label, weight, fitted = block
            found = []
            for tree in trees:
                fitted = fitted + leaves(tree, codes)
                found.append([(np.abs(label - scale * fitted) * weight).sum() for scale in scales])
            return np.array(found), weight.sum()

        total, weight = self.held_out.map(add_up).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
        return total / weight
