"""Approximate nearest neighbours by counting collisions of one-line projections.

Each of many random lines puts the vectors in an order of their own. A query opens a window
around its place on every line; a vector inside the window collides with it. Near vectors
collide on most lines, so those over a number of collisions are compared exactly. A query
that finds too few widens all its windows, which takes no new index (virtual rehashing).
Vectors of similar length form a band with its own windows, so that a few long ones do not
crowd the others together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES = 192
#: Share of the lines on which a vector must collide to be compared.
COLLISIONS = 0.6
#: Half the first window, for vectors of length 1, and its growth at each widening.
WINDOW, WIDENING = 1.05, 1.12
#: The longest vector of a band over the shortest, at most.
BAND = 1.1
#: Vectors that a query compares at least: this share of each band of a block.
LEAST_SHARE = 0.1
#: Queries that are searched for in one pass over the vectors.
QUERIES_PER_PASS = 20_000


def collisions(ranks: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For queries (rows) and vectors (columns), the lines on which the vector's rank lies in
    the query's window from ``low`` to ``high``."""
    counts = np.zeros((low.shape[1], ranks.shape[1]), dtype=np.uint8)
    for line in range(len(ranks)):
        inside = (ranks[line] - low[line][:, None]) < (high[line] - low[line])[:, None]
        counts += inside
    return counts


def candidates(vectors: np.ndarray, queries: np.ndarray, lines: np.ndarray, least: int) -> np.ndarray:
    """Which vectors (columns) each query (row) has to be compared with. The last component of
    vectors and queries evens out their lengths, so near means a large inner product."""
    places = lines @ vectors.T
    order = np.sort(places, axis=1)
    ranks = np.argsort(np.argsort(places, axis=1, kind="stable"), axis=1, kind="stable").astype(np.uint32)
    centres = lines @ queries.T
    chosen, open_, width = np.zeros((len(queries), len(vectors)), dtype=bool), np.arange(len(queries)), WINDOW
    while len(open_):
        low = np.stack([np.searchsorted(o, c - width, "left") for o, c in zip(order, centres[:, open_])]).astype(np.uint32)
        high = np.stack([np.searchsorted(o, c + width, "right") for o, c in zip(order, centres[:, open_])]).astype(np.uint32)
        chosen[open_] = collisions(ranks, low, high) >= COLLISIONS * len(lines)
        open_ = open_[chosen[open_].sum(axis=1) < least]
        width *= WIDENING
    return chosen


def bands(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The row numbers of each band of similar length, and its rows with the longest scaled to
    length 1 and a last component that evens out the others."""
    largest = np.abs(rows).max(axis=1)
    lengths = largest * np.linalg.norm(rows / largest[:, None], axis=1)
    band = np.floor(np.log(lengths.max() / lengths) / np.log(BAND) + 1e-6)
    found = []
    for number in np.unique(band):
        members = np.flatnonzero(band == number)
        scaled = rows[members] / lengths[members].max()
        found.append((members, np.c_[scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))]))
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k vectors with the largest inner product found for each query, itself left out:
    query_id, rank from 1, the key and score, the inner product in double precision. Ties go
    to the smaller key; with fewer than k vectors, all are returned.

    Every row of ``vectors`` is indexed, in the blocks in which Spark hands them out; queries
    go over them in passes of ``QUERIES_PER_PASS``. Rows with a null key, and vectors that are
    null, zero or hold null or non-finite components, take no part. All others must have the
    same number of components."""
    spark = vectors.sparkSession

    def sound(df: DataFrame) -> DataFrame:
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("v"))
                .where(F.col("key").isNotNull() & finite & F.exists("v", lambda x: x != 0)))

    base, asked = sound(vectors), sound(queries)
    passes = asked.count() // QUERIES_PER_PASS + 1
    kind = base.schema["key"].dataType.simpleString()
    schema = f"query_id {kind}, key {kind}, score double"
    found = spark.createDataFrame([], schema)
    for number in range(passes):
        block = asked.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == number).toPandas()
        if block.empty:
            continue
        shared = spark.sparkContext.broadcast((block["key"].to_numpy(), np.stack(block["v"])))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names, asked = shared.value
            lines = np.random.default_rng(0).standard_normal((LINES, asked.shape[1] + 1))
            unit = np.c_[asked / np.linalg.norm(asked, axis=1, keepdims=True), np.zeros(len(asked))]
            for batch in batches:
                if batch.empty:
                    continue
                keys, rows = batch["key"].to_numpy(), np.stack(batch["v"])
                alike = bands(rows)
                for start in range(0, len(asked), 256):
                    part = slice(start, start + 256)
                    chosen = np.ones((len(unit[part]), len(rows)), dtype=bool)
                    for members, even in alike:
                        least = max(10 * k, int(LEAST_SHARE * len(members)))
                        if least < len(members):
                            chosen[:, members] = candidates(even, unit[part], lines, least)
                    chosen &= keys != names[part][:, None]
                    rough = np.where(chosen, asked[part] @ rows.T, -np.inf)
                    yield pd.concat([_best(name, query, keys, rows, row, k) for name, query, row in zip(names[part], asked[part], rough)])

        found = found.union(base.mapInPandas(search, schema))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", F.col("key").alias(key), "score")


def _best(name, query: np.ndarray, keys: np.ndarray, rows: np.ndarray, rough: np.ndarray, k: int) -> pd.DataFrame:
    """The k best of a block. Matrix products round equal vectors apart, so all that come near
    the k-th are multiplied again one by one."""
    k = min(k, len(rough))
    limit = np.partition(rough, -k)[-k]
    near = np.flatnonzero((rough >= limit - 1e-9 * (1 + abs(limit))) if np.isfinite(limit) else np.isfinite(rough))
    scores = (rows[near] * query).sum(axis=1)
    order = np.lexsort((keys[near], -scores))[:k]
    return pd.DataFrame({"query_id": name, "key": keys[near][order], "score": scores[order]})


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
