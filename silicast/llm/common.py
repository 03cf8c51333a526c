"""Helpers that the document operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from silicast.sources.store import shared_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder, which every executor reaches."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps neither
    repeat its work nor depend on the executors that did it."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Memo(dict):
    """``compute(key)`` for the keys met lately. It holds ``limit`` keys at most: once half as
    many are new, they become the older half, and what was not used since is forgotten. Keys
    over ``longest`` characters are computed each time."""

    def __init__(self, compute: Callable, limit: int = 600_000, longest: int = 80):
        super().__init__()
        self.compute, self.limit, self.longest, self.older = compute, limit, longest, {}

    def __missing__(self, key):
        if (value := self.older.get(key)) is None:
            value = self.compute(key)
        self.keep(key, value)
        return value

    def keep(self, key, value) -> None:
        """Takes in a value computed elsewhere."""
        if len(key) <= self.longest:
            if len(self) >= self.limit // 2:
                self.older = dict(self)
                self.clear()
            self[key] = value

    def recent(self, key):
        """The value of a key, or None if it isn't held. Computes nothing."""
        if (value := self.get(key)) is None and (value := self.older.get(key)) is not None:
            self.keep(key, value)
        return value
