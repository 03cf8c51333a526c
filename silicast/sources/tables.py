"""Readers for the plant tables.  Every reader takes the folder that holds the
Parquet tables as an argument; nothing here names a fixed location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..spec import DEFAULT_SPEC, SeriesSpec


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_readings(spark: SparkSession, data_dir: str, spec: SeriesSpec = DEFAULT_SPEC, table: str = "readings") -> DataFrame:
    """Raw readings with NaN turned into NULL in every measure column (the one
    missing-value marker downstream).  Column order is kept."""
    raw = read_table(spark, data_dir, table)
    measures = set(spec.measures)
    return raw.select([nan_to_null(c).alias(c) if c in measures else F.col(c) for c in raw.columns])
