"""Fitted models of a job, kept run by run in the shared folder.

A run publishes tables that are keyed by line. Its ``summary`` has a row for each line with
``val_mae``; the line's champion is the run with the lowest one. A run that is published
again replaces its own rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.metrics import rank_within
from . import store


def _path(spark: SparkSession, job: str, table: str) -> str:
    return f"{store.shared_dir(spark)}/{store.namespace(spark)}/registry/{job}/{table}"


def published(spark: SparkSession, job: str, run: str) -> bool:
    return store.path_exists(spark, f"{_path(spark, job, 'summary')}/run={run}/_SUCCESS")


def publish(spark: SparkSession, job: str, run: str, summary: DataFrame, **tables: DataFrame) -> None:
    """Writes the tables of a run; the summary comes last and makes the run complete."""
    for name, table in {**tables, "summary": summary}.items():
        table.write.mode("overwrite").parquet(f"{_path(spark, job, name)}/run={run}")


def of_run(spark: SparkSession, job: str, run: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{_path(spark, job, table)}/run={run}")


def champions(spark: SparkSession, job: str, keys: list[str]) -> DataFrame:
    """The summary row of each line's champion, with its run."""
    runs = spark.read.parquet(_path(spark, job, "summary"))
    return rank_within(runs, keys, [F.col("val_mae").asc_nulls_last(), "run"], "_place").where("_place = 1").drop("_place")


def of_champions(spark: SparkSession, job: str, table: str, keys: list[str]) -> DataFrame:
    """The rows of a table that belong to each line's champion."""
    chosen = champions(spark, job, keys).select(*keys, "run")
    return spark.read.parquet(_path(spark, job, table)).join(chosen, [*keys, "run"], "left_semi").drop("run")
