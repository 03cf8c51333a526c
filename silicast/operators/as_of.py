"""The hourly table as it stood at an earlier time, from the readings that had arrived by then.

An hour has one state for each time at which some of its readings came in. Nearly all hours
are complete soon after they end and have a single one. So only forecasts made while an hour
was incomplete are built anew, each from the states that held at its time; all others equal
the complete table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import slot_of, slot_start
from ..spec import DEFAULT_SPEC, SeriesSpec
from . import rollup

#: Hours of history behind a forecast. What is older has less than 2 to the power of -60 of the
#: weight of the newest value, even in the slowest exponential mean.
HISTORY = 720


def arrival_slot(ingested_at: str, step_seconds: int) -> Column:
    """The first full hour at which a reading is there."""
    slot = slot_of(ingested_at, step_seconds)
    return slot + F.when(slot_start(slot, step_seconds) < F.col(ingested_at), 1).otherwise(0)


def hourly_states(readings: DataFrame, wait: int, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The states of hours that were incomplete ``wait`` hours after their start: keys, slot, since,
    until (null for the last) and the hour's statistics. ``since`` and ``until`` are hours."""
    keys = [*spec.keys, "slot"]
    clean = rollup.distinct_readings(readings, spec).withColumn(
        "since", F.greatest(arrival_slot("ingested_at", spec.step_seconds), F.col("slot") + wait))
    moments = clean.groupBy(*keys, "since").count().drop("count")
    late = moments.groupBy(*keys).agg(F.max("since").alias("_last")).where(F.col("_last") > F.col("slot") + wait).drop("_last")
    moments = moments.join(late, keys, "left_semi").withColumn("until", F.lead("since").over(Window.partitionBy(*keys).orderBy("since")))
    there = clean.withColumnRenamed("since", "_there").join(moments, keys).where("_there <= since")
    return there.groupBy(*keys, "since", "until").agg(*rollup.rollup_aggregates(spec))


def history_as_of(hourly: DataFrame, states: DataFrame, forecasts: DataFrame, wait: int, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """For those ``forecasts`` (keys, slot) that some incomplete hour touches, the hourly rows up to
    their slot, as they stood ``wait`` hours after it began. ``at`` is the slot of the forecast,
    which has a row even if none of its readings had come. ``hourly`` is the complete table."""
    keys = list(spec.keys)
    # Until its last readings came, an hour is incomplete for the forecasts of all hours from its own on.
    incomplete = states.groupBy(*keys, "slot").agg(F.max("since").alias("_last"))
    touched = incomplete.select(*keys, F.explode(F.sequence("slot", F.col("_last") - wait - 1)).alias("slot")).distinct()
    wanted = forecasts.select(*keys, "slot").join(touched, [*keys, "slot"]).withColumnRenamed("slot", "at")

    columns = [*keys, "slot", "since", "until", *spec.statistics]
    never = F.lit(None).cast("long")
    complete = hourly.join(incomplete, [*keys, "slot"], "left_anti").withColumns({"since": never, "until": never})
    known = complete.select(*columns).unionByName(states.select(*columns)).withColumn("_known", F.lit(True))
    known = known.select([F.col(name).alias(f"_k_{name}" if name in (*keys, "slot") else name) for name in known.columns])
    grid = wanted.withColumn("slot", F.explode(F.sequence(F.col("at") - HISTORY, "at")))
    same = [grid[name] == known[f"_k_{name}"] for name in (*keys, "slot")]
    now = F.col("at") + wait
    held = (F.coalesce(F.col("since") <= now, F.lit(True))) & (F.coalesce(F.col("until") > now, F.lit(True)))
    history = grid.join(known, [*same, held], "left").where("_known OR slot = at")
    return history.select(*keys, "at", "slot", slot_start("slot", spec.step_seconds).alias("hour"), *spec.statistics)
