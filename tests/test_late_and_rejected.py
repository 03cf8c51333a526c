"""The hourly table as of an earlier time, its days and the quarantine. All rows are made up for the test."""

from datetime import datetime, timedelta
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql import functions as F

from silicast.operators import as_of, rollup
from silicast.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC
START = datetime(2026, 3, 1)
HOURS = 40


@pytest.fixture(scope="module")
def readings(spark):
    """Three readings an hour of two lines. Those of some hours come hours or days late, in part or
    as a whole; hour 30 of line b has none."""
    random = np.random.default_rng(5)
    rows = []
    for line in "ab":
        for hour in range(HOURS):
            if (line, hour) == ("b", 30):
                continue
            for i in range(3):
                late = {8: 5.5 * i, 20: 9, 21: 1, 33: 48 if i else 0}.get(hour, 0) if line == "a" else {12: 3 * i}.get(hour, 0)
                values = [float(x) for x in random.normal(10, 1, len(SPEC.measures))]
                rows.append(("p", line, START + timedelta(hours=hour), *values, START + timedelta(hours=hour + 1 + late, minutes=5)))
    rows += rows[30:33]
    measures = ", ".join(f"{name} double" for name in SPEC.measures)
    return spark.createDataFrame(rows, f"plant_id string, line_id string, ts timestamp_ntz, {measures}, ingested_at timestamp_ntz").cache()


def test_history_as_of_equals_a_plain_rebuild(spark, readings):
    wait = 2
    hourly = rollup.hourly_wide(readings, SPEC).cache()
    first = hourly.agg(F.min("slot")).first()[0]
    forecasts = spark.createDataFrame([(line, first + i) for line in "ab" for i in range(4, HOURS)], "line_id string, slot long")
    found = {}
    for r in as_of.history_as_of(hourly, as_of.hourly_states(readings, wait), forecasts, wait).collect():
        found.setdefault((r.line_id, r["at"] - first), {})[r.slot - first] = [r[name] for name in SPEC.statistics]
    # At hours 19 and 29 everything has come, so nothing is built anew.
    assert {at for line, at in found if line == "a"} == {*range(8, 19), *range(20, 29), *range(33, 40)}
    assert {at for line, at in found if line == "b"} == {*range(12, 18)}
    for line, at in [("a", 8), ("a", 12), ("a", 20), ("a", 27), ("a", 34), ("b", 13)]:
        then, end = START + timedelta(hours=at + wait), START + timedelta(hours=at + 1)
        there = readings.where((F.col("line_id") == line) & (F.col("ingested_at") <= F.lit(then)) & (F.col("ts") < F.lit(end)))
        plain = {r.slot - first: [r[name] for name in SPEC.statistics] for r in rollup.hourly_wide(there, SPEC).collect()}
        plain.setdefault(at, [None] * len(SPEC.statistics))
        assert found[line, at].keys() == plain.keys()
        for hour, values in plain.items():
            assert found[line, at][hour] == ([None] * len(values) if values[0] is None else pytest.approx(values))


def test_readings_of_a_day_arrive_in_one_file(spark):
    """However many parts the table has, so that a stream has few files to list and open."""
    from silicast.plans.ingest import by_arrival_day
    raw = spark.range(0, 600, 1, 12).selectExpr(
        "id", "TIMESTAMP_NTZ '2024-03-01 12:00:00' + make_interval(0, 0, 0, CAST(id % 3 AS INT)) AS ingested_at")
    path = spark.conf.get("spark.checkpoint.dir") + f"/arrivals-{uuid4().hex}"
    assert by_arrival_day(raw, path) == ["2024-03-01", "2024-03-02", "2024-03-03"]
    found = spark.read.parquet(path)
    assert len(found.inputFiles()) == 3
    assert sorted(r.id for r in found.where("arrival_day = '2024-03-02'").collect()) == list(range(1, 600, 3))
