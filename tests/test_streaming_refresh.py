"""Features kept current by a stream. All readings are made up for the test."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from silicast.operators import rollup
from silicast.operators.features import add_features, core_names
from silicast.spec import DEFAULT_SPEC as SPEC
from silicast.streaming import hourly


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    """Three files: 20 hours, the next 10, and then a late reading of the third hour."""
    start = datetime(2024, 3, 1)
    landing = tmp_path_factory.mktemp("landing")
    for i, hours in enumerate((range(20), range(20, 30), [2])):
        rows = [("L1", start + timedelta(hours=h, minutes=30 * (i == 2)), *[float((h * 7 + j) % 11 + i) for j in range(len(SPEC.measures))]) for h in hours]
        spark.createDataFrame(rows, "line_id string, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in SPEC.measures)) \
            .coalesce(1).write.parquet(f"{landing}/arrival={i}")
    return f"{landing}/*"


def _refreshed(spark, arrivals, folder, **options):
    schema = spark.read.parquet(arrivals).schema
    hourly.run_hourly_stream(spark, arrivals, schema, f"{folder}/hourly", f"{folder}/checkpoint", SPEC, f"{folder}/features", **options)
    rows = hourly.latest_versions(spark, f"{folder}/features", ["line_id", "slot"])
    return len(list(Path(f"{folder}/hourly").glob("version=*"))), rows.select("slot", *core_names(SPEC))


def _values(rows):
    return {r[0]: [None if x is None else round(x, 9) for x in r[1:]] for r in rows.collect()}


def test_small_waiting_files_share_a_batch(spark, arrivals, tmp_path):
    assert _refreshed(spark, arrivals, tmp_path)[0] == 1


def test_features_follow_late_readings(spark, arrivals, tmp_path):
    batches, rows = _refreshed(spark, arrivals, tmp_path, batch_bytes=1)
    assert batches == 3
    wide = add_features(rollup.hourly_wide(spark.read.parquet(arrivals), SPEC), SPEC, core_only=True)
    assert _values(rows) == _values(wide.select("slot", *core_names(SPEC)))
    late = [slot for (slot,) in spark.read.parquet(f"{tmp_path}/features").where(F.col("version") == 2).select("slot").orderBy("slot").collect()]
    assert [slot - late[0] for slot in late] == list(range(7))
