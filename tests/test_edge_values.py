"""Results that odd values or settings could bend: time zones, NaN cells, constant sensors, line ends."""

import datetime as dt
from silicast.plans import ingest
from silicast.sources.csv_exports import classify
from silicast.spec import DEFAULT_SPEC


def test_late_rows_are_split_alike_in_every_time_zone(spark):
    start = dt.datetime(2026, 3, 8)
    raw = spark.createDataFrame([(start + dt.timedelta(minutes=17 * i),) for i in range(200)], "ingested_at timestamp_ntz")
    found = []
    for zone in ("America/New_York", "Asia/Tokyo", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append(ingest.arrival_cutoff(raw))
    assert found == [start + dt.timedelta(minutes=17 * 179)] * 3


def test_only_one_line_end_is_dropped_and_blank_lines_are_invalid(spark):
    line = ",".join(['"2026-03-04 05:00:00"', *['"1,5"'] * len(DEFAULT_SPEC.measures)])
    texts = [line, line + "\r", line + "\r\r", "", "\r", "   "]
    lines = spark.createDataFrame([("N-1_20260304.csv", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, text string")
    assert [r.kind for r in classify(lines).orderBy("line_no").collect()] == ["data", "data", "invalid", "empty", "empty", "invalid"]
