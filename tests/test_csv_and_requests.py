"""CSV export parsing and request validation on small built inputs."""

from silicast.sources.csv_exports import header_names, parse_lines
from silicast.spec import DEFAULT_SPEC

HEADER = ",".join(f'"{n}"' for n in header_names())


def _line(date, cells):
    return ",".join(f'"{c}"' for c in [date, *cells])


def test_locale_numbers_headers_and_quarantine(spark):
    # Made-up export lines for the test: one good line, dirty cells, a truncated line,
    # a repeated header in other case, an empty line and a trailing carriage return.
    good = ["52,68", "3.149,29", "-1,5", "n/d", "", "3149.29", "7"] + ["1,0"] * 16
    lines = [
        ("L1_20260302.csv", 1, HEADER),
        ("L1_20260302.csv", 2, _line("2026-03-02 05:00:00", good) + "\r"),
        ("L1_20260302.csv", 3, _line("2026-03-02 05:00:00", good)[:40]),
        ("L1_20260302.csv", 4, HEADER.upper().replace('"DATE"', '" Date "')),
        ("L1_20260302.csv", 5, ""),
        ("L1_20260302.csv", 6, _line("2026-13-02 05:00:00", good)),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, text string")
    readings, quarantine = parse_lines(df)
    rows = readings.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.line_id == "L1"
    m = DEFAULT_SPEC.measures
    assert r[m[0]] == 52.68 and r[m[1]] == 3149.29 and r[m[2]] == -1.5
    assert r[m[3]] is None and r[m[4]] is None and r[m[5]] is None and r[m[6]] == 7.0
    assert sorted(q.line_no for q in quarantine.collect()) == [3, 6]


def test_history_validation_codes(spark):
    from pyspark.sql import Row

    from silicast.operators.requests import validate_history
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, 1)
    full = {v: 1.0 for v in DEFAULT_SPEC.history_variables}
    recs = [
        Row(request_id=1, seq=1, line_id="L", ts=t0, vars=full, silica=1.0),
        Row(request_id=1, seq=2, line_id="L", ts=t0 + dt.timedelta(hours=1, minutes=5), vars=full, silica=1.1),
        Row(request_id=1, seq=3, line_id="L", ts=t0 + dt.timedelta(hours=3), vars={"amina_flow": 1.0}, silica=None),
        Row(request_id=2, seq=1, line_id="L", ts=t0, vars={"Amina Flow": 1.0}, silica=None),
        Row(request_id=2, seq=2, line_id="L", ts=t0, vars=full, silica=1.0),
    ]
    df = spark.createDataFrame(recs, "request_id long, seq int, line_id string, ts timestamp_ntz, "
                                     "vars map<string,double>, silica double")
    out = {r.request_id: r for r in validate_history(df).collect()}
    assert out[1].status == "valid" and out[1].issues == [] and out[1].filled_cells == 20
    assert out[2].status == "rejected"
    assert out[2].issues == ["missing_target", "too_short", "unknown_variable", "unordered_hours"]
    assert out[2].filled_cells == 0
