"""Reference SQL (DuckDB dialect) for the audit and rollup jobs, over views named
after the plant tables.  Each constant states what its job returns in plain
SQL; the tests compare the Spark jobs with them.  Column lists come from the
series spec, so the SQL follows the same declaration as the jobs."""

from __future__ import annotations

from ..spec import DEFAULT_SPEC

S = DEFAULT_SPEC
MEAS = list(S.measures)
SENS = list(S.sensors)
MEAN_ONLY = list(S.mean_only)
STATS = list(S.statistics)


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


RAW_NN = f"SELECT plant_id, line_id, ts, {', '.join(_nn(c) for c in MEAS)}, ingested_at FROM readings"
CLEAN = f"SELECT DISTINCT * FROM ({RAW_NN})"


def _rollup(bucket: str) -> str:
    aggs = [f"avg({c}) AS {c}" for c in MEAN_ONLY]
    for s in SENS:
        aggs += [f"avg({s}) AS {s}__mean", f"coalesce(stddev_samp({s}), 0) AS {s}__std",
                 f"min({s}) AS {s}__min", f"max({s}) AS {s}__max"]
    return (f"SELECT line_id, {bucket} AS b, {', '.join(aggs)}, count(*) AS n_samples "
            f"FROM ({CLEAN}) GROUP BY 1, 2")


HOURLY_WIDE = _rollup("date_trunc('hour', ts)")
UNPIVOT_STATS = ", ".join(STATS)

HOURLY_TABLE_SQL = f"""
SELECT line_id, b AS hour, statistic, value, n_samples
FROM ({HOURLY_WIDE}) UNPIVOT INCLUDE NULLS (value FOR statistic IN ({UNPIVOT_STATS}))
"""

FOUR_HOUR_ROLLUP_SQL = f"""
SELECT line_id, b AS bucket, statistic, value, n_samples
FROM ({_rollup("time_bucket(INTERVAL 4 HOUR, ts, TIMESTAMP '1970-01-01 00:00:00')")})
UNPIVOT INCLUDE NULLS (value FOR statistic IN ({UNPIVOT_STATS}))
"""

DUPLICATE_COUNTS_SQL = f"""
WITH r AS ({RAW_NN}),
     a AS (SELECT line_id, count(*) AS rows_in FROM r GROUP BY 1),
     k AS (SELECT line_id, count(*) AS rows_kept FROM (SELECT DISTINCT * FROM r) GROUP BY 1)
SELECT a.line_id, rows_in, rows_kept, rows_in - rows_kept AS rows_removed,
       (rows_in - rows_kept)::DOUBLE / rows_in AS removed_share
FROM a JOIN k USING (line_id)
"""

TIME_GAPS_SQL = """
WITH h AS (SELECT DISTINCT line_id, date_trunc('hour', ts) AS hour FROM readings),
     g AS (SELECT line_id, hour, lag(hour) OVER (PARTITION BY line_id ORDER BY hour) AS prev FROM h)
SELECT line_id, prev + INTERVAL 1 HOUR AS gap_start, hour AS gap_end,
       CAST((epoch(hour) - epoch(prev)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM g WHERE prev IS NOT NULL AND hour - prev > INTERVAL 1 HOUR
"""

TIME_GRID_SQL = f"""
WITH hw AS ({HOURLY_WIDE}),
     bounds AS (SELECT line_id, min(b) AS lo, max(b) AS hi FROM hw GROUP BY 1),
     grid AS (SELECT line_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds),
     full_grid AS (
        SELECT g.line_id, g.hour, {', '.join(f'hw.{c}' for c in STATS)},
               coalesce(hw.n_samples, 0) AS n_samples, hw.line_id IS NOT NULL AS present
        FROM grid g LEFT JOIN hw ON hw.line_id = g.line_id AND hw.b = g.hour)
SELECT line_id, hour, statistic, value, n_samples, present
FROM full_grid UNPIVOT INCLUDE NULLS (value FOR statistic IN ({UNPIVOT_STATS}))
"""

FROZEN_BUCKETS_SQL = f"""
WITH r AS (SELECT *, date_trunc('hour', ts) AS hour FROM ({RAW_NN})),
     d AS (SELECT *, count(*) AS k FROM r GROUP BY ALL)
SELECT line_id, hour, sum(k)::BIGINT AS raw_rows, sum(k) >= 2 AS stuck
FROM d GROUP BY line_id, hour HAVING count(*) = 1
"""


def _rules() -> list[tuple[str, str, str]]:
    out = []
    for c in SENS:
        if c.endswith("_ph"):
            out.append((c, "ph_range", f"({c} < 0 OR {c} > 14)"))
        elif "flow" in c:
            out.append((c, "flow_negative", f"{c} < 0"))
        elif c.startswith("level"):
            out.append((c, "level_negative", f"{c} < 0"))
    for c in list(S.feeds) + list(S.leaks) + [S.target]:
        out.append((c, "percent_range", f"({c} < 0 OR {c} > 100)"))
    return out


RANGE_VIOLATIONS_SQL = f"WITH c AS ({CLEAN})\n" + "\nUNION ALL\n".join(
    f"SELECT line_id, '{c}' AS column_name, '{rule}' AS rule, count({c}) AS checked, "
    f"count_if({cond}) AS violations FROM c GROUP BY line_id" for c, rule, cond in _rules())

LEAKAGE_SCREEN_SQL = f"""
WITH hw AS ({HOURLY_WIDE}),
     both_ AS (SELECT line_id, iron_conc_pct AS x, silica_conc_pct AS y FROM hw
               WHERE iron_conc_pct IS NOT NULL AND silica_conc_pct IS NOT NULL),
     lines AS (SELECT DISTINCT line_id FROM hw),
     s AS (SELECT line_id, count(*) AS n, var_samp(x) AS vx, var_samp(y) AS vy, corr(y, x) AS c,
                  avg(x + y) AS sum_mean, stddev_samp(x + y) AS sum_std FROM both_ GROUP BY 1)
SELECT l.line_id, coalesce(n, 0) AS n, CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN c END AS corr, sum_mean, sum_std
FROM lines l LEFT JOIN s USING (line_id)
"""

SAMPLING_PROFILE_SQL = f"""
WITH hw AS ({HOURLY_WIDE}),
     j AS (SELECT hw.line_id, n_samples, 3600.0 / p.sampling_seconds AS expected
           FROM hw LEFT JOIN plant_lines p USING (line_id))
SELECT line_id, count(*) AS hours, min(n_samples) AS min_per_hour, median(n_samples)::DOUBLE AS median_per_hour,
       max(n_samples) AS max_per_hour, 3600.0 / median(n_samples) AS implied_seconds,
       max(expected) AS expected_per_hour,
       CASE WHEN count(expected) > 0 THEN count_if(n_samples <> expected) END AS off_hours
FROM j GROUP BY line_id
"""

BUCKET_CONSTANCY_SQL = f"WITH c AS (SELECT *, date_trunc('hour', ts) AS hour FROM ({CLEAN}))\n" + "\nUNION ALL\n".join(
    f"""SELECT line_id, '{c}' AS column_name, count_if(n > 0) AS hours, count_if(mn = mx) AS constant_hours,
       CASE WHEN count_if(n > 0) > 0 THEN count_if(mn = mx)::DOUBLE / count_if(n > 0) END AS constant_share
FROM (SELECT line_id, hour, count({c}) AS n, min({c}) AS mn, max({c}) AS mx FROM c GROUP BY 1, 2) GROUP BY line_id"""
    for c in MEAS)

TABLE_PROFILE_SQL = f"""
WITH r AS ({RAW_NN}),
     per AS (SELECT line_id, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts FROM r GROUP BY 1),
     dist AS (SELECT line_id, count(*) AS k FROM (SELECT DISTINCT * FROM r) GROUP BY 1),
     cols AS ({' UNION ALL '.join(
         f"SELECT line_id, '{c}' AS column_name, count_if({c} IS NULL) AS null_cells, min({c}) AS min_value, "
         f"avg({c}) AS mean_value, max({c}) AS max_value FROM r GROUP BY 1" for c in MEAS)})
SELECT cols.line_id, column_name, rows, first_ts, last_ts, rows - k AS duplicate_rows,
       (rows - k)::DOUBLE / rows AS duplicate_share, null_cells, min_value, mean_value, max_value
FROM cols JOIN per USING (line_id) JOIN dist USING (line_id)
"""

PERSISTENCE_FORECAST_SQL = f"""
WITH hw AS ({HOURLY_WIDE})
SELECT a.line_id, a.b AS hour, a.silica_conc_pct AS actual, p.silica_conc_pct AS predicted,
       a.silica_conc_pct - p.silica_conc_pct AS residual
FROM hw a LEFT JOIN hw p ON p.line_id = a.line_id AND p.b = a.b - INTERVAL 1 HOUR
"""

MOVING_AVERAGE_FORECAST_SQL = f"""
WITH hw AS ({HOURLY_WIDE}),
     m AS (SELECT a.line_id, a.b AS hour, a.silica_conc_pct AS actual,
                  CASE WHEN p1.silica_conc_pct IS NOT NULL AND p2.silica_conc_pct IS NOT NULL
                        AND p3.silica_conc_pct IS NOT NULL
                       THEN (p1.silica_conc_pct + p2.silica_conc_pct + p3.silica_conc_pct) / 3 END AS predicted
           FROM hw a
           LEFT JOIN hw p1 ON p1.line_id = a.line_id AND p1.b = a.b - INTERVAL 1 HOUR
           LEFT JOIN hw p2 ON p2.line_id = a.line_id AND p2.b = a.b - INTERVAL 2 HOUR
           LEFT JOIN hw p3 ON p3.line_id = a.line_id AND p3.b = a.b - INTERVAL 3 HOUR)
SELECT line_id, hour, actual, predicted, actual - predicted AS residual FROM m
"""

_HVARS = ", ".join(f"'{v}'" for v in S.history_variables)
HISTORY_VALIDATION_SQL = f"""
WITH r AS (SELECT *, date_trunc('hour', ts) AS hour,
                  lag(date_trunc('hour', ts)) OVER (PARTITION BY request_id ORDER BY seq) AS prev,
                  max(seq) OVER (PARTITION BY request_id) AS last_seq FROM history_requests),
     f AS (SELECT request_id, first(line_id) AS line_id, count(*) AS records,
                  bool_or(len(list_filter(map_keys(vars), lambda k: NOT list_contains([{_HVARS}], k))) > 0) AS u,
                  bool_or(prev IS NOT NULL AND hour <= prev) AS o,
                  bool_or(silica IS NULL AND seq < last_seq) AS m,
                  sum(len(list_filter([{_HVARS}], lambda v: vars[v] IS NULL OR isnan(vars[v])))) AS absent
           FROM r GROUP BY request_id),
     i AS (SELECT *, list_sort(list_filter([CASE WHEN records < 3 THEN 'too_short' END,
                                           CASE WHEN u THEN 'unknown_variable' END,
                                           CASE WHEN o THEN 'unordered_hours' END,
                                           CASE WHEN m THEN 'missing_target' END], lambda x: x IS NOT NULL)) AS issues
           FROM f)
SELECT request_id, line_id, records, CASE WHEN len(issues) = 0 THEN 'valid' ELSE 'rejected' END AS status, issues,
       CAST(CASE WHEN len(issues) = 0 THEN absent ELSE 0 END AS BIGINT) AS filled_cells
FROM i
"""
