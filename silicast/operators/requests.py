"""Scoring requests: completing partial points, validating inputs and history.

Requests are tables, not calls: every operator here handles all requests in one
job.  Rejections are rows with reasons (a quarantine), never exceptions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import slot_of, slot_start
from ..spec import DEFAULT_SPEC, SeriesSpec, feature_names
from .features import known_count


def _clean_value(m, name: str):
    v = F.try_element_at(m, F.lit(name))
    return F.when(~F.isnan(v), v)


def check_points(points: DataFrame, ref_lines: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds ``unknown`` (sorted unknown names) and ``reason`` (NULL when accepted).

    ``ref_lines`` lists the lines that have a reference state."""
    known = F.array(*[F.lit(n) for n in feature_names(spec)])
    unknown = F.array_sort(F.array_except(F.map_keys("features"), known))
    has_ref = ref_lines.select(*spec.keys).distinct().withColumn("_has_ref", F.lit(True))
    x = points.join(has_ref, list(spec.keys), "left").withColumn("unknown", unknown)
    reason = (F.when(F.size("unknown") > 0, F.lit("unknown_features"))
              .when(F.col(spec.keys[0]).isNull(), F.lit("no_line"))
              .when(F.col("_has_ref").isNull(), F.lit("no_reference_state")))
    return x.withColumn("reason", reason).drop("_has_ref")


def complete_points(accepted: DataFrame, reference_wide: DataFrame, spec: SeriesSpec = DEFAULT_SPEC,
                    keep: tuple[str, ...] = ("point_id",)) -> DataFrame:
    """Wide completed points: each of the 309 features is the given value when
    present and not NULL/NaN, else the line's reference median.  Adds n_given
    and n_filled."""
    names = feature_names(spec)
    ref = reference_wide.select(*spec.keys, *[F.col(n).alias(f"_ref__{n}") for n in names])
    x = accepted.join(ref, list(spec.keys), "left")
    given = {n: _clean_value(F.col("features"), n) for n in names}
    n_given = known_count(list(given.values()))
    cols = [F.coalesce(given[n], F.col(f"_ref__{n}")).alias(n) for n in names]
    return x.select(*keep, *spec.keys, *[c for c in accepted.columns if c not in set(keep) | set(spec.keys)],
                    *cols, n_given.alias("n_given"), (F.lit(len(names)) - n_given).alias("n_filled"))


def filled_long(accepted: DataFrame, reference_wide: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per accepted point and known feature with value and source."""
    names = feature_names(spec)
    ref = reference_wide.select(*spec.keys, *[F.col(n).alias(f"_ref__{n}") for n in names])
    x = accepted.join(ref, list(spec.keys), "left")
    arr = F.array(*[F.struct(F.lit(n).alias("feature"), _clean_value(F.col("features"), n).alias("_g"),
                             F.col(f"_ref__{n}").alias("_r")) for n in names])
    long = x.select("point_id", *spec.keys, F.inline(arr))
    return long.select("point_id", *spec.keys, "feature", F.coalesce("_g", "_r").alias("value"),
                       F.when(F.col("_g").isNotNull(), "given").otherwise("filled").alias("source"))


def physical_bounds(name: str) -> tuple[float, float]:
    """Bounds of an input by the first matching part of its name (inclusive)."""
    rules = [("ore_pulp_ph", 0.0, 14.0), ("feed_pct", 0.0, 100.0), ("silica_conc_pct", 0.0, 100.0),
             ("flow", 0.0, float("inf")), ("level", 0.0, float("inf")), ("density", 0.0, 10.0)]
    for part, lo, hi in rules:
        if part in name:
            return lo, hi
    return float("-inf"), float("inf")


def validate_points(points: DataFrame, ranges: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Issues per point over the required inputs: missing, impossible (outside
    physical bounds) or out_of_range (outside the line's train min..max)."""
    keys = list(spec.keys)
    req = list(spec.required_inputs)
    arr = F.array(*[F.struct(F.lit(n).alias("name"), _clean_value(F.col("features"), n).alias("v"),
                             F.lit(physical_bounds(n)[0]).alias("lo"), F.lit(physical_bounds(n)[1]).alias("hi"))
                    for n in req])
    long = points.select("point_id", *keys, F.inline(arr))
    r = ranges.where(F.col("feature").isin(*req)).select(*keys, F.col("feature").alias("name"),
                                                          "min_value", "max_value")
    x = long.join(r, [*keys, "name"], "left")
    issue = (F.when(F.col("v").isNull(), F.concat(F.lit("missing:"), "name"))
             .when((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi")), F.concat(F.lit("impossible:"), "name"))
             .when((F.col("v") < F.col("min_value")) | (F.col("v") > F.col("max_value")),
                   F.concat(F.lit("out_of_range:"), "name")))
    per = x.groupBy("point_id", *keys).agg(F.array_sort(F.array_distinct(F.collect_list(issue))).alias("issues"))
    return per.withColumn("route", F.when(F.size("issues") == 0, "ok").otherwise("fail"))


def history_records(history: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Records with the hour cut, ordered by seq, and the per-request checks."""
    w = Window.partitionBy("request_id").orderBy("seq")
    wall = Window.partitionBy("request_id")
    x = history.withColumn("slot", slot_of("ts", spec.step_seconds)) \
        .withColumn("_prev", F.lag("slot").over(w)) \
        .withColumn("_records", F.count(F.lit(1)).over(wall)) \
        .withColumn("_last_seq", F.max("seq").over(wall))
    known = F.array(*[F.lit(v) for v in spec.history_variables])
    return x.withColumn("_unknown", F.size(F.array_except(F.map_keys("vars"), known)) > 0) \
        .withColumn("_unordered", F.col("_prev").isNotNull() & (F.col("slot") <= F.col("_prev"))) \
        .withColumn("_missing_target", F.col("silica").isNull() & (F.col("seq") < F.col("_last_seq")))


def validate_history(history: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per request: records, status, sorted issue codes, filled cells."""
    recs = history_records(history, spec)
    n_absent = sum((F.when(_clean_value(F.col("vars"), v).isNull(), 1).otherwise(0)
                    for v in spec.history_variables), F.lit(0))
    per = recs.groupBy("request_id").agg(
        F.first("line_id").alias("line_id"), F.count(F.lit(1)).alias("records"),
        F.max(F.col("_unknown").cast("int")).alias("_u"), F.max(F.col("_unordered").cast("int")).alias("_o"),
        F.max(F.col("_missing_target").cast("int")).alias("_m"), F.sum(n_absent).alias("_absent"))
    issues = F.array_sort(F.filter(F.array(
        F.when(F.col("records") < 3, F.lit("too_short")), F.when(F.col("_u") == 1, F.lit("unknown_variable")),
        F.when(F.col("_o") == 1, F.lit("unordered_hours")), F.when(F.col("_m") == 1, F.lit("missing_target"))),
        lambda s: s.isNotNull()))
    out = per.withColumn("issues", issues).withColumn("status", F.when(F.size("issues") == 0, "valid")
                                                      .otherwise("rejected"))
    return out.select("request_id", "line_id", "records", "status", "issues",
                      F.when(F.col("status") == "valid", F.col("_absent")).otherwise(F.lit(0)).cast("long")
                      .alias("filled_cells"))


def history_hourly(history: DataFrame, valid: DataFrame, reference_wide: DataFrame,
                   spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Completed hourly records of valid requests in the hourly-table layout:
    feeds, ``{sensor}__mean`` and the target, absent variables from the line's
    reference medians.  Other statistics are not computable (NULL)."""
    ok = valid.where(F.col("status") == "valid").select("request_id")
    recs = history.join(ok, "request_id").withColumn("slot", slot_of("ts", spec.step_seconds))
    refcols = {v: (v if v in spec.feeds else f"{v}__mean") for v in spec.history_variables}
    ref = reference_wide.select(*spec.keys, *[F.col(c).alias(f"_ref__{c}") for c in refcols.values()])
    x = recs.join(ref, list(spec.keys), "left")
    cols = [F.coalesce(_clean_value(F.col("vars"), v), F.col(f"_ref__{c}")).alias(c) for v, c in refcols.items()]
    other = [F.lit(None).cast("double").alias(c) for c in spec.process_statistics
             if c not in set(refcols.values())]
    return x.select("request_id", *spec.keys, "seq", "slot", slot_start("slot", spec.step_seconds).alias("hour"),
                    *cols, *other, F.col("silica").alias(spec.target))
