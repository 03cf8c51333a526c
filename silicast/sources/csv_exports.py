"""Parser for the plants' CSV exports held as raw text lines.

Exports quote every field, use a decimal comma and may use a dot as the
thousands mark.  Parsing is a pure Column-expression pipeline (regular
expressions, ``split``, ``try_make_timestamp_ntz``), so it runs inside whole-stage
code generation on every executor.  Each export file's own header (its first
header line) decides which column a field position fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..spec import DEFAULT_SPEC, SeriesSpec

N_FIELDS = 24
LINE_RE = r'^"[^"]*"(,"[^"]*"){%d}\z' % (N_FIELDS - 1)
DATE_RE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
PLAIN_NUMBER_RE = r"^-?\d+(,\d+)?\z"
GROUPED_NUMBER_RE = r"^-?\d{1,3}(\.\d{3})+(,\d+)?\z"


def header_names(spec: SeriesSpec = DEFAULT_SPEC) -> list[str]:
    """Expected header: the date, then the measure columns in table order."""
    return ["date", *spec.measures]


def _fields(text):
    inner = F.substring(text, 2, F.length(text) - 2)
    return F.split(inner, '","')


def locale_number(cell):
    """Decimal-comma number, with optional dot thousands marks; NULL otherwise."""
    ok = cell.rlike(PLAIN_NUMBER_RE) | cell.rlike(GROUPED_NUMBER_RE)
    return F.when(ok, F.regexp_replace(F.regexp_replace(cell, r"\.", ""), ",", ".").cast("double"))


def classify(lines: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds ``t`` (text without one trailing CR), ``fields`` and ``kind``:
    empty, header, data or invalid, plus ``reason`` for invalid lines."""
    t = F.regexp_replace("text", r"\r\z", "")
    names = header_names(spec)
    x = lines.withColumn("t", t)
    quoted = F.col("t").rlike(LINE_RE)
    fields = F.when(quoted, _fields(F.col("t")))
    x = x.withColumn("fields", fields)
    norm = F.transform("fields", lambda s: F.lower(F.trim(s)))
    # A header may also come with a different column order; it names the same set.
    is_header = quoted & (F.array_sort(norm) == F.array_sort(F.array(*[F.lit(n) for n in names])))
    is_date = F.element_at("fields", 1).rlike(DATE_RE)
    kind = (F.when(F.col("t") == "", "empty").when(is_header, "header")
            .when(~quoted, "invalid").when(~is_date, "invalid").otherwise("data"))
    reason = (F.when(~quoted, F.lit(f"not {N_FIELDS} quoted fields"))
              .when(~is_date, F.lit("unparsable date")))
    parts = [F.regexp_extract(F.element_at("fields", 1), DATE_RE, i).cast("int") for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(*parts)
    x = x.withColumn("_ts", F.when(quoted & is_date, ts))
    kind = F.when((kind == "data") & F.col("_ts").isNull(), "invalid").otherwise(kind)
    reason = F.when(F.col("_ts").isNull() & quoted & is_date, F.lit("invalid date")).otherwise(reason)
    return x.withColumn("kind", kind).withColumn("reason", F.when(kind == "invalid", reason)) \
        .withColumn("_norm", F.when(is_header, norm))


def parse_lines(lines: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine) from raw export lines (file_name, line_no, text).

    Readings: file_name, line_no, line_id, ts and the measure columns.
    Quarantine: file_name, line_no, text and reason for every invalid line."""
    x = classify(lines, spec)
    names = header_names(spec)
    # The file's first header line fixes the field order (the canonical order if it has none).
    hdr = x.where(F.col("kind") == "header").groupBy("file_name").agg(
        F.min_by("_norm", "line_no").alias("_hdr"))
    data = x.where(F.col("kind") == "data").join(hdr, "file_name", "left")
    canon = F.array(*[F.lit(n) for n in names])
    order = F.coalesce("_hdr", canon)
    cols = []
    for name in spec.measures:
        pos = F.array_position(order, F.lit(name)).cast("int")
        cell = F.when(pos > 0, F.element_at("fields", F.greatest(pos, F.lit(1))))
        cols.append(locale_number(cell).alias(name))
    readings = data.select("file_name", "line_no", F.substring_index("file_name", "_", 1).alias("line_id"),
                           F.col("_ts").alias("ts"), *cols)
    quarantine = x.where(F.col("kind") == "invalid").select("file_name", "line_no", "text", "reason")
    return readings, quarantine


def null_cells(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """NULL cells per measure column of parsed readings."""
    agg = readings.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.measures])
    return agg.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_cells"))
                                         for c in spec.measures])))
