"""Column expressions shared by the operators.  All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that NULL is the only missing value downstream."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def slot_of(ts: str | Column, step_seconds: int = 3600) -> Column:
    """Whole steps since 1970-01-01 of a zone-less timestamp (floor division)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    secs = F.timestamp_diff("SECOND", F.expr(EPOCH), col)
    return F.floor(secs / F.lit(step_seconds)).cast("long")


def slot_start(slot: str | Column, step_seconds: int = 3600) -> Column:
    """Inverse of :func:`slot_of`: the zone-less start time of a slot."""
    col = F.col(slot) if isinstance(slot, str) else slot
    return F.timestamp_add("SECOND", col * F.lit(step_seconds), F.expr(EPOCH))


def bucket_start(ts: str | Column, step_seconds: int = 3600) -> Column:
    return slot_start(slot_of(ts, step_seconds), step_seconds)


def safe_corr(y: Column, x: Column) -> Column:
    """Pearson correlation that is NULL (not an error) under two pairs or zero variance."""
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0),
                  sxy / F.sqrt(sxx * syy))


def row_fingerprint(cols: list[str]) -> Column:
    """Two independent 64-bit hashes of a row's content, used only to order rows
    deterministically (never to decide equality)."""
    return F.struct(F.xxhash64(*cols).alias("h1"), F.hash(*cols).alias("h2"))
