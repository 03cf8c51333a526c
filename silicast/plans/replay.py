"""Forecasts of the test period as they would have run live, and what late data costs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import as_of
from ..operators.features import add_features, core_names, null_count
from ..sources import store
from ..spec import DEFAULT_SPEC, feature_names
from . import base, modeling

SPEC = DEFAULT_SPEC
KEYS = list(SPEC.keys)
#: Hours from the start of an hour to its forecast.
WAIT = 2


def live_features(spark: SparkSession, data_dir: str, wait: int = WAIT) -> DataFrame:
    """Features of the test hours that late readings touch, as they stood at the forecast (stored)."""
    key = base._key(spark, data_dir, ["readings"], SPEC, job="live_features", wait=wait)
    states, _ = store.stored(spark, "hourly_states", key, lambda: as_of.hourly_states(base.readings(spark, data_dir), wait))
    test = modeling.frame(spark, data_dir).where("split = 'test'")

    def build():
        history = as_of.history_as_of(base.hourly_wide(spark, data_dir), states, test, wait)
        return add_features(history, SPEC, [*KEYS, "at"]).where("slot = at").select(*KEYS, "slot", *feature_names(SPEC))

    df, _ = store.stored(spark, "live_features", key, build)
    return df


def replay_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test hour with the forecast from what had arrived two hours after it began, and the
    one from the complete table. The champion is fitted once, on the complete table."""
    test = modeling.frame(spark, data_dir).where("split = 'test'")
    model = modeling.champion(spark, data_dir)
    live = live_features(spark, data_dir)
    typical = base.reference_wide(spark, data_dir).select(*KEYS, F.col(SPEC.anchor).alias("_typical"))
    missing = null_count(core_names(SPEC)).alias("n_missing")
    late = live.select("*", missing).join(typical, KEYS, "left") \
        .withColumn(SPEC.anchor, F.coalesce(SPEC.anchor, "_typical"))
    late = model.transform(late, [*KEYS, "slot", "n_missing"], out="live_predicted")
    final = model.transform(test, [*KEYS, "slot", "hour", "target"], out="final_predicted")
    return final.join(late, [*KEYS, "slot"], "left").select(
        *KEYS, "hour", F.col("target").alias("actual"), F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
        F.when(F.col("n_missing").isNull(), F.col("final_predicted")).otherwise(F.col("live_predicted")).alias("live_predicted"), "final_predicted")
