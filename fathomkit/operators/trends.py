"""Measures that creep up or down from run to run of a vehicle, a sign of wear."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.functions.pair_slopes import median_slopes
from fathomkit.functions.sequencing import Sequencing, time_micros
from fathomkit.operators import depth, expected_power, humidity, motion

DAY_MICROS = 86_400_000_000.0


def run_measures(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """``run_id, measure, v``: battery power, descent rate, motion and hull humidity of each run."""
    means = {
        "mean_power_w": expected_power.expected_power_per_run(sensor, cfg),
        "avg_descent_rate_mps": depth.depth_run_summary(sensor, cfg=cfg),
        "avg_abs_z_score": motion.motion_zscore_summary(sensor, cfg=cfg),
        "mean_humidity_pct": humidity.humidity_clean_slice(sensor).groupBy("run_id").agg(F.avg("humidity_pct").alias("mean_humidity_pct")),
    }
    first, *others = [runs.select("run_id", F.lit(name).alias("measure"), F.col(name).alias("v")) for name, runs in means.items()]
    for other in others:
        first = first.unionByName(other)
    return first


def vehicle_trends(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Median change per day of each vehicle's measures, and the share of run pairs in which they rose.

    A vehicle is a run id's text before the first dash; runs without one form the
    vehicle NULL. Runs without any time are left out, and so are values that are
    NULL or not finite.
    """
    starts = sensor.groupBy("run_id").agg(F.min(time_micros()).alias("t")).where("t IS NOT NULL")
    finite = F.abs("v") < float("inf")  # NaN counts as larger
    points = run_measures(sensor, cfg).where(finite).join(starts, "run_id").withColumn("of", F.regexp_extract("run_id", "^[^-]*-", 0))
    return median_slopes(points, ["of", "measure"], DAY_MICROS).select(
        F.when(F.col("of") != "", F.expr("left(of, length(of) - 1)")).alias("vehicle"), "measure", F.col("points").alias("runs"),
        F.col("median_slope").alias("change_per_day"), "rising_share")
