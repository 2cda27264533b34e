"""Recompute the six dashboard views and write them to a results folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathomkit.operators import depth, motion, power
from fathomkit.plans.tables import sensor_table
from fathomkit.session import computed_once, new_work_dir

DASHBOARD_VIEWS = ["energy_per_run", "depth_run_summary", "run_phase_segments", "motion_anomalies", "motion_zscore_summary",
                   "voltage_sag_events"]


def _computed_together(views: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Small views of the same ordered samples, computed in one job, in which the samples move once."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                     [rows.select(F.lit(name).alias("view"), F.struct("*").alias(name)) for name, rows in views.items()])
    saved = computed_once(stacked)
    return {name: saved.where(F.col("view") == name).select(f"{name}.*") for name in views}


def export_views(spark: SparkSession, sensor: DataFrame, out: str) -> DataFrame:
    """Write each view under ``out/<view>``; returns (view, path, rows) of what was written."""
    segments = depth.run_phase_segments(sensor)
    segments.write.mode("overwrite").parquet(f"{out}/run_phase_segments")
    segments = spark.read.schema(segments.schema).parquet(f"{out}/run_phase_segments")
    battery, scores = power.battery_sequence(sensor), motion.motion_scores(sensor)
    views = {"depth_run_summary": depth.depth_run_summary(sensor, segments=segments)}
    views |= _computed_together({"energy_per_run": power.energy_per_run(sensor, sequenced=battery),
                                 "voltage_sag_events": power.voltage_sag_events(sensor, sequenced=battery)})
    views |= _computed_together({"motion_anomalies": motion.motion_anomalies(sensor, scores=scores),
                                 "motion_zscore_summary": motion.motion_zscore_summary(sensor, scores=scores)})
    for name, rows in views.items():
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
    counts = []
    for name in DASHBOARD_VIEWS:
        path = f"{out}/{name}"
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("view"), F.lit(path).alias("path"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def results_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute all dashboard views from the telemetry table and write them."""
    return export_views(spark, sensor_table(spark, data_dir), out_dir or new_work_dir(spark, "results"))
