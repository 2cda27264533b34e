"""Register the sensor table and the dashboard analyses as SQL temp views.

After ``register_views(spark, sensor)`` a dashboard can run plain SQL, for
example ``SELECT * FROM energy_per_run ORDER BY run_id``. Queries recompute from
the files that the sensor table had when the views were registered, and filters
on run_id reach the Parquet scan. Views that outlive the session and show rows
appended later are in ``stored_views``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathomkit.operators import depth, humidity, motion, power, quality, reports

VIEWS = {
    "energy_per_run": power.energy_per_run,
    "depth_run_summary": depth.depth_run_summary,
    "run_phase_segments": depth.run_phase_segments,
    "motion_anomalies": motion.motion_anomalies,
    "motion_zscore_summary": motion.motion_zscore_summary,
    "voltage_sag_events": power.voltage_sag_events,
    "phase_summary": depth.phase_summary,
    "events_per_run": reports.events_per_run,
    "compare_runs": reports.compare_runs,
    "sequence_quality": quality.sequence_quality,
    "run_catalog": quality.run_catalog,
    "humidity_summary": lambda s: humidity.humidity_summary(humidity.humidity_clean_slice(s)),
}


def register_views(spark: SparkSession, sensor: DataFrame) -> list[str]:
    """Create or replace ``sensor_data`` and one temp view per analysis."""
    sensor.createOrReplaceTempView("sensor_data")
    for name, build in VIEWS.items():
        build(sensor).createOrReplaceTempView(name)
    return ["sensor_data", *VIEWS]
