"""Dashboard-facing reports: run filters, event counts, run comparison."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.functions.sequencing import Sequencing
from fathomkit.operators import depth, humidity, motion, power


def run_samples(sensor: DataFrame, run_id: str) -> DataFrame:
    """All rows of one run (exact id match), for the run-filtered panels.

    The equality filter reaches the Parquet scan, and with a run-partitioned
    copy of the table it prunes to that run's folder.
    """
    return sensor.where(F.col("run_id") == F.lit(run_id))


def telemetry_time_range(sensor: DataFrame, run_id: str, range_start: datetime | str,
                         range_end: datetime | str) -> DataFrame:
    """One run's rows with range_start <= timestamp_utc < range_end."""
    start = F.lit(range_start).cast("timestamp")
    end = F.lit(range_end).cast("timestamp")
    ts = F.col("timestamp_utc")
    return sensor.where((F.col("run_id") == F.lit(run_id)) & (ts >= start) & (ts < end))


def _counts(df: DataFrame, slot: int, width: int = 4) -> DataFrame:
    cols = [F.lit(1 if i == slot else 0).cast("long").alias(f"_c{i}") for i in range(width)]
    return df.select("run_id", *cols)


def events_per_run(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Per run counts of sags, motion anomalies, humidity streaks and rapid rises.

    The four event tables are stacked and summed in one aggregation, so kinds
    a run lacks count 0 without outer joins.
    """
    slice_df = humidity.humidity_clean_slice(sensor)
    hum = humidity.humidity_sequence(slice_df, 1, cfg)
    stacked = (_counts(power.voltage_sag_events(sensor, cfg=cfg), 0)
               .unionByName(_counts(motion.motion_anomalies(sensor, cfg=cfg), 1))
               .unionByName(_counts(humidity.humidity_sustained_breaches(slice_df, sequenced=hum), 2))
               .unionByName(_counts(humidity.humidity_rapid_rises(slice_df, sequenced=hum), 3)))
    return stacked.groupBy("run_id").agg(
        F.sum("_c0").alias("sag_events"), F.sum("_c1").alias("motion_anomalies"),
        F.sum("_c2").alias("humidity_streaks"), F.sum("_c3").alias("rapid_rises"))


def compare_runs(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """One row per run: samples, energy, dive metrics, peak |z|, event counts.

    Each metric table has at most one row per run; they are stacked with
    NULL padding and folded by run in a single aggregation.
    """
    nd = F.lit(None).cast("double")
    nl = F.lit(None).cast("long")
    metrics = ["energy_wh", "max_depth_m", "avg_depth_m", "time_at_depth_seconds", "max_abs_z_score"]

    def row(df, samples=None, events=None, **vals):
        return df.select("run_id",
                         (samples if samples is not None else nl).alias("samples"),
                         *[(vals.get(m, nd)).alias(m) for m in metrics],
                         (events[0] if events else nl).alias("sag_events"),
                         (events[1] if events else nl).alias("motion_anomalies"))

    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    dive = depth.depth_run_summary(sensor, cfg=cfg)
    scores = motion.motion_scores(sensor, cfg=cfg)
    battery = power.battery_sequence(sensor, 10, cfg)
    stacked = (row(sensor, samples=one)
               .unionByName(row(power.energy_per_run(sensor, sequenced=battery), energy_wh=F.col("energy_wh")))
               .unionByName(row(dive, max_depth_m=F.col("max_depth_m"), avg_depth_m=F.col("avg_depth_m"),
                                time_at_depth_seconds=F.col("time_at_depth_seconds")))
               .unionByName(row(scores, max_abs_z_score=F.abs("z_score")))
               .unionByName(row(power.voltage_sag_events(sensor, sequenced=battery), events=(one, zero)))
               .unionByName(row(scores.where(F.abs("z_score") >= F.lit(motion.Z_THRESHOLD)),
                                events=(zero, one))))
    return stacked.groupBy("run_id").agg(
        F.sum("samples").alias("samples"),
        *[F.max(m).alias(m) for m in metrics],
        F.coalesce(F.sum("sag_events"), F.lit(0).cast("long")).alias("sag_events"),
        F.coalesce(F.sum("motion_anomalies"), F.lit(0).cast("long")).alias("motion_anomalies"))


def run_metric(sensor: DataFrame, name: str) -> DataFrame:
    """A single fleet metric by name: 'max_depth' or 'avg_voltage' (one row)."""
    metrics = {"max_depth": depth.fleet_max_depth, "avg_voltage": power.fleet_avg_voltage}
    if name not in metrics:
        raise ValueError(f"metric must be one of {sorted(metrics)}, not {name!r}")
    return metrics[name](sensor)
