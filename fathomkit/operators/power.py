"""Battery analyses: energy per run, energy over time, voltage sag detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.functions.percentiles import exact_percentiles
from fathomkit.functions.sequencing import (
    Sequencing, chunk_window, delta_seconds, drop_halo, has_previous, rows_back, running_sum, sequence)
from fathomkit.session import computed_once


def battery_rows(sensor: DataFrame) -> DataFrame:
    """Rows with both battery readings, the samples every battery analysis uses."""
    return (sensor.where(F.col("battery_voltage_v").isNotNull() & F.col("battery_current_a").isNotNull())
            .select("run_id", "timestamp_utc", "seq", "battery_voltage_v", "battery_current_a"))


def battery_sequence(sensor: DataFrame, lookback: int = 10, cfg: Sequencing | None = None) -> DataFrame:
    """Battery rows cut into run chunks; one sequence can feed several analyses."""
    return sequence(battery_rows(sensor), lookback=lookback, cfg=cfg)


def energy_per_run(sensor: DataFrame, cfg: Sequencing | None = None,
                   sequenced: DataFrame | None = None) -> DataFrame:
    """Watt-hours per run: right-endpoint sum of voltage * current * dt over battery rows.

    A run's first battery row has no interval; rows with a NULL timestamp
    contribute nothing. Runs with no interval are absent. ``sequenced`` may
    pass a ``battery_sequence`` shared with other battery analyses.
    """
    s = sequenced if sequenced is not None else battery_sequence(sensor, 1, cfg)
    rows = drop_halo(s.withColumn("_dt", delta_seconds(chunk_window()))).where(F.col("_dt").isNotNull())
    return rows.groupBy("run_id").agg((F.sum(F.col("battery_voltage_v") * F.col("battery_current_a") * F.col("_dt")) / F.lit(3600.0)).alias("energy_wh"))


def energy_per_run_unfiltered(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Older energy estimate: intervals span every row of the run.

    Rows without battery readings still advance the clock, so their interval
    is lost to the energy sum. NULL when a run has no complete product.
    """
    rows = sensor.select("run_id", "timestamp_utc", "seq", "battery_voltage_v", "battery_current_a")
    s = sequence(rows, lookback=1, cfg=cfg)
    rows = drop_halo(s.withColumn("_dt", delta_seconds(chunk_window()))).where(F.col("_dt").isNotNull())
    return rows.groupBy("run_id").agg((F.sum(F.col("battery_voltage_v") * F.col("battery_current_a") * F.col("_dt")) / F.lit(3600.0)).alias("energy_wh"))


def battery_intervals(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Battery samples but each run's first, with ``power_w`` and ``delta_seconds`` since the one before."""
    s = sequence(battery_rows(sensor), lookback=1, cfg=cfg)
    return (drop_halo(s.withColumn("delta_seconds", delta_seconds(chunk_window()))
                      .withColumn("_prev", has_previous()))
            .where(F.col("_prev"))
            .withColumn("power_w", F.col("battery_voltage_v") * F.col("battery_current_a")))


def energy_cumulative(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Power and running energy per battery sample (all but each run's first)."""
    rows = running_sum(battery_intervals(sensor, cfg), F.col("power_w") * F.col("delta_seconds"), "_energy_ws")
    return rows.select("run_id", "timestamp_utc", "seq", "power_w", "delta_seconds",
                       (F.col("_energy_ws") / F.lit(3600.0)).alias("cumulative_energy_wh"))


def voltage_sag_events(sensor: DataFrame, dv: float = -0.45, di: float = 8.0, n: int = 10,
                       cfg: Sequencing | None = None, sequenced: DataFrame | None = None) -> DataFrame:
    """High-load moments: voltage below and current above the last-n baseline.

    The baseline is the mean of up to ``n`` earlier battery rows of the run
    (this row excluded); a run's first battery row has none and is skipped.
    """
    s = sequenced if sequenced is not None else battery_sequence(sensor, n, cfg)
    prior = rows_back(n, include_current=False)
    rows = drop_halo(s.withColumn("baseline_voltage_v", F.avg(F.col("battery_voltage_v")).over(prior))
                     .withColumn("baseline_current_a", F.avg(F.col("battery_current_a")).over(prior))
                     .withColumn("_prev", has_previous()))
    rows = (rows.where(F.col("_prev"))
            .withColumn("delta_voltage", F.col("battery_voltage_v") - F.col("baseline_voltage_v"))
            .withColumn("delta_current", F.col("battery_current_a") - F.col("baseline_current_a")))
    return (rows.where((F.col("delta_voltage") <= F.lit(float(dv))) & (F.col("delta_current") >= F.lit(float(di))))
            .select("run_id", "timestamp_utc", "seq", "battery_voltage_v", "battery_current_a",
                    "baseline_voltage_v", "baseline_current_a", "delta_voltage", "delta_current"))


def _steps(rows: DataFrame, dv: float, di: float, cfg: Sequencing | None) -> DataFrame:
    s = sequence(rows, lookback=1, cfg=cfg)
    w = chunk_window()
    out = drop_halo(s.withColumn("delta_voltage", F.col("battery_voltage_v") - F.lag(F.col("battery_voltage_v")).over(w))
                    .withColumn("delta_current", F.col("battery_current_a") - F.lag(F.col("battery_current_a")).over(w)))
    return (out.where((F.col("delta_voltage") <= F.lit(float(dv))) & (F.col("delta_current") >= F.lit(float(di))))
            .select("run_id", "timestamp_utc", "seq", "battery_voltage_v", "battery_current_a",
                    "delta_voltage", "delta_current"))


def voltage_sag_steps(sensor: DataFrame, dv: float = -0.05, di: float = 0.5,
                      cfg: Sequencing | None = None) -> DataFrame:
    """Older step detector: each row against the row just before it.

    Every row of the run takes part, so a neighbour without battery readings
    suppresses the event.
    """
    rows = sensor.select("run_id", "timestamp_utc", "seq", "battery_voltage_v", "battery_current_a")
    return _steps(rows, dv, di, cfg)


def voltage_sag_steps_filtered(sensor: DataFrame, dv: float = -0.05, di: float = 0.5,
                               cfg: Sequencing | None = None) -> DataFrame:
    """Step detector over battery rows only: neighbours are battery samples."""
    return _steps(battery_rows(sensor), dv, di, cfg)


def voltage_sag_counts(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Number of voltage sag events per run (runs without events absent)."""
    return voltage_sag_events(sensor, cfg=cfg).groupBy("run_id").agg(F.count(F.lit(1)).alias("events"))


def fleet_avg_voltage(sensor: DataFrame) -> DataFrame:
    """Mean battery voltage over the whole table."""
    return sensor.agg(F.avg(F.col("battery_voltage_v")).alias("avg_voltage_v"))


def pack_resistance_estimate(sensor: DataFrame, dv: float = -0.45, di: float = 8.0, n: int = 10,
                             cfg: Sequencing | None = None, sequenced: DataFrame | None = None) -> DataFrame:
    """Battery internal resistance per run, from the sag events.

    At a sag the load steps up by ``delta_current`` against the recent
    baseline and the terminal voltage drops by ``-delta_voltage``; their ratio
    (ohm) is one estimate of the pack's internal resistance. Per run: the
    number of estimates, their mean, minimum, maximum and exact lower median
    (the value at rank ceil(n/2)). A rising resistance across runs points to
    an ageing or cold pack. Runs without sag events are absent.
    """
    events = voltage_sag_events(sensor, dv, di, n, cfg, sequenced)
    # The estimates feed the totals and each narrowing level of the median.
    est = computed_once(events.select("run_id", (-F.col("delta_voltage") / F.col("delta_current")).alias("r_ohm")))
    stats = est.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("sag_events"),
        F.avg("r_ohm").alias("mean_resistance_ohm"),
        F.min("r_ohm").alias("min_resistance_ohm"),
        F.max("r_ohm").alias("max_resistance_ohm"))
    median = exact_percentiles(est, "run_id", "r_ohm", {"median_resistance_ohm": 5000})
    return stats.join(median, on="run_id", how="left").select(
        "run_id", "sag_events", "mean_resistance_ohm", "median_resistance_ohm",
        "min_resistance_ohm", "max_resistance_ohm")
