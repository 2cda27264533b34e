"""Battery power of each run against what its dive phases lead one to expect."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.functions.sequencing import Sequencing, chunk_window, delta_seconds, drop_halo
from fathomkit.operators import depth, power
from fathomkit.session import computed_once

PHASES = ("surface", "descending", "holding_depth", "ascending")


def expected_power_per_run(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Mean power, expected power and their ratio per run.

    A least-squares fit over all runs gives each dive phase a typical power; a
    run's expectation weighs these by the time it spent in each phase. Runs
    without timed battery samples or timed phases are left out. The fit needs
    only sums over the runs, so the driver handles a matrix of four by four.
    """
    battery = drop_halo(power.battery_sequence(sensor, 1, cfg).withColumn("_dt", delta_seconds(chunk_window())))
    drawn = battery.where("_dt IS NOT NULL").groupBy("run_id").agg(
        (F.sum(F.col("battery_voltage_v") * F.col("battery_current_a") * F.col("_dt")) / F.sum("_dt")).alias("mean_power_w"),
        F.sum("_dt").alias("_battery_seconds"))
    seconds = depth.phase_summary(sensor, cfg).groupBy("run_id").agg(
        F.sum("seconds").alias("_phase_seconds"),
        *[F.coalesce(F.sum(F.when(F.col("phase") == p, F.col("seconds"))), F.lit(0.0)).alias(p) for p in PHASES])
    runs = computed_once(drawn.join(seconds, "run_id").where("_battery_seconds > 0 AND _phase_seconds > 0").select(
        "run_id", "mean_power_w", *[(F.col(p) / F.col("_phase_seconds")).alias(p) for p in PHASES]))
    typical = _typical_powers(runs)
    expected = sum((F.col(p) * F.lit(float(w)) for p, w in zip(PHASES, typical)), F.lit(0.0))
    return runs.select("run_id", "mean_power_w", expected.alias("expected_power_w")).withColumn(
        "power_ratio", F.col("mean_power_w") / F.nullif(F.col("expected_power_w"), F.lit(0.0)))


def _typical_powers(runs: DataFrame) -> np.ndarray:
    names = [*PHASES, "mean_power_w"]
    sums = runs.agg(*[F.sum(F.col(a) * F.col(b)) for a in PHASES for b in names]).first()
    table = np.array([s or 0.0 for s in sums]).reshape(len(PHASES), len(names))
    return np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=1e-12)[0]
