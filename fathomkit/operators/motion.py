"""Motion analyses: rolling z-score of acceleration magnitude per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.functions.percentiles import exact_percentiles
from fathomkit.functions.sequencing import Sequencing, drop_halo, rows_back, sequence
from fathomkit.schema import IMU_COLUMNS
from fathomkit.session import computed_once

# Rows before the current one in the rolling frame (frame = this row + 10).
FRAME_ROWS_BEFORE = 10
Z_THRESHOLD = 3.0
SCORE_COLUMNS = ["run_id", "timestamp_utc", "seq", "accel_mag", "rolling_mean", "rolling_std", "z_score"]


def imu_rows(sensor: DataFrame) -> DataFrame:
    """Rows with all three IMU axes."""
    cond = F.col(IMU_COLUMNS[0]).isNotNull()
    for c in IMU_COLUMNS[1:]:
        cond = cond & F.col(c).isNotNull()
    return sensor.where(cond).select("run_id", "timestamp_utc", "seq", *IMU_COLUMNS)


def _scores(rows: DataFrame, n: int, cfg: Sequencing | None) -> DataFrame:
    mag = F.sqrt(sum(F.col(c) * F.col(c) for c in IMU_COLUMNS))
    s = sequence(rows, lookback=n, cfg=cfg).withColumn("accel_mag", mag)
    frame = rows_back(n, include_current=True)
    s = drop_halo(s.withColumn("rolling_mean", F.avg("accel_mag").over(frame))
                  .withColumn("rolling_std", F.stddev_samp("accel_mag").over(frame)))
    z = (F.when(F.col("rolling_std") > 0, (F.col("accel_mag") - F.col("rolling_mean")) / F.col("rolling_std"))
         .otherwise(F.lit(0.0)))
    return s.withColumn("z_score", z).select(*SCORE_COLUMNS)


def motion_scores(sensor: DataFrame, n: int = FRAME_ROWS_BEFORE, cfg: Sequencing | None = None) -> DataFrame:
    """Rolling z-score of |a| over this IMU sample and up to ``n`` before it.

    Uses the sample standard deviation; a frame with zero or undefined
    deviation scores 0.
    """
    return _scores(imu_rows(sensor), n, cfg)


def motion_anomalies(sensor: DataFrame, z: float = Z_THRESHOLD, n: int = FRAME_ROWS_BEFORE,
                     cfg: Sequencing | None = None, scores: DataFrame | None = None) -> DataFrame:
    """IMU samples with |z| at or above ``z``; ``scores`` may pass shared ``motion_scores``.

    With an 11-row frame |z| cannot exceed 10/sqrt(11) = 3.015, so only
    near-isolated spikes after the tenth sample of a run qualify.
    """
    scores = scores if scores is not None else motion_scores(sensor, n, cfg)
    return scores.where(F.abs("z_score") >= F.lit(float(z)))


def motion_anomalies_unfiltered(sensor: DataFrame, z: float = Z_THRESHOLD, n: int = FRAME_ROWS_BEFORE,
                                cfg: Sequencing | None = None) -> DataFrame:
    """Older detector: the frame counts every row, with or without IMU values.

    Rows missing an axis have no magnitude; frame statistics skip them but
    they still occupy a frame slot.
    """
    rows = sensor.select("run_id", "timestamp_utc", "seq", *IMU_COLUMNS)
    return _scores(rows, n, cfg).where(F.abs("z_score") >= F.lit(float(z)))


def motion_anomaly_counts(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Number of motion anomalies per run (runs without any absent)."""
    return motion_anomalies(sensor, cfg=cfg).groupBy("run_id").agg(F.count(F.lit(1)).alias("anomalies"))


def motion_zscore_summary(sensor: DataFrame, accuracy: int = 10000, cfg: Sequencing | None = None,
                          scores: DataFrame | None = None) -> DataFrame:
    """Per run |z| distribution: count, max, mean, approximate p95 and p99.

    Percentiles come from mergeable quantile sketches (relative rank error
    about 1/accuracy), so long runs aggregate map-side like the other columns.
    Both are read off one sketch. ``scores`` may pass shared ``motion_scores``.
    """
    a = F.abs(F.col("z_score"))
    scores = scores if scores is not None else motion_scores(sensor, cfg=cfg)
    summary = scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_seen"),
        F.max(a).alias("max_abs_z_score"),
        F.avg(a).alias("avg_abs_z_score"),
        F.percentile_approx(a, [0.95, 0.99], accuracy).alias("_p"))
    return summary.select("run_id", "rows_seen", "max_abs_z_score", "avg_abs_z_score",
                          F.col("_p")[0].alias("p95_abs_z_score"), F.col("_p")[1].alias("p99_abs_z_score"))


def motion_zscore_summary_exact(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """As ``motion_zscore_summary`` with exact discrete p95 and p99."""
    # The scores feed the totals and each narrowing level of the percentiles.
    scores = computed_once(motion_scores(sensor, cfg=cfg).select("run_id", F.abs("z_score").alias("abs_z")))
    base = scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_seen"),
        F.max("abs_z").alias("max_abs_z_score"),
        F.avg("abs_z").alias("avg_abs_z_score"))
    pct = exact_percentiles(scores, "run_id", "abs_z",
                            {"p95_abs_z_score": 9500, "p99_abs_z_score": 9900})
    return base.join(pct, on="run_id", how="left").select(
        "run_id", "rows_seen", "max_abs_z_score", "avg_abs_z_score", "p95_abs_z_score", "p99_abs_z_score")
