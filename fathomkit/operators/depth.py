"""Dive profile analyses: vertical rates, phases, phase intervals, summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathomkit.functions.sequencing import (
    Sequencing, chunk_window, drop_halo, order_key, running_sum, sequence)


# Phase thresholds: depth at or above the surface line, and vertical speed.
SURFACE_DEPTH_M = 0.25
PHASE_RATE_MPS = 0.03


def _rate(d: Column, prev_d: Column, t: Column, prev_t: Column) -> Column:
    dt = (t - prev_t) / F.lit(1_000_000.0)
    return (d - prev_d) / F.nullif(dt, F.lit(0.0))


def phase_label(depth: Column, rate: Column, surface: float = SURFACE_DEPTH_M,
                rate_limit: float = PHASE_RATE_MPS) -> Column:
    """surface / descending / ascending / holding_depth, tested in that order."""
    return (F.when(depth <= F.lit(float(surface)), F.lit("surface"))
            .when(rate >= F.lit(float(rate_limit)), F.lit("descending"))
            .when(rate <= F.lit(-float(rate_limit)), F.lit("ascending"))
            .otherwise(F.lit("holding_depth")))


def _with_rates(rows: DataFrame, cfg: Sequencing | None, lookback: int = 1) -> DataFrame:
    """Sequenced rows with delta_seconds and vertical_rate_mps to the previous row.

    Keeps halo rows; callers drop them. ``_kept`` marks rows that have a
    previous row with a non-NULL timestamp (the others carry no interval).
    """
    return _rates(sequence(rows, lookback=lookback, cfg=cfg))


def _rates(s: DataFrame) -> DataFrame:
    w = chunk_window()
    s = (s.withColumn("_pt", F.lag("_t").over(w))
         .withColumn("_pd", F.lag("depth_m").over(w)))
    return (s.withColumn("delta_seconds", (F.col("_t") - F.col("_pt")) / F.lit(1_000_000.0))
            .withColumn("vertical_rate_mps", _rate(F.col("depth_m"), F.col("_pd"), F.col("_t"), F.col("_pt")))
            .withColumn("_kept", F.col("_pt").isNotNull()))


def depth_rows(sensor: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return sensor.where(F.col("depth_m").isNotNull()).select("run_id", "timestamp_utc", "seq", "depth_m", *extra)


def run_phase_segments(sensor: DataFrame, surface: float = SURFACE_DEPTH_M,
                       rate: float = PHASE_RATE_MPS, cfg: Sequencing | None = None,
                       extra: tuple[str, ...] = ()) -> DataFrame:
    """Dive phase of every depth sample that has a previous timed depth sample."""
    rows = drop_halo(_with_rates(depth_rows(sensor, extra), cfg)).where(F.col("_kept"))
    rows = rows.withColumn("phase", phase_label(F.col("depth_m"), F.col("vertical_rate_mps"), surface, rate))
    return rows.select("run_id", "timestamp_utc", "seq", "depth_m", "delta_seconds",
                       "vertical_rate_mps", "phase", *extra)


def _with_max_depth(rows: DataFrame, cfg: Sequencing | None) -> DataFrame:
    """Samples with an interval, their rate, and their run's ``_max_depth``.

    A run of one chunk has it at hand. Only the samples of longer runs are gone
    through twice, so the others move once.
    """
    s = sequence(rows.where(F.col("run_id").isNotNull()), lookback=1, cfg=cfg)
    kept = lambda part: drop_halo(_rates(part)).where(F.col("_kept"))
    longer = kept(s.where(F.col("_cut"))).groupBy(F.col("run_id").alias("_run")).agg(F.max("depth_m").alias("_deepest"))
    in_chunk = F.max("depth_m").over(Window.partitionBy("run_id", "_chunk"))
    return (kept(s).withColumn("_in_chunk", in_chunk).join(F.broadcast(longer), F.col("run_id") == F.col("_run"), "left")
            .withColumn("_max_depth", F.coalesce("_deepest", "_in_chunk")))


def _summary(rows: DataFrame, frac: float) -> DataFrame:
    near = F.col("depth_m") >= F.lit(float(frac)) * F.col("_max_depth")
    rate = F.col("vertical_rate_mps")
    return rows.groupBy("run_id").agg(
        F.max(F.col("depth_m")).alias("max_depth_m"),
        F.avg(F.col("depth_m")).alias("avg_depth_m"),
        F.avg(F.when(rate > 0, rate)).alias("avg_descent_rate_mps"),
        F.avg(F.when(rate < 0, rate)).alias("avg_ascent_rate_mps"),
        F.sum(F.when(near, F.col("delta_seconds"))).alias("time_at_depth_seconds"))


def depth_run_summary(sensor: DataFrame, frac: float = 0.9, cfg: Sequencing | None = None,
                      segments: DataFrame | None = None) -> DataFrame:
    """Per run: max and mean depth, mean descent/ascent rate, time near max depth.

    A run's first depth sample (no previous interval) is left out of every
    aggregate; time near max depth sums intervals of samples at or below
    ``frac`` of the run's maximum depth. ``segments`` may pass saved
    ``run_phase_segments``, which have all that is needed.
    """
    if segments is None:
        return _summary(_with_max_depth(depth_rows(sensor), cfg), frac)
    deepest = segments.groupBy("run_id").agg(F.max("depth_m").alias("_max_depth"))
    return _summary(segments.join(F.broadcast(deepest), "run_id"), frac)


def depth_run_summary_unfiltered(sensor: DataFrame, frac: float = 0.9,
                                 cfg: Sequencing | None = None) -> DataFrame:
    """Older dive summary: rates between adjacent rows of any kind.

    Rows without depth still take a place in the order, so a neighbour
    without depth leaves the rate NULL.
    """
    rows = sensor.select("run_id", "timestamp_utc", "seq", "depth_m")
    return _summary(_with_max_depth(rows, cfg), frac)


def phase_summary(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Per run and phase: samples, seconds, mean current and voltage, energy."""
    seg = run_phase_segments(sensor, cfg=cfg, extra=("battery_voltage_v", "battery_current_a"))
    v, i, dt = F.col("battery_voltage_v"), F.col("battery_current_a"), F.col("delta_seconds")
    return seg.groupBy("run_id", "phase").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(dt).alias("seconds"),
        F.avg(i).alias("avg_current_a"),
        F.avg(v).alias("avg_voltage_v"),
        (F.sum(v * i * dt) / F.lit(3600.0)).alias("energy_wh"))


def phase_intervals(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Contiguous stretches of one phase per run: start, end, samples, seconds.

    A stretch starts where the phase differs from the previous labelled
    sample; stretch ids are a running count of starts, so stretches longer
    than a chunk are still summed exactly.
    """
    s = _with_rates(depth_rows(sensor), cfg, lookback=2)
    w = chunk_window()
    s = (s.withColumn("_ppt", F.lag("_t", 2).over(w))
         .withColumn("_ppd", F.lag("depth_m", 2).over(w)))
    phase = phase_label(F.col("depth_m"), F.col("vertical_rate_mps"))
    prev_phase = phase_label(F.col("_pd"), _rate(F.col("_pd"), F.col("_ppd"), F.col("_pt"), F.col("_ppt")))
    prev_kept = F.col("_ppt").isNotNull() & F.col("_pt").isNotNull()
    starts = (~prev_kept) | (phase != prev_phase)
    rows = drop_halo(s.withColumn("phase", phase).withColumn("_start", starts.cast("long"))).where(F.col("_kept"))
    rows = running_sum(rows, F.col("_start"), "_interval")
    return rows.groupBy("run_id", "_interval").agg(
        F.first("phase").alias("phase"),
        F.min_by("timestamp_utc", order_key()).alias("start_timestamp"),
        F.max_by("timestamp_utc", order_key()).alias("end_timestamp"),
        F.count(F.lit(1)).alias("samples"),
        F.sum("delta_seconds").alias("seconds")).drop("_interval")


def fleet_max_depth(sensor: DataFrame) -> DataFrame:
    """Deepest depth reading in the whole table."""
    return sensor.agg(F.max(F.col("depth_m")).alias("max_depth_m"))


def phase_energy_share(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Per run and phase: energy and its share of the run's phase energy.

    Built on ``phase_summary`` (at most four rows per run), so the run total
    is a window over that small table. Share is NULL when the run has no
    phase energy.
    """
    from pyspark.sql import Window

    summary = phase_summary(sensor, cfg=cfg)
    total = F.sum("energy_wh").over(Window.partitionBy("run_id"))
    return summary.select("run_id", "phase", "seconds", "energy_wh",
                          (F.col("energy_wh") / F.nullif(total, F.lit(0.0))).alias("energy_share"))
