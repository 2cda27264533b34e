"""Hull humidity health: range cleaning, summaries, breaches, rises, elevation.

Readings outside 0-100 % are sensor glitches and are removed before any
analysis; orderings and look-backs then run over the remaining readings.
All rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.functions.sequencing import (
    Sequencing, chunk_window, drop_halo, rows_back, running_sum, sequence)

CEILING_PCT = 70.0
MIN_STREAK = 3
RISE_PCT_PER_MIN = 3.0
ROLLING_ROWS_BEFORE = 10


def humidity_clean_slice(sensor: DataFrame) -> DataFrame:
    """Identifiers plus humidity readings within 0-100 % (the humidity slice)."""
    return (sensor.where(F.col("humidity_pct").isNotNull() & F.col("humidity_pct").between(0.0, 100.0))
            .select("timestamp_utc", "seq", "run_id", "humidity_pct"))


def humidity_out_of_range(sensor: DataFrame) -> DataFrame:
    """Humidity readings below 0 or above 100 % (NaN included)."""
    return (sensor.where(F.col("humidity_pct").isNotNull() & ~F.col("humidity_pct").between(0.0, 100.0))
            .select("run_id", "timestamp_utc", "seq", "humidity_pct"))


def humidity_summary(slice_df: DataFrame) -> DataFrame:
    """Per run min, mean, max and total rise (max - min), rounded to 2."""
    return (slice_df.groupBy("run_id")
            .agg(F.min(F.col("humidity_pct")).alias("_mn"), F.avg(F.col("humidity_pct")).alias("_av"), F.max(F.col("humidity_pct")).alias("_mx"))
            .select("run_id", F.round("_mn", 2).alias("min_pct"), F.round("_av", 2).alias("avg_pct"),
                    F.round("_mx", 2).alias("max_pct"),
                    F.round(F.col("_mx") - F.col("_mn"), 2).alias("total_rise_pct")))


def humidity_sequence(slice_df: DataFrame, lookback: int = 1, cfg: Sequencing | None = None) -> DataFrame:
    """The humidity slice cut into run chunks; shareable between analyses."""
    return sequence(slice_df, lookback=lookback, cfg=cfg)


def humidity_sustained_breaches(slice_df: DataFrame, ceiling: float = CEILING_PCT,
                                min_streak: int = MIN_STREAK, cfg: Sequencing | None = None,
                                sequenced: DataFrame | None = None) -> DataFrame:
    """Streaks of at least ``min_streak`` consecutive readings above ``ceiling``.

    Gaps and islands: the streak id of a reading is the running count of
    readings not above the ceiling, so consecutive above-readings share it.
    """
    s = drop_halo(sequenced) if sequenced is not None else sequence(slice_df, cfg=cfg)
    above = F.col("humidity_pct") > F.lit(float(ceiling))
    s = running_sum(s, F.when(above, 0).otherwise(1).cast("long"), "_streak")
    return (s.where(above).groupBy("run_id", "_streak")
            .agg(F.min("timestamp_utc").alias("streak_start"), F.max("timestamp_utc").alias("streak_end"),
                 F.count(F.lit(1)).alias("consecutive_samples"), F.max(F.col("humidity_pct")).alias("_peak"))
            .where(F.col("consecutive_samples") >= F.lit(min_streak))
            .select("run_id", "streak_start", "streak_end", "consecutive_samples",
                    F.round("_peak", 2).alias("peak_humidity")))


def rapid_rise_rows(slice_df: DataFrame, rate: float = RISE_PCT_PER_MIN,
                    cfg: Sequencing | None = None, sequenced: DataFrame | None = None) -> DataFrame:
    """Rapid rises with the reading's counter and unrounded values kept."""
    s = sequenced if sequenced is not None else humidity_sequence(slice_df, 1, cfg)
    w = chunk_window()
    s = drop_halo(s.withColumn("_pt", F.lag("_t").over(w)).withColumn("_ph", F.lag(F.col("humidity_pct")).over(w)))
    dt_min = (F.col("_t") - F.col("_pt")) / F.lit(60_000_000.0)
    s = (s.where(F.col("_pt").isNotNull() & F.col("_t").isNotNull())
         .withColumn("_dt", dt_min)
         .withColumn("_rate", (F.col("humidity_pct") - F.col("_ph")) / F.nullif(F.col("_dt"), F.lit(0.0))))
    return s.where(F.round("_rate", 4) > F.lit(float(rate)))


def humidity_rapid_rises(slice_df: DataFrame, rate: float = RISE_PCT_PER_MIN,
                         cfg: Sequencing | None = None, sequenced: DataFrame | None = None) -> DataFrame:
    """Readings rising faster than ``rate`` %/min from the previous reading.

    The rate is rounded to 4 decimals before the comparison; equal
    timestamps give no rate.
    """
    return rapid_rise_rows(slice_df, rate, cfg, sequenced).select(
        "run_id", "timestamp_utc", F.round(F.col("humidity_pct"), 2).alias("humidity_pct"),
        F.round("_ph", 2).alias("prev_humidity"), F.round("_dt", 4).alias("dt_minutes"),
        F.round("_rate", 4).alias("rise_rate_per_min"))


def humidity_rolling_elevation(slice_df: DataFrame, ceiling: float = CEILING_PCT,
                               n: int = ROLLING_ROWS_BEFORE, cfg: Sequencing | None = None) -> DataFrame:
    """Per run: samples whose rolling mean (this + ``n`` before) exceeds ``ceiling``."""
    s = sequence(slice_df, lookback=n, cfg=cfg)
    s = drop_halo(s.withColumn("_avg", F.avg(F.col("humidity_pct")).over(rows_back(n, include_current=True))))
    return (s.where(F.col("_avg") > F.lit(float(ceiling))).groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("samples_elevated"),
                 F.round(F.max("_avg"), 2).alias("peak_rolling_avg"),
                 F.round(F.avg("_avg"), 2).alias("mean_rolling_avg")))


def humidity_breach_counts(slice_df: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    return (humidity_sustained_breaches(slice_df, cfg=cfg).groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("streak_count")))


def humidity_rise_counts(slice_df: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    return (humidity_rapid_rises(slice_df, cfg=cfg).groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("rapid_rise_count")))


def humidity_anomaly_report(slice_df: DataFrame, cfg: Sequencing | None = None,
                            parts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per run humidity summary with breach, rise and elevation counts (0 if none).

    ``parts`` may pass already computed summary / streaks / rises / elevation
    tables (for instance read back after writing them).
    """
    parts = parts or {}

    def part(name, build):
        return parts[name] if parts.get(name) is not None else build()

    summary = part("summary", lambda: humidity_summary(slice_df))
    streaks = part("streaks", lambda: humidity_sustained_breaches(slice_df, cfg=cfg))
    rises = part("rises", lambda: humidity_rapid_rises(slice_df, cfg=cfg))
    elevation = part("elevation", lambda: humidity_rolling_elevation(slice_df, cfg=cfg))
    null_d = F.lit(None).cast("double")
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    stats = ["min_pct", "avg_pct", "max_pct", "total_rise_pct"]
    rows = (summary.select("run_id", *stats, zero.alias("s"), zero.alias("r"), zero.alias("e"))
            .unionByName(streaks.select("run_id", *[null_d.alias(c) for c in stats],
                                        one.alias("s"), zero.alias("r"), zero.alias("e")))
            .unionByName(rises.select("run_id", *[null_d.alias(c) for c in stats],
                                      zero.alias("s"), one.alias("r"), zero.alias("e")))
            .unionByName(elevation.select("run_id", *[null_d.alias(c) for c in stats],
                                          zero.alias("s"), zero.alias("r"),
                                          F.col("samples_elevated").alias("e"))))
    return (rows.groupBy("run_id")
            .agg(*[F.max(c).alias(c) for c in stats],
                 F.sum("s").alias("streak_count"), F.sum("r").alias("rapid_rise_count"),
                 F.sum("e").alias("samples_elevated"))
            .where(F.col("min_pct").isNotNull()))


def humidity_leak_trend(slice_df: DataFrame, min_samples: int = 3) -> DataFrame:
    """Per run least-squares trend of hull humidity over time.

    slope_pct_per_hour and r2 of humidity against time in hours. A steady
    positive slope with a high r2 points to a slow leak well before the
    70 % ceiling is reached. Runs with fewer than ``min_samples`` timed
    readings have no slope and no r2.

    Sums are collected per (run, hour) with time measured from the hour's
    start, then shifted to the run's first hour with exact integer
    differences and combined, so the sums stay well conditioned for runs far
    from the epoch and long runs still aggregate map-side.
    """
    hour_us = 3_600_000_000
    us = F.unix_micros("timestamp_utc")
    timed = slice_df.where(F.col("timestamp_utc").isNotNull())
    y = F.col("humidity_pct")
    local = (timed.withColumn("_o", F.floor(us / F.lit(hour_us)) * F.lit(hour_us))
             .withColumn("_dx", (us - F.col("_o")) / F.lit(float(hour_us))))
    per_hour = local.groupBy("run_id", "_o").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_dx").alias("sx"), F.sum(F.col("_dx") * F.col("_dx")).alias("sxx"),
        F.sum(y).alias("sy"), F.sum(y * y).alias("syy"), F.sum(F.col("_dx") * y).alias("sxy"))
    first = per_hour.groupBy("run_id").agg(F.min("_o").alias("_ref"))
    d = (F.col("_o") - F.col("_ref")) / F.lit(float(hour_us))
    shifted = per_hour.join(first, on="run_id").select(
        "run_id", "n", (F.col("n") * d + F.col("sx")).alias("sx"),
        (F.col("n") * d * d + F.lit(2.0) * d * F.col("sx") + F.col("sxx")).alias("sxx"),
        "sy", "syy", (d * F.col("sy") + F.col("sxy")).alias("sxy"))
    t = shifted.groupBy("run_id").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sxx", "sy", "syy", "sxy"]])
    n = F.col("n").cast("double")
    cxy = n * F.col("sxy") - F.col("sx") * F.col("sy")
    cxx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    cyy = n * F.col("syy") - F.col("sy") * F.col("sy")
    enough = F.col("n") >= F.lit(min_samples)
    return t.select("run_id", F.col("n").alias("samples"),
                    F.when(enough, cxy / F.nullif(cxx, F.lit(0.0))).alias("slope_pct_per_hour"),
                    F.when(enough, cxy * cxy / F.nullif(cxx * cyy, F.lit(0.0))).alias("r2"))
