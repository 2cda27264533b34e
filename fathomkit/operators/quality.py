"""Data quality of the sample stream: counters, clocks, copies, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.functions.sequencing import SEQ_ORDER, Sequencing, chunk_window, drop_halo, sequence
from fathomkit.schema import IMU_COLUMNS, SIGNAL_COLUMNS


def _reversal_rows(sensor: DataFrame, cfg: Sequencing | None) -> DataFrame:
    """Rows in counter order with the previous row's counter and clock."""
    rows = sensor.select("run_id", "seq", "timestamp_utc")
    s = sequence(rows, order=SEQ_ORDER, lookback=1, cfg=cfg)
    w = chunk_window()
    return drop_halo(s.withColumn("prev_seq", F.lag("seq").over(w))
                     .withColumn("prev_timestamp", F.lag("timestamp_utc").over(w))
                     .withColumn("_pt", F.lag("_t").over(w)))


def time_reversals(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Samples whose clock is earlier than the previous sample's in counter order."""
    s = _reversal_rows(sensor, cfg)
    return (s.where(F.col("_t") < F.col("_pt"))
            .select("run_id", "seq", "timestamp_utc", "prev_seq", "prev_timestamp",
                    ((F.col("_pt") - F.col("_t")) / F.lit(1_000_000.0)).alias("back_seconds")))


def sequence_quality(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Per run: samples, distinct and missing counters, repeats, NULL clocks, reversals.

    Counters are marked in bitmaps, one for each block of 32,768, so a block is
    shuffled as 4 KB however many rows it has.
    """
    blocks = sensor.groupBy("run_id", F.bitmap_bucket_number("seq").alias("_block")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("seq"))).alias("_distinct"),
        F.min("seq").alias("_first"), F.max("seq").alias("_last"),
        F.count_if(F.col("timestamp_utc").isNull()).alias("_null_ts"))
    counters = blocks.groupBy("run_id").agg(
        F.sum("_rows").alias("samples"),
        F.sum("_distinct").alias("distinct_seq"),
        F.min("_first").alias("_min"), F.max("_last").alias("_max"),
        F.sum("_null_ts").alias("null_timestamps"))
    reversals = (_reversal_rows(sensor, cfg).where(F.col("_t") < F.col("_pt"))
                 .groupBy("run_id").agg(F.count(F.lit(1)).alias("time_reversals")))
    out = counters.join(reversals, on="run_id", how="left")
    return out.select(
        "run_id", "samples", "distinct_seq",
        (F.col("_max") - F.col("_min") + 1 - F.col("distinct_seq")).alias("missing_seq"),
        (F.col("samples") - F.col("distinct_seq")).alias("duplicate_seq_rows"),
        "null_timestamps",
        F.coalesce(F.col("time_reversals"), F.lit(0).cast("long")).alias("time_reversals"))


def seq_gaps(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Ranges of counter values missing between a run's first and last counter."""
    distinct = sensor.select("run_id", "seq").where(F.col("seq").isNotNull()).distinct()
    s = sequence(distinct.withColumn("timestamp_utc", F.lit(None).cast("timestamp")),
                 order=SEQ_ORDER, lookback=1, cfg=cfg)
    s = drop_halo(s.withColumn("_prev", F.lag("seq").over(chunk_window())))
    return (s.where(F.col("seq") - F.col("_prev") > 1)
            .select("run_id", (F.col("_prev") + 1).alias("gap_start"), (F.col("seq") - 1).alias("gap_end"),
                    (F.col("seq") - F.col("_prev") - 1).alias("missing")))


def duplicate_samples(sensor: DataFrame) -> DataFrame:
    """Counters seen on several rows of a run, and whether the copies agree.

    ``identical`` compares timestamp and the seven signals with NULL equal to
    NULL, using per-column min/max/count so large copy groups combine map-side.
    Most counters occur once, so repeated ones are found first, by a hash that keeps
    the counting small; two counters that share a hash are told apart afterwards.
    """
    counter = F.xxhash64("run_id", "seq")
    repeated = sensor.groupBy(counter.alias("_repeated")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    candidates = sensor.join(repeated, counter == F.col("_repeated"), "left_semi")
    cols = ["timestamp_utc"] + SIGNAL_COLUMNS
    aggs = [F.count(F.lit(1)).alias("copies"),
            F.count_distinct("timestamp_utc").alias("distinct_timestamps")]
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    g = candidates.groupBy("run_id", "seq").agg(*aggs).where(F.col("copies") > 1)
    same = F.lit(True)
    for i in range(len(cols)):
        col_same = ((F.col(f"_n{i}") == 0)
                    | ((F.col(f"_n{i}") == F.col("copies")) & (F.col(f"_lo{i}") == F.col(f"_hi{i}"))))
        same = same & col_same
    return g.select("run_id", "seq", "copies", "distinct_timestamps", same.alias("identical"))


def signal_coverage(sensor: DataFrame) -> DataFrame:
    """Per run: rows, and rows carrying each signal (IMU = all three axes)."""
    imu = F.col(IMU_COLUMNS[0]).isNotNull() & F.col(IMU_COLUMNS[1]).isNotNull() & F.col(IMU_COLUMNS[2]).isNotNull()
    return sensor.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("battery_voltage_v").alias("voltage"),
        F.count("battery_current_a").alias("current"),
        F.count("depth_m").alias("depth"),
        F.count("humidity_pct").alias("humidity"),
        F.count_if(imu).alias("imu"))


def run_catalog(sensor: DataFrame) -> DataFrame:
    """Every run with its sample count and time span, for run selection."""
    g = sensor.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("timestamp_utc").alias("first_timestamp"),
        F.max("timestamp_utc").alias("last_timestamp"),
        F.count_if(F.col("timestamp_utc").isNull()).alias("null_timestamps"))
    dur = (F.unix_micros("last_timestamp") - F.unix_micros("first_timestamp")) / F.lit(1_000_000.0)
    return g.select("run_id", "samples", "first_timestamp", "last_timestamp",
                    dur.alias("duration_seconds"), "null_timestamps")


def table_validation(sensor: DataFrame) -> DataFrame:
    """Total rows, distinct runs and rows without a timestamp."""
    return sensor.agg(F.count(F.lit(1)).alias("row_count"),
                      F.count_distinct("run_id").alias("run_count"),
                      F.count_if(F.col("timestamp_utc").isNull()).alias("null_timestamps"))


def table_head(sensor: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the table, as a smoke check of a load."""
    return sensor.limit(n)


def _per_signal(sensor: DataFrame, stats: dict) -> DataFrame:
    """Aggregate every signal per run in one pass, then turn the small result
    into one row per (run, signal) with at least one reading."""
    aggs = []
    for i, c in enumerate(SIGNAL_COLUMNS):
        aggs.append(F.count(c).alias(f"_{i}_n"))
        aggs += [fn(c).alias(f"_{i}_{name}") for name, fn in stats.items()]
    wide = sensor.groupBy("run_id").agg(*aggs)
    entries = [F.struct(F.lit(c).alias("signal"), F.col(f"_{i}_n").alias("n"),
                        *[F.col(f"_{i}_{name}").alias(name) for name in stats])
               for i, c in enumerate(SIGNAL_COLUMNS)]
    return (wide.select("run_id", F.explode(F.array(*entries)).alias("_s"))
            .select("run_id", "_s.*").where(F.col("n") > 0))


def signal_stats_per_run(sensor: DataFrame) -> DataFrame:
    """Per run and signal: readings, min, max and mean of the raw values."""
    out = _per_signal(sensor, {"min_value": F.min, "max_value": F.max, "mean_value": F.avg})
    return out.select("run_id", "signal", F.col("n").alias("readings"), "min_value", "max_value", "mean_value")


def signal_slice_counts(sensor: DataFrame) -> DataFrame:
    """Rows per run that each per-signal slice holds."""
    return _per_signal(sensor, {}).select("run_id", "signal", F.col("n").alias("rows"))
