"""Chunked sequencing equals plain per-run windows.

The analyses run with tiny chunks (so long runs span many chunks and the
look-back crosses chunk edges) and tiny buckets (many buckets per run), and
must still equal the reference statements that use whole-run windows.
"""

import os
import tempfile

import pytest

from fathomkit.functions.sequencing import Sequencing
from fathomkit.operators import depth, humidity, motion, power, quality, reports
from fathomkit.operators.reference_sql import REFERENCE_SQL
from fathomkit.plans.tables import sensor_table
from support import assert_frames_match, data_dir, duck_query

TINY = Sequencing(chunk_rows=50, time_bucket_micros=5_000_000, seq_bucket=37)


def _hum(fn):
    return lambda s, cfg: fn(humidity.humidity_clean_slice(s), cfg=cfg)


OPERATORS = {
    "energy_per_run": power.energy_per_run,
    "energy_per_run_unfiltered": power.energy_per_run_unfiltered,
    "energy_cumulative": power.energy_cumulative,
    "voltage_sag_events": lambda s, cfg: power.voltage_sag_events(s, cfg=cfg),
    "voltage_sag_steps": lambda s, cfg: power.voltage_sag_steps(s, cfg=cfg),
    "voltage_sag_steps_filtered": lambda s, cfg: power.voltage_sag_steps_filtered(s, cfg=cfg),
    "depth_run_summary": lambda s, cfg: depth.depth_run_summary(s, cfg=cfg),
    "depth_run_summary_unfiltered": lambda s, cfg: depth.depth_run_summary_unfiltered(s, cfg=cfg),
    "run_phase_segments": lambda s, cfg: depth.run_phase_segments(s, cfg=cfg),
    "phase_summary": lambda s, cfg: depth.phase_summary(s, cfg=cfg),
    "phase_intervals": lambda s, cfg: depth.phase_intervals(s, cfg=cfg),
    "motion_scores": lambda s, cfg: motion.motion_scores(s, cfg=cfg),
    "motion_anomalies_unfiltered": lambda s, cfg: motion.motion_anomalies_unfiltered(s, cfg=cfg),
    "motion_zscore_summary_exact": lambda s, cfg: motion.motion_zscore_summary_exact(s, cfg=cfg),
    "humidity_sustained_breaches": _hum(humidity.humidity_sustained_breaches),
    "humidity_rapid_rises": _hum(humidity.humidity_rapid_rises),
    "humidity_rolling_elevation": _hum(humidity.humidity_rolling_elevation),
    "sequence_quality": lambda s, cfg: quality.sequence_quality(s, cfg=cfg),
    "seq_gaps": lambda s, cfg: quality.seq_gaps(s, cfg=cfg),
    "time_reversals": lambda s, cfg: quality.time_reversals(s, cfg=cfg),
    "events_per_run": lambda s, cfg: reports.events_per_run(s, cfg=cfg),
}


@pytest.fixture(scope="module")
def untied_odd(spark):
    """The odd tables with one row per (run, timestamp, seq).

    Rows equal in every sort key may be ordered either way, and in the odd
    tables such ties differ in their values, which makes order-dependent
    results legitimately differ; this copy removes the ties but keeps the
    NULL timestamps, repeated counters, gaps and glitches.
    """
    folder = tempfile.mkdtemp(prefix="fathomkit-untied-")
    src = sensor_table(spark, data_dir("odd"))
    src.dropDuplicates(["run_id", "timestamp_utc", "seq"]).coalesce(1).write.parquet(
        os.path.join(folder, "telemetry.parquet"))
    return folder


@pytest.fixture(scope="module")
def clockless(spark):
    """sf0.001 with the clock lost after each run's 20th counter value.

    Untimed rows sort after the timed ones, by counter; they must still be
    cut into many chunks instead of travelling as one bucket.
    """
    from pyspark.sql import functions as F

    folder = tempfile.mkdtemp(prefix="fathomkit-clockless-")
    src = sensor_table(spark, data_dir("sf0.001"))
    lost = src.withColumn("timestamp_utc", F.when(F.col("seq") < 20, F.col("timestamp_utc")))
    lost.coalesce(1).write.parquet(os.path.join(folder, "telemetry.parquet"))
    return folder


@pytest.fixture(scope="module")
def hot_buckets(spark):
    """sf0.001 with timestamps cut to the minute and one row repeated 200 times.

    Hundreds of rows then share each timestamp (hot groups split by counter)
    and the repeated row forms a hot group of identical rows (split by hash).
    """
    from pyspark.sql import functions as F

    folder = tempfile.mkdtemp(prefix="fathomkit-hot-")
    src = sensor_table(spark, data_dir("sf0.001"))
    coarse = src.withColumn("timestamp_utc", F.date_trunc("minute", "timestamp_utc"))
    one = coarse.where(F.col("battery_voltage_v").isNotNull() & F.col("imu_ax_mps2").isNotNull()).orderBy(
        "run_id", "seq").limit(1)
    copies = one.withColumn("_i", F.explode(F.sequence(F.lit(1), F.lit(200)))).drop("_i")
    coarse.unionByName(copies).coalesce(1).write.parquet(os.path.join(folder, "telemetry.parquet"))
    return folder


FOLDERS = {"odd": "untied_odd", "clockless": "clockless", "hot": "hot_buckets"}


def test_hot_groups_spread_over_chunks(spark, hot_buckets):
    from pyspark.sql import functions as F

    from fathomkit.functions.sequencing import sequence

    s = sequence(sensor_table(spark, hot_buckets), lookback=10, cfg=TINY).where(~F.col("_halo"))
    by_time = (s.groupBy("run_id", "timestamp_utc").agg(F.countDistinct("_chunk").alias("chunks"),
                                                        F.count(F.lit(1)).alias("rows"))
               .orderBy(F.desc("rows")).collect())
    assert by_time[0].rows > 4 * TINY.chunk_rows and by_time[0].chunks >= 3
    copies = (s.groupBy(*[c for c in s.columns if not c.startswith("_")])
              .agg(F.countDistinct("_chunk").alias("chunks"), F.count(F.lit(1)).alias("rows"))
              .orderBy(F.desc("rows")).first())
    assert copies.rows == 201 and copies.chunks >= 3


def test_untimed_rows_spread_over_chunks(spark, clockless):
    from pyspark.sql import functions as F

    from fathomkit.functions.sequencing import sequence

    s = sequence(sensor_table(spark, clockless), lookback=10, cfg=TINY)
    untimed = s.where(F.col("timestamp_utc").isNull() & ~F.col("_halo"))
    per_run = untimed.groupBy("run_id").agg(F.countDistinct("_chunk").alias("chunks"),
                                           F.count(F.lit(1)).alias("rows"))
    worst = per_run.orderBy(F.desc("rows")).first()
    assert worst.rows > 4 * TINY.chunk_rows and worst.chunks >= worst.rows // (2 * TINY.chunk_rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "clockless", "hot"])
@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_tiny_chunks_match_whole_run_windows(spark, name, scale, request):
    folder = request.getfixturevalue(FOLDERS[scale]) if scale in FOLDERS else data_dir(scale)
    got = OPERATORS[name](sensor_table(spark, folder), TINY).toPandas()
    want = duck_query(REFERENCE_SQL[name], folder)
    assert_frames_match(got, want)


def test_known_run_lengths_spare_the_counting_and_change_nothing(spark):
    """Made-up battery samples; some have no run or time, some come twice."""
    rows = [(None if i % 9 == 0 else f"2026-01-01 00:{i // 60:02d}:{i % 60:02d}", i, None if i % 4 == 0 else "r", 16.0 - i % 3, 1.0 + i % 13)
            for i in [*range(200), *range(40, 60)]]
    sensor = spark.createDataFrame(rows, "t string, seq long, run_id string, battery_voltage_v double, battery_current_a double")
    sensor = sensor.withColumn("timestamp_utc", sensor["t"].cast("timestamp"))
    counted = power.battery_intervals(sensor, TINY).toPandas()
    whole = power.battery_intervals(sensor, Sequencing(longest_run=220, all_rows=220))
    assert "Aggregate" not in whole._jdf.queryExecution().optimizedPlan().toString()
    cut = power.battery_intervals(sensor, Sequencing(chunk_rows=50, time_bucket_micros=5_000_000, seq_bucket=37, longest_run=220, all_rows=220))
    columns = ["run_id", "timestamp_utc", "seq", "power_w", "delta_seconds"]
    assert_frames_match(whole.select(columns).toPandas(), counted[columns])
    assert_frames_match(cut.select(columns).toPandas(), counted[columns])
    assert cut.select("_chunk").distinct().count() > 1
