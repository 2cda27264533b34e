"""Stored dashboard views: plain per-run windows, also in tiny chunks and after more rows have come."""

import uuid
from datetime import datetime, timedelta, timezone

import pytest

from fathomkit.functions.sequencing import Sequencing
from fathomkit.operators import depth, motion, power
from fathomkit.operators.reference_sql import REFERENCE_SQL
from fathomkit.plans import stored_views
from fathomkit.plans.tables import sensor_table
from fathomkit.schema import CANONICAL_SCHEMA
from fathomkit.session import new_work_dir
from support import assert_frames_match, data_dir, duck_query

TINY = Sequencing(chunk_rows=50, time_bucket_micros=5_000_000, seq_bucket=37)


@pytest.fixture(scope="module")
def stored(spark):
    """Views stored over a first half of the rows; the other half, and a run without a name, come later."""
    from pyspark.sql import functions as F

    source, folder = new_work_dir(spark, "test-telemetry"), new_work_dir(spark, "test-stored")
    rows = sensor_table(spark, data_dir("odd")).dropDuplicates(["run_id", "timestamp_utc", "seq"])
    unnamed = rows.where("run_id LIKE '%endurance'").withColumn("run_id", F.lit(None).cast("string"))
    rows.unionByName(unnamed).coalesce(1).write.parquet(f"{source}/telemetry.parquet")
    database = f"views_{uuid.uuid4().hex[:8]}"
    stored_views.store_dashboard(spark, database, folder, TINY)
    rows = sensor_table(spark, source)
    stored_views.append_samples(rows.where("seq % 2 = 0"), database)
    assert spark.table(f"{database}.energy_per_run").count() > 0
    stored_views.append_samples(rows.where("seq % 2 = 1"), database)
    return database, source


@pytest.mark.parametrize("name", [n for n in stored_views.DASHBOARD if n in REFERENCE_SQL])
def test_views_show_rows_appended_later(spark, stored, name):
    database, source = stored
    want = duck_query(REFERENCE_SQL[name], source)  # some of these statements leave out rows without a run
    assert_frames_match(spark.table(f"{database}.{name}").where("run_id IS NOT NULL").toPandas(), want[want["run_id"].notna()])


def test_dashboard_has_every_run(spark, stored):
    database, source = stored
    rows = {r["run_id"]: r for r in stored_views.read_dashboard(spark, database).collect()}
    segments = duck_query(f"SELECT run_id, count(*) AS n FROM ({REFERENCE_SQL['run_phase_segments']}) GROUP BY run_id", source)
    assert None in rows and rows[None]["energy_wh"] > 0
    assert {r.run_id if r.run_id == r.run_id else None: r.n for r in segments.itertuples()} == {
        k: r["phase_samples"] for k, r in rows.items() if r["phase_samples"]}


def test_dashboard_reads_the_table_once_per_signal_and_once_to_count(spark, stored):
    database, _ = stored
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is shared before it runs
    try:
        plan = stored_views.read_dashboard(spark, database)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") == 4


def test_depths_are_gone_through_twice_only_for_the_time_near_the_deepest(spark, stored):
    database, _ = stored
    passes = lambda columns: spark.table(f"{database}.depth_run_summary").select(*columns)._jdf.queryExecution().optimizedPlan().toString().count("lag(")
    assert passes(["run_id", "max_depth_m"]) == 1
    assert passes(["run_id", "time_at_depth_seconds"]) > 1


def test_rare_signals_repeated_rows_and_missing_keys_in_short_chunks(spark):
    """Made-up samples: battery in each, depth and motion in few, some without time or run, some sent twice."""
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(600):
        wet, moving = i % 97 == 0, i % 41 == 0 or i > 560
        rows.append((None if i % 53 == 0 else start + timedelta(seconds=i), i, None if i % 3 == 0 else "r", 16.0 - i % 7, 1.0 + i % 11,
                     i / 10 if wet else None, None, *([float(i % 5), 1.0, 50.0 if i == 590 else 2.0] if moving else [None] * 3), None))
    sensor = spark.createDataFrame(rows + rows[100:140], CANONICAL_SCHEMA)
    database = f"views_{uuid.uuid4().hex[:8]}"
    stored_views.store_dashboard(spark, database, new_work_dir(spark, "test-rare"), TINY)
    stored_views.append_samples(sensor, database)
    want = {"energy_per_run": power.energy_per_run, "voltage_sag_events": power.voltage_sag_events, "motion_anomalies": motion.motion_anomalies,
            "motion_zscore_summary": motion.motion_zscore_summary, "run_phase_segments": depth.run_phase_segments}
    for name, build in want.items():
        assert_frames_match(spark.table(f"{database}.{name}").toPandas(), build(sensor).toPandas())
    summary = spark.table(f"{database}.depth_run_summary").where("run_id IS NOT NULL").toPandas()
    assert_frames_match(summary, depth.depth_run_summary(sensor).toPandas())
