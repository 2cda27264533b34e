"""Rows and file texts move no more often than the work needs, and to many tasks.

All rows and file texts are made up for the tests.
"""

import re
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fathomkit.functions import sequencing
from fathomkit.functions.sequencing import Sequencing
from fathomkit.operators import alignment, depth, dives, power, quality, reconciliation
from fathomkit.plans.stored_views import view_sql
from fathomkit.schema import CANONICAL_SCHEMA
from fathomkit.sources.plain_csv import convert_plain
from fathomkit.sources.sensor_table import read_partitioned
from fathomkit.streaming.append import start_sensor_append
from fathomkit.streaming.files import folder_names
from fathomkit.streaming.incremental import read_metrics, start_run_metrics

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
FILES = "path string, modified_utc timestamp, content string"


@pytest.fixture(scope="module")
def sensor(spark):
    rows = [(START + timedelta(seconds=i // 40), i, "run", 12.0 - i / 1000, 1.0 * i, *[None] * 5, None) for i in range(400)]
    return spark.createDataFrame(rows, CANONICAL_SCHEMA)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_samples_look_up_their_chunk_without_moving(spark, sensor):
    assert "SortMergeJoin" not in _plan(power.voltage_sag_events(sensor))


def test_aligned_samples_move_once(spark, sensor):
    assert "SortMergeJoin" not in _plan(alignment.aligned_samples(sensor))


def test_samples_of_one_time_agree_also_where_a_run_is_cut_within_it(spark, sensor):
    tiny = Sequencing(chunk_rows=12, time_bucket_micros=1_000_000, seq_bucket=7)
    rows = alignment.aligned_samples(sensor, tiny).collect()
    assert len(rows) == 400
    assert all(r.battery_current_a == r.seq // 40 * 40 + 39 and r.oldest_value_seconds == 0 for r in rows)


def test_only_repeated_counters_are_compared(spark, sensor):
    found = quality.duplicate_samples(sensor.unionByName(sensor.where("seq IN (3, 5)")))
    assert "LeftSemi" in _plan(found)
    assert sorted(tuple(r) for r in found.collect()) == [("run", 3, 2, 1, True), ("run", 5, 2, 1, True)]


def test_files_are_not_read_again_for_every_layout(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    files = spark.createDataFrame([(f"{i}.csv", START, f"a{i}\n{i}\n") for i in range(6)], FILES)
    texts = files.withColumn("content", counted.asNondeterministic()("content"))
    types = convert_plain(texts, tempfile.mkdtemp(prefix="fathomkit-plain-")).collect()
    assert len({r.folder for r in types}) == 6
    assert read.value <= 12  # once for the types, once for the conversion


def _moves(df):
    """Exchanges of samples by run and chunk in the final plan, each counted once."""
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    return len([line for line in final.splitlines() if " Exchange hashpartitioning(run_id" in line and "_chunk" in line])


def test_dive_summary_moves_samples_of_short_runs_once(spark, sensor):
    dives = sensor.withColumn("depth_m", F.col("seq") % 7 * 1.0)
    assert _moves(depth.depth_run_summary(dives.withColumn("run_id", F.lit("run")))) <= 2  # the second one only has longer runs


def test_dive_summary_of_saved_segments_is_the_same(spark, sensor):
    dives = sensor.withColumn("depth_m", F.col("seq") % 7 * 1.0)
    tiny = Sequencing(chunk_rows=12, time_bucket_micros=1_000_000, seq_bucket=7)
    whole, cut = depth.depth_run_summary(dives).first(), depth.depth_run_summary(dives, cfg=tiny).first()
    saved = depth.depth_run_summary(dives, segments=depth.run_phase_segments(dives)).first()
    assert whole.max_depth_m == 6.0 and whole.time_at_depth_seconds > 0
    assert tuple(cut) == pytest.approx(tuple(whole)) and tuple(saved) == pytest.approx(tuple(whole))


def test_dive_log_moves_battery_samples_once(spark, sensor):
    assert _moves(dives.dive_log(sensor.withColumn("depth_m", F.col("seq") % 7 * 1.0))) <= 2  # the second one only has longer runs


def test_missing_samples_are_found_without_comparing_values(spark, sensor):
    exports = sensor.where("seq < 9").unionByName(sensor.where("seq < 5").withColumn("run_id", F.lit("lost")))
    missing = reconciliation.missing_rows(reconciliation.compare_samples(sensor, exports), exports)
    assert missing.count() == 5 and "Expand" not in _plan(missing)


def test_larger_tables_are_put_in_order_by_more_tasks(spark, sensor, monkeypatch):
    monkeypatch.setattr(sequencing, "TASK_ROWS", 20)
    assert sequencing.sequence(sensor).rdd.getNumPartitions() == 20


def test_many_runs_of_a_day_share_few_folders(spark):
    work = tempfile.mkdtemp(prefix="fathomkit-days-")
    rows = [(START, i, f"run{i}", *[None] * 7, None) for i in range(200)]
    spark.createDataFrame(rows, CANONICAL_SCHEMA).write.parquet(f"{work}/in")
    start_run_metrics(spark, f"{work}/in", work).awaitTermination()
    assert read_metrics(spark, work).count() == 200
    assert len([f for f in folder_names(spark, f"{work}/blocks/rows") if "=" in f]) <= 8


def test_results_of_many_days_are_written_by_several_tasks(spark):
    work = tempfile.mkdtemp(prefix="fathomkit-days-")
    rows = [(START + timedelta(days=i), i, f"run{i}", *[None] * 7, None) for i in range(40)]
    spark.createDataFrame(rows, CANONICAL_SCHEMA).write.parquet(f"{work}/in")
    start_run_metrics(spark, f"{work}/in", work).awaitTermination()
    assert read_metrics(spark, work).count() == 40
    for table in (f"{work}/blocks/results", f"{work}/metrics"):
        tasks = {re.search(r"/part-(\d+)-", f)[1] for f in spark.read.parquet(table).inputFiles()}
        assert len(tasks) > 1


def test_stored_views_move_samples_once(spark, sensor):
    sensor.createOrReplaceTempView("made_up_samples")
    assert "SortMergeJoin" not in _plan(spark.sql(view_sql("voltage_sag_events", "made_up_samples")))


def test_appended_runs_are_not_scattered_over_files(spark):
    work = tempfile.mkdtemp(prefix="fathomkit-append-")
    rows = [(START, i, f"run{i % 5}", *[None] * 7, None) for i in range(400)]
    for _ in range(4):
        spark.createDataFrame(rows, CANONICAL_SCHEMA).repartition(4).write.mode("append").parquet(f"{work}/in")
    start_sensor_append(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint").awaitTermination()
    stored = spark.read.parquet(f"{work}/out")
    assert stored.count() == 1600 and len(stored.inputFiles()) == 5


def test_few_tasks_list_many_folders(spark):
    out = tempfile.mkdtemp(prefix="fathomkit-runs-")
    spark.range(100).selectExpr("CAST(id AS string) AS run_id", "id AS folder").coalesce(1).write.mode("overwrite").partitionBy("folder").parquet(out)
    spark.sparkContext.setJobGroup("listing", "listing")
    rows = read_partitioned(spark, out, StructType([StructField("run_id", StringType())]))
    status = spark.sparkContext.statusTracker()
    tasks = [status.getStageInfo(s).numTasks for j in status.getJobIdsForGroup("listing") for s in status.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert rows.count() == 100 and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
