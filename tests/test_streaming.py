"""Streaming jobs: the final tables equal the batch results after a restart.

Inputs arrive as several files in two phases; the second phase restarts the
query from the first phase's checkpoint.
"""

import tempfile
from datetime import datetime, timedelta, timezone
from functools import partial
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from fathomkit.plans.tables import sensor_table
from fathomkit.schema import SIGNAL_COLUMNS
from fathomkit.streaming import append, incremental
from support import assert_frames_match, data_dir


def _phased(spark, df, parts, key):
    """Write df as `parts` files into a fresh source folder, in two phases."""
    src = tempfile.mkdtemp(prefix="fathomkit-src-")
    split = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))

    def add(ids):
        for i in ids:
            split.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(src)

    return src, add


def _run_two_phases(spark, start, src, add, parts, work):
    add(range(parts // 2))
    start(spark, src, work, max_files=1).awaitTermination()
    add(range(parts // 2, parts))
    start(spark, src, work, max_files=1).awaitTermination()


def test_append_stream_restart(spark):
    rows = sensor_table(spark, data_dir("odd"))
    src, add = _phased(spark, rows, 4, "seq")
    work = tempfile.mkdtemp(prefix="fathomkit-work-")

    def start(spark, src, work, max_files):
        return append.start_sensor_append(spark, src, f"{work}/out", f"{work}/ck", max_files=max_files)

    _run_two_phases(spark, start, src, add, 4, work)
    got = spark.read.parquet(f"{work}/out").select(*rows.columns).toPandas()
    assert_frames_match(got, rows.toPandas())


@pytest.mark.parametrize("block_seconds", [86_400, 3])
@pytest.mark.parametrize("kind", ["metrics", "alerts"])
def test_incremental_jobs_equal_batch(spark, kind, block_seconds):
    rows = sensor_table(spark, data_dir("sf0.001"))
    if block_seconds < 60:  # a few runs are enough for many short blocks
        rows = rows.where("run_id < 'sub02' AND run_id NOT LIKE '%endurance'")
    src, add = _phased(spark, rows, 4, "seq")
    work = tempfile.mkdtemp(prefix="fathomkit-work-")
    start = incremental.start_run_metrics if kind == "metrics" else incremental.start_event_alerts
    _run_two_phases(spark, partial(start, block_micros=block_seconds * 1_000_000), src, add, 4, work)
    if kind == "metrics":
        got, want = incremental.read_metrics(spark, work), incremental.run_metrics(rows)
    else:
        got, want = incremental.read_alerts(spark, work), incremental.run_events(rows).select("run_id", "kind", "timestamp_utc")
    got = got.toPandas()
    assert len(got) > 0
    assert_frames_match(got, want.toPandas())


def _battery_log(spark, days, per_day=4, load=None):
    """Made-up battery samples of one run, some a day; on day ``load`` the last one is a voltage sag."""
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    out = []
    for d in days:
        for i in range(per_day):
            sag = d == load and i == per_day - 1
            out.append((start + timedelta(days=d, seconds=i), d * per_day + i, "r1", 15.0 if sag else 16.0, 12.0 if sag else 1.0))
    rows = spark.createDataFrame(out, "timestamp_utc timestamp, seq long, run_id string, battery_voltage_v double, battery_current_a double")
    empty = [c for c in SIGNAL_COLUMNS if c not in rows.columns]
    return rows.withColumns({c: F.lit(None).cast("double") for c in empty})


def test_a_batch_reads_only_the_days_it_changes(spark):
    job = incremental.Alerts(spark, tempfile.mkdtemp(prefix="fathomkit-work-"))
    job.process(_battery_log(spark, [d for d in range(40) if d != 20], load=22), 0)
    job.process(_battery_log(spark, [20], load=20), 1)
    scope = job.store.scope(1).where("kind = 'voltage_sag'").toPandas()
    days = scope["block"] - 20_454  # days from 1970 to the start of 2026
    # Ten samples reach over three days: those after day 20 change, those before it are only looked back on.
    assert sorted(days[scope["renewed"]]) == [20, 21, 22, 23]
    assert sorted(days[~scope["renewed"]]) == [17, 18, 19]
    files = job.store.rows_of(job.store.scope(1)).inputFiles()
    assert {f.split("part=")[1].split("_")[0] for f in map(unquote, files) if "/rows/" in f} == {str(20_454 + d) for d in range(17, 24)}
    found = job.store.results().select("seq", "first_batch").toPandas()
    assert sorted(map(tuple, found.values.tolist())) == [(83, 1), (91, 0)]


def _reads_of_samples(df):
    """How often a plan reads the stored samples."""
    return sum("FileScan" in line and "timestamp_utc" in line for line in df._jdf.queryExecution().executedPlan().toString().splitlines())


def test_metrics_read_the_samples_of_changed_days_once_per_kind(spark):
    job = incremental.Metrics(spark, tempfile.mkdtemp(prefix="fathomkit-work-"))
    job.process(_battery_log(spark, [0, 1, 2]), 0)
    late = _battery_log(spark, [1], per_day=3)
    job.process(late.unionByName(late), 1)
    scope = job.store.scope(1)
    cfg = job.store.sequencing(scope)
    assert cfg.longest_run == cfg.all_rows == job.store.rows_of(scope).count()
    assert _reads_of_samples(job._days(job.store.rows_of(scope), scope, cfg)) == len(incremental.METRIC_KINDS)


def test_alerts_read_the_samples_of_changed_days_once_per_kind(spark):
    job = incremental.Alerts(spark, tempfile.mkdtemp(prefix="fathomkit-work-"))
    seen = []
    events = incremental.run_events
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(incremental, "run_events", lambda *given: seen.append(events(*given)) or seen[-1])
        job.process(_battery_log(spark, [0, 1, 2], load=1), 0)
    assert [_reads_of_samples(found) for found in seen] == [len(incremental.EVENT_KINDS)]
    assert [r.seq for r in job.store.results().collect()] == [7]


def test_a_repeated_batch_changes_nothing_and_late_samples_withdraw_events(spark):
    job = incremental.Alerts(spark, tempfile.mkdtemp(prefix="fathomkit-work-"))
    first = _battery_log(spark, [0, 1], load=1)
    for _ in range(2):
        job.process(first, 0)
    assert [r.seq for r in job.store.results().collect()] == [7]
    # Late samples before the sag already show the load, so it no longer stands out.
    late = first.where("seq = 7").withColumn("timestamp_utc", F.expr("timestamp_utc - interval 1 millisecond")).withColumn(
        "seq", F.explode(F.sequence(F.lit(100), F.lit(109))))
    job.process(late, 1)
    assert not [r for r in job.store.results().collect() if r.seq == 7]
