"""Run ids come back as written, and running streams take files of another writer."""

import os

import pytest

from fathomkit.plans.tables import sensor_table
from fathomkit.schema import CANONICAL_SCHEMA
from fathomkit.session import new_work_dir
from fathomkit.sources.sensor_table import read_partitioned, write_sensor_data
from fathomkit.streaming.append import start_sensor_append
from fathomkit.streaming.incremental import read_metrics, start_run_metrics
from support import data_dir

RUNS = ["", None, "r-", "007", "a/b=c", "Run 1", "run 1"]


@pytest.fixture(scope="module")
def rows(spark):
    """A few real rows under odd run ids."""
    few = sensor_table(spark, data_dir("sf0.001")).where("timestamp_utc IS NOT NULL").limit(len(RUNS)).collect()
    return spark.createDataFrame([tuple({**r.asDict(), "run_id": run}.values()) for r, run in zip(few, RUNS)], CANONICAL_SCHEMA)


def test_run_ids_survive_partitioned_writes(spark, rows):
    out = new_work_dir(spark, "test-runs")
    write_sensor_data(rows, out)
    back = read_partitioned(spark, out, CANONICAL_SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(rows.collect(), key=repr)


def test_streams_take_nanosecond_files_later(spark, rows):
    import pyarrow as pa
    import pyarrow.parquet as pq

    source, work = new_work_dir(spark, "test-late"), new_work_dir(spark, "test-late")
    known = rows.where("run_id IS NOT NULL")
    os.makedirs(source)
    pq.write_table(known.toArrow(), f"{source}/first.parquet")
    for later in (False, True):
        if later:
            table = known.toArrow()
            table = table.set_column(0, "timestamp_utc", table["timestamp_utc"].cast(pa.timestamp("ns", "UTC")))
            table = table.set_column(1, "seq", table["seq"].cast(pa.int32()))
            pq.write_table(table, f"{source}/later.parquet")
        start_sensor_append(spark, source, f"{work}/rows", f"{work}/progress").awaitTermination()
        start_run_metrics(spark, source, f"{work}/metrics").awaitTermination()
    got = read_partitioned(spark, f"{work}/rows", CANONICAL_SCHEMA)
    assert sorted(got.collect(), key=repr) == sorted(known.collect() * 2, key=repr)
    assert {r["run_id"]: r["samples"] for r in read_metrics(spark, f"{work}/metrics").collect()} == {r: 2 for r in RUNS if r is not None}
