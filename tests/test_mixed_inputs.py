"""Files of different writers, CSV oddities, and replaced versions in the stream."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fathomkit.operators import power
from fathomkit.schema import SIGNAL_COLUMNS
from fathomkit.sources.sensor_table import read_sensor_parquet
from fathomkit.streaming.drops import read_ingested, start_drop_ingest

NOON = dt.datetime(2026, 3, 1, 12, 0, 0, 123456)
FILES = {"nanos": (pa.timestamp("ns"), pa.int64(), True), "micros": (pa.timestamp("us", tz="UTC"), pa.int32(), False)}


def _write(folder, name, kind, run, seconds=3):
    times, seq, with_source = FILES[kind]
    n = range(seconds)
    columns = {"timestamp_utc": pa.array([NOON + dt.timedelta(seconds=k) for k in n], times),
               "seq": pa.array(list(n), seq), "run_id": [run] * seconds}
    columns |= {c: pa.array([1.0 + k for k in n]) for c in SIGNAL_COLUMNS}
    columns |= {"source": ["logger"] * seconds} if with_source else {}
    pq.write_table(pa.table(columns), os.path.join(folder, name))


@pytest.mark.parametrize("order", [("nanos", "micros"), ("micros", "nanos")])
def test_mixed_files_load_together(spark, tmp_path, order):
    for k, kind in enumerate(order):
        _write(tmp_path, f"{k}.parquet", kind, kind)
    rows = read_sensor_parquet(spark, str(tmp_path)).where("seq = 0").selectExpr(
        "run_id", "source", "unix_micros(timestamp_utc) AS t").collect()
    t = int(NOON.replace(tzinfo=dt.timezone.utc).timestamp()) * 10**6 + 123456
    assert {tuple(r) for r in rows} == {("nanos", "logger", t), ("micros", None, t)}


def test_stored_view_counts_rows_that_arrive_later(spark, tmp_path):
    table = f"later_{os.getpid()}"
    _write(tmp_path, "a.parquet", "micros", "first")
    read_sensor_parquet(spark, str(tmp_path / "a.parquet")).write.mode("overwrite").saveAsTable(table)
    power.energy_per_run(spark.table(table)).createOrReplaceTempView("later_energy")
    _write(tmp_path, "b.parquet", "micros", "second", seconds=5)
    read_sensor_parquet(spark, str(tmp_path / "b.parquet")).write.insertInto(table)
    spark.catalog.refreshTable(table)
    want = {tuple(r) for r in power.energy_per_run(spark.table(table)).collect()}
    assert {tuple(r) for r in spark.table("later_energy").collect()} == want and len(want) == 2
    spark.sql(f"DROP TABLE {table}")


def _drops(spark, rows):
    return spark.createDataFrame([(p, dt.datetime(2026, 1, d), text) for p, d, text in rows],
                                 "path string, modified_utc timestamp, content string")


def test_stream_keeps_rows_without_run_and_drops_replaced_ones(spark, tmp_path):
    source, work = str(tmp_path / "drops"), str(tmp_path / "work")
    head = "timestamp_utc,seq,run_id\n"
    batches = [[("a.csv", 1, head + "2026-01-01T00:00:00Z,1,\n"), ("c.csv", 1, head + "2026-01-01T00:00:00Z,5,old\n")],
               [("b.csv", 1, head + "2026-01-01T00:00:00Z,2,\n"), ("c.csv", 2, head + "2026-01-01T00:00:00Z,6,new\n")]]
    for rows in batches:
        _drops(spark, rows).coalesce(1).write.mode("append").parquet(source)
        start_drop_ingest(spark, source, work).awaitTermination()
    got = {(r["path"], r["seq"], r["run_id"]) for r in read_ingested(spark, work).collect()}
    assert got == {("a.csv", 1, None), ("b.csv", 2, None), ("c.csv", 6, "new")}
