"""Foreign Parquet forms load correctly, and plans keep their shape.

The sample rows are made up for the tests.
"""

import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from fathomkit.operators import power, reports
from fathomkit.plans.tables import sensor_table
from fathomkit.sources.sensor_table import read_sensor_parquet
from support import data_dir


def test_nanosecond_timestamps_and_int_seq(spark):
    folder = tempfile.mkdtemp(prefix="fathomkit-foreign-")
    ts = pa.array([datetime(2026, 1, 5, 10, 0, 0, 123456), datetime(2026, 1, 5, 10, 0, 0, 223456)],
                  type=pa.timestamp("ns", tz="UTC"))
    table = pa.table({
        "humidity_pct": pa.array([45.0, None]), "run_id": ["r1", "r1"], "seq": pa.array([1, 2], pa.int32()),
        "timestamp_utc": ts, "battery_voltage_v": [16.0, 15.9], "battery_current_a": [2.0, 2.1],
        "depth_m": [None, 1.0], "imu_ax_mps2": [0.0, None], "imu_ay_mps2": [0.0, None], "imu_az_mps2": [9.8, None]})
    pq.write_table(table, os.path.join(folder, "part.parquet"))
    df = read_sensor_parquet(spark, folder)
    assert [f.dataType.simpleString() for f in df.schema.fields][:3] == ["timestamp", "bigint", "string"]
    got = df.orderBy("seq").collect()
    assert got[0].timestamp_utc == datetime(2026, 1, 5, 10, 0, 0, 123456)
    assert got[1].seq == 2 and got[0].source is None and got[0].humidity_pct == 45.0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_filter_and_projection_reach_the_scan(spark):
    sensor = sensor_table(spark, data_dir("sf0.001"))
    plan = _plan(reports.run_samples(sensor, "sub01-20260201-endurance"))
    assert "EqualTo(run_id,sub01-20260201-endurance)" in plan
    plan = _plan(power.energy_per_run(sensor))
    assert "IsNotNull(battery_voltage_v)" in plan and "IsNotNull(battery_current_a)" in plan
    assert "depth_m" not in plan and "humidity_pct" not in plan


def test_window_shuffles_once_by_run_and_chunk(spark):
    """Row data crosses the network once for the windows: by (run, chunk)."""
    sensor = sensor_table(spark, data_dir("sf0.001"))
    lines = _plan(power.voltage_sag_events(sensor)).splitlines()
    exchanges = [ln for ln in lines if "Exchange hashpartitioning" in ln]
    assert len([ln for ln in exchanges if "_chunk" in ln]) == 1
    assert not any("SortMergeJoin" in ln and "_chunk" not in ln for ln in lines)
