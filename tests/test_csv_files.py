"""CSV files on disk read like drop-table versions; split and metric dispatch.

File texts are made up for the tests.
"""

import os
import tempfile

import pytest

from fathomkit.operators import reports, split
from fathomkit.plans.tables import sensor_table
from support import data_dir


def _quoted_file(rows):
    """A made-up file whose source names hold commas, quotes and line breaks, and the names."""
    names = [("logger", "a,b", 'say ""hi""', "two\nlines", "three\r\n\n,lines", "")[i % 6] for i in range(rows)]
    lines = [f'2026-03-01T00:00:00.000Z,{i},run-{i % 3},{i / 4},"{name}"' for i, name in enumerate(names)]
    lines.insert(5, "timestamp_utc,seq,run_id,depth_m,source")
    lines.insert(3, "")
    return "timestamp_utc,seq,run_id,depth_m,source\n" + "\n".join(lines), [n.replace('""', '"') or None for n in names]


def test_split_and_metric_dispatch(spark):
    sensor = sensor_table(spark, data_dir("sf0.001"))
    assert split.split_sensor_data(sensor, "column").count() == split.split_by_signal(sensor).count()
    with pytest.raises(ValueError):
        split.split_sensor_data(sensor, "rows")
    with pytest.raises(ValueError):
        split.split_sensor_data(sensor, "group")
    with pytest.raises(ValueError):
        split.split_sensor_data(sensor.select("battery_voltage_v"), "column")
    assert reports.run_metric(sensor, "max_depth").columns == ["max_depth_m"]
    with pytest.raises(ValueError):
        reports.run_metric(sensor, "battery_v")
