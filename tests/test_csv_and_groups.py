"""CSV drop parsing and column group rules on hand-built inputs.

The file texts and group names are made up for the tests.
"""

from datetime import datetime

from pyspark.sql import functions as F

from fathomkit.sources import signal_groups
from fathomkit.functions.naming import safe_folder_name

HEADER = "timestamp_utc,seq,run_id,battery_voltage_v,battery_current_a,depth_m,imu_ax_mps2,imu_ay_mps2,imu_az_mps2"


def drops(spark, files):
    return spark.createDataFrame(files, "path string, modified_utc timestamp, content string")


def test_folder_names_and_keyword_membership(spark):
    cfg = spark.createDataFrame(
        [("exact", "Nav & Depth", "depth_m"), ("exact", "Nav & Depth", "seq"), ("exact", "  ", None),
         ("exact", "Ünïts__x", "not_a_column"), ("keyword", "power", "_v"), ("keyword", "power", "current"),
         ("keyword", "humid", " Humid"), ("keyword", "Z", "AZ"), ("keyword", "time", "time")],
        "config string, group_name string, entry string")
    names = {r.group_name: r.folder for r in signal_groups.group_folder_names(cfg).collect()}
    assert names == {"Nav & Depth": "nav_depth", "  ": "out", "Ünïts__x": "n_ts_x", "power": "power",
                     "humid": "humid", "Z": "z", "time": "time"}
    members = sorted((r.group_name, r.column_name) for r in signal_groups.keyword_group_membership(cfg).collect())
    assert members == [("Z", "imu_az_mps2"), ("power", "battery_current_a"), ("power", "battery_voltage_v")]
    exact = [(r.group_name, r.column_name) for r in signal_groups.exact_membership(cfg).collect()]
    assert exact == [("Nav & Depth", "depth_m")]
    assert spark.range(1).select(safe_folder_name(F.lit("__A..b__"))).first()[0] == "a..b"
