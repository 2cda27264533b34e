"""Locating the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathomkit.sources.sensor_table import read_sensor_parquet


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def sensor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical sensor_data rows of a data folder's telemetry table."""
    return read_sensor_parquet(spark, table_path(data_dir, "telemetry"))


def drops_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "telemetry_drops"))


def groups_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "signal_groups"))
