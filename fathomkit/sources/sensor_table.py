"""The canonical ``sensor_data`` table: load, register, write, append."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from fathomkit.schema import MIXED_FILES_SCHEMA, conform
from fathomkit.session import folder_reader

VIEW_NAME = "sensor_data"


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """A schema that every telemetry file below ``path`` can be read with.

    Columns that only some files have are included. If files disagree on the type
    of the counter or the timestamps, both are read as stored, and ``conform``
    tells them apart by value.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    first = spark.read.parquet(path)
    if len(first.inputFiles()) < 2:
        return first.schema
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as error:  # raised by the footer reading job, so without a class of its own
        if "CANNOT_MERGE" not in str(error):
            raise
        return MIXED_FILES_SCHEMA


def read_sensor_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read telemetry Parquet (file or folder) and conform it by column name.

    Files of different writers may lie together: with nanosecond (as written by
    pandas) or microsecond timestamps, int or bigint ``seq``, with or without
    ``source``.
    """
    return conform(spark.read.schema(stored_schema(spark, path)).parquet(path))


def load_sensor_data(spark: SparkSession, path: str, view: str = VIEW_NAME) -> DataFrame:
    """Read the telemetry folder and register it as the ``sensor_data`` view."""
    df = read_sensor_parquet(spark, path)
    df.createOrReplaceTempView(view)
    return df


def run_folder() -> Column:
    """Folder name of a run. The prefix keeps an empty run id apart from a missing one."""
    return F.concat(F.lit("r-"), F.col("run_id"))


def write_partitioned(df: DataFrame, out: str, by: str = "run_id", mode: str = "overwrite") -> None:
    """Write Parquet partitioned by ``by``; runs lie in folders ``run=r-<run_id>`` and keep the id in their files.

    The rebalance hint clusters rows by the partition column so each task
    writes few folders, while adaptive execution splits an oversized
    partition (a very long run) over several tasks and merges small ones.
    """
    if by == "run_id":
        df, by = df.withColumn("run", run_folder()), "run"
    df.hint("rebalance", by).write.mode(mode).partitionBy(by).parquet(out)


def write_sensor_data(df: DataFrame, out: str, mode: str = "overwrite") -> None:
    """Write sensor rows as Parquet partitioned by run."""
    write_partitioned(df, out, "run_id", mode)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned dataset back with its declared schema and column order.

    The schema keeps partition values typed as written (a group name that looks
    numeric stays a string).
    """
    return folder_reader(spark).schema(schema).parquet(path).select(*schema.fieldNames())
