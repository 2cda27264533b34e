"""Append arriving telemetry Parquet files to a run-partitioned sensor_data table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathomkit.schema import CANONICAL_SCHEMA, conform
from fathomkit.session import new_work_dir
from fathomkit.sources.sensor_table import read_partitioned, run_folder
from fathomkit.streaming.files import read_telemetry_stream

# Counters of a run that are written by one task.
COUNTERS_TOGETHER = 2**23


def start_sensor_append(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True):
    """Start the append stream: conformed rows, Parquet partitioned by run.

    The file sink with a checkpoint commits each micro-batch exactly once, so a
    stopped query restarts from its last commit without losing or repeating rows.
    A run's rows are gathered first; otherwise every task would write a file for
    every run. Long runs are written in parts.
    """
    rows = conform(read_telemetry_stream(spark, source, max_files)).withColumn("run", run_folder())
    rows = rows.repartition("run", F.floor(F.col("seq") / COUNTERS_TOGETHER))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("run"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(out)


def sensor_data_append_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Run the append stream over the data folder's telemetry files until caught up."""
    work = work or new_work_dir(spark, "sensor_append")
    q = start_sensor_append(spark, f"{data_dir.rstrip('/')}/telemetry.parquet", f"{work}/sensor_data",
                            f"{work}/checkpoint")
    q.awaitTermination()
    return read_partitioned(spark, f"{work}/sensor_data", CANONICAL_SCHEMA)
