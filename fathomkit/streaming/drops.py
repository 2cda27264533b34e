"""Streaming CSV drop ingest: file versions as they arrive, latest per path wins.

Each micro-batch (``foreachBatch``):

1. takes the batch's latest version per path and keeps those not older
   than the path's current version in the version log;
2. parses them into canonical rows (with path and version time);
3. rewrites only the run partitions those rows touch or that held rows of
   versions now replaced: kept old rows plus the new rows, written with
   dynamic partition overwrite after a reliable checkpoint of the merge;
4. records the batch's versions (and their runs) in the version log under
   the batch id.

Steps 3 and 4 are idempotent for a batch id, so a batch replayed after a
failure leaves the same table; the stream checkpoint makes each file
version be processed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathomkit.schema import INGEST_SCHEMA
from fathomkit.session import checkpoint_root, folder_reader, new_work_dir
from fathomkit.sources import csv_drops
from fathomkit.sources.sensor_table import run_folder
from fathomkit.streaming.files import path_exists, read_parquet_stream

STORED_SCHEMA = T.StructType(INGEST_SCHEMA.fields + [T.StructField("modified_utc", T.TimestampType()),
                                                     T.StructField("_vh", T.LongType())])
VERSION_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modified_utc", T.TimestampType()),
    T.StructField("_vh", T.LongType()),
    T.StructField("runs", T.ArrayType(T.StringType())), T.StructField("batch_id", T.LongType())])


class DropIngest:
    """State and per-batch logic of the streaming CSV ingest."""

    def __init__(self, spark: SparkSession, out: str, log: str):
        self.spark, self.out, self.log = spark, out, log

    def _versions(self, batch_id: int) -> DataFrame:
        if not path_exists(self.spark, self.log):
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        return (self.spark.read.schema(VERSION_SCHEMA).parquet(self.log)
                .where(F.col("batch_id") != F.lit(batch_id)))

    def _stored(self) -> DataFrame:
        if not path_exists(self.spark, self.out):
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return folder_reader(self.spark).schema(STORED_SCHEMA).parquet(self.out).select(*STORED_SCHEMA.fieldNames())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        checkpoint_root(spark)
        prior = self._versions(batch_id)
        current = prior.groupBy("path").agg(F.max("modified_utc").alias("_cur"))
        # A version is identified by path, time and a hash of its text, so two
        # different versions tied at the same time are both kept.
        fresh = (csv_drops.current_versions(batch).withColumn("_vh", F.xxhash64("content"))
                 .join(current, on="path", how="left")
                 .where(F.col("_cur").isNull() | (F.col("modified_utc") >= F.col("_cur"))))
        vh = fresh.select("path", "modified_utc", "_vh")
        lines = csv_drops.file_lines(csv_drops.spread_files(fresh.drop("_cur"), batch), carry=("_vh",))
        parsed = (csv_drops.parse_lines(lines, carry=("_vh",))
                  .select(*STORED_SCHEMA.fieldNames()).checkpoint())

        accepted = vh.distinct()
        newest = accepted.groupBy("path").agg(F.max("modified_utc").alias("_new"))
        # Versions of these paths older than the newest accepted one are replaced.
        replaced = prior.join(newest, on="path").where(F.col("modified_utc") < F.col("_new"))
        touched = (parsed.select("run_id")
                   .union(replaced.select(F.explode("runs").alias("run_id")))
                   .distinct())

        stored = self._stored()
        # Rows without a run id are stored together and are kept like those of any run.
        kept = (stored.join(touched.withColumnRenamed("run_id", "_run"), F.col("run_id").eqNullSafe(F.col("_run")), "left_semi")
                .join(replaced.select("path", "modified_utc"), on=["path", "modified_utc"], how="left_anti")
                .join(accepted, on=["path", "modified_utc", "_vh"], how="left_anti"))
        merged = kept.unionByName(parsed).checkpoint()
        (merged.withColumn("run", run_folder()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run").parquet(self.out))

        runs = parsed.groupBy("path", "modified_utc", "_vh").agg(F.collect_set("run_id").alias("runs"))
        versions = (vh.join(runs, on=["path", "modified_utc", "_vh"], how="left")
                    .select("path", "modified_utc", "_vh",
                            F.coalesce("runs", F.array().cast("array<string>")).alias("runs"),
                            F.lit(batch_id).cast("long").alias("batch_id")))
        (versions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.log))


def start_drop_ingest(spark: SparkSession, source: str, work: str, max_files: int | None = None,
                      available_now: bool = True):
    """Start the streaming ingest of drop-table Parquet files below ``source``."""
    job = DropIngest(spark, f"{work}/sensor_rows", f"{work}/versions")
    writer = (read_parquet_stream(spark, source, max_files).writeStream
              .option("checkpointLocation", f"{work}/checkpoint").foreachBatch(job.process))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_csv_folder_ingest(spark: SparkSession, folder: str, work: str, max_files: int | None = None,
                            available_now: bool = True):
    """Start the streaming ingest of CSV files dropped below ``folder``."""
    from fathomkit.sources.csv_files import stream_csv_files

    job = DropIngest(spark, f"{work}/sensor_rows", f"{work}/versions")
    writer = (stream_csv_files(spark, folder, max_files=max_files).writeStream
              .option("checkpointLocation", f"{work}/checkpoint").foreachBatch(job.process))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, work: str) -> DataFrame:
    """Current canonical rows of a streaming ingest (canonical columns + path).

    Rows of a version that a newer one of the same path has replaced are left
    out, also where they are still stored because the newer one holds other runs.
    """
    cols = [c for c in STORED_SCHEMA.fieldNames() if c not in ("modified_utc", "_vh")]
    if not path_exists(spark, f"{work}/sensor_rows"):
        return spark.createDataFrame([], STORED_SCHEMA).select(*cols)
    rows = folder_reader(spark).schema(STORED_SCHEMA).parquet(f"{work}/sensor_rows")
    if path_exists(spark, f"{work}/versions"):
        log = spark.read.schema(VERSION_SCHEMA).parquet(f"{work}/versions")
        newest = log.groupBy("path").agg(F.max("modified_utc").alias("_newest"))
        rows = rows.join(newest, "path", "left").where("_newest IS NULL OR modified_utc >= _newest")
    return rows.select(*cols)


def csv_drop_ingest_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the data folder's drop table until caught up; return the ingested rows."""
    work = work or new_work_dir(spark, "drop_stream")
    q = start_drop_ingest(spark, f"{data_dir.rstrip('/')}/telemetry_drops.parquet", work)
    q.awaitTermination()
    return read_ingested(spark, work)
