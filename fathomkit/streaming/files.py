"""File-source helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fathomkit.schema import MIXED_FILES_SCHEMA
from fathomkit.sources.sensor_table import stored_schema


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    p, fs = _hadoop_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def spread_folders(rows: DataFrame, *folders: str) -> DataFrame:
    """Deal few rows for many folders to all tasks, as making the files is the work; by size, they would all go to one."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *folders)


def stream_source(spark: SparkSession, path: str) -> str:
    """A file-stream source path: a folder as is; a single file as a glob that
    matches exactly that file (file sources watch folders or globs)."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_telemetry_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream telemetry files of any writer, as stored; ``conform`` turns them into sensor rows.

    Files that come later may have other types of counters and timestamps than those
    present at the start. Only where these hold timestamps of the old 96-bit form,
    which can't be read as numbers, later ones must have timestamps too.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    files = sorted(spark.read.parquet(path).inputFiles())
    try:
        for file in {files[0], files[-1]}:
            spark.read.schema(MIXED_FILES_SCHEMA).parquet(file).select("timestamp_utc", "seq").head(1)
    except Exception as error:  # raised by the reading job, so without a class of its own
        if "PARQUET_COLUMN_DATA_TYPE_MISMATCH" not in str(error):
            raise
        return read_parquet_stream(spark, path, max_files)
    return read_parquet_stream(spark, path, max_files, MIXED_FILES_SCHEMA)


def read_parquet_stream(spark: SparkSession, path: str, max_files: int | None = None, schema: StructType | None = None) -> DataFrame:
    """Stream the Parquet files arriving under ``path``; schema from the files present if none is given."""
    reader = spark.readStream.schema(schema or stored_schema(spark, path))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source(spark, path))
