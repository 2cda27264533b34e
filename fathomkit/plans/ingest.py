"""Ingest, load, build and split jobs: each writes its tables and returns them.

Outputs go to a fresh folder below the session's checkpoint root (the shared
folder named by ``spark.checkpoint.dir``) unless ``out_dir`` is given; the
returned DataFrame reads the written data back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathomkit.operators import curation, humidity, reconciliation, split
from fathomkit.plans.tables import drops_table, groups_table, sensor_table
from fathomkit.schema import CANONICAL_SCHEMA, INGEST_SCHEMA, SIGNAL_COLUMNS
from fathomkit.session import new_work_dir
from fathomkit.sources import csv_drops, new_signals, signal_groups
from fathomkit.sources.sensor_table import VIEW_NAME, read_partitioned, write_partitioned

BUILD_SCHEMA = T.StructType(CANONICAL_SCHEMA.fields + [T.StructField("origin", T.StringType())])
SIGNAL_SLICE_SCHEMA = T.StructType([
    T.StructField("signal", T.StringType()), T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("seq", T.LongType()), T.StructField("run_id", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("value", T.DoubleType())])
GROUP_SLICE_SCHEMA = T.StructType(
    [T.StructField("group_name", T.StringType()), T.StructField("folder", T.StringType())]
    + [CANONICAL_SCHEMA[c] for c in ("timestamp_utc", "seq", "run_id", "source")]
    + [T.StructField(c, T.DoubleType()) for c in SIGNAL_COLUMNS])
HUMIDITY_SLICE_SCHEMA = T.StructType([CANONICAL_SCHEMA[c] for c in ("timestamp_utc", "seq", "run_id", "humidity_pct")])


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_work_dir(spark, job)


def sensor_data_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register the telemetry table as ``sensor_data`` and keep a run-partitioned copy."""
    out = _out(spark, "sensor_data", out_dir)
    write_partitioned(sensor_table(spark, data_dir), out)
    df = read_partitioned(spark, out, CANONICAL_SCHEMA)
    df.createOrReplaceTempView(VIEW_NAME)
    return df


def _write_ingest(spark, rows: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    out = _out(spark, job, out_dir)
    write_partitioned(rows, out)
    return read_partitioned(spark, out, INGEST_SCHEMA)


def csv_drop_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Canonical rows of the current CSV versions, written partitioned by run_id.

    The output is rebuilt from the current versions, so rows of a replaced
    version of a path never survive.
    """
    return _write_ingest(spark, csv_drops.csv_drop_rows(drops_table(spark, data_dir)), "csv_drop_ingest", out_dir)


def csv_drop_ingest_signal_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """CSV ingest that drops rows carrying no signal value."""
    return _write_ingest(spark, csv_drops.csv_drop_signal_rows(drops_table(spark, data_dir)),
                         "csv_drop_ingest_signal_rows", out_dir)


def sensor_data_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full sensor_data: telemetry rows (origin 'parquet') plus converted CSV rows
    (origin = file path); rows present in both stay twice."""
    out = _out(spark, "sensor_data_build", out_dir)
    parquet_rows = sensor_table(spark, data_dir).withColumn("origin", F.lit("parquet"))
    csv_rows = csv_drops.csv_drop_rows(drops_table(spark, data_dir)).withColumnRenamed("path", "origin")
    write_partitioned(parquet_rows.unionByName(csv_rows), out)
    df = read_partitioned(spark, out, BUILD_SCHEMA)
    df.createOrReplaceTempView(VIEW_NAME)
    return df


def sensor_data_curated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The analysis-ready table: Parquet and CSV rows merged, one row per sample.

    Writes it partitioned by run, and the rows without a run or a counter to a
    table of their own.
    """
    out = _out(spark, "sensor_data_curated", out_dir)
    csv_rows = csv_drops.csv_drop_rows(drops_table(spark, data_dir)).drop("path")
    rows = sensor_table(spark, data_dir).unionByName(csv_rows)
    curation.without_identity(rows).write.mode("overwrite").parquet(f"{out}/quarantined")
    curated = curation.one_row_per_sample(rows)
    write_partitioned(curated, f"{out}/samples")
    return read_partitioned(spark, f"{out}/samples", curated.schema)


def table_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the telemetry table with the CSV exports, run by run.

    Export rows of samples that never reached the table go to ``missing_samples``.
    """
    out = _out(spark, "table_reconciliation", out_dir)
    exports = csv_drop_ingest(spark, data_dir, f"{out}/exports")
    samples = reconciliation.compare_samples(sensor_table(spark, data_dir), exports)
    write_partitioned(reconciliation.missing_rows(samples, exports), f"{out}/missing_samples")
    return reconciliation.reconcile_runs(samples)


def new_signal_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the readings of unknown sensors, one folder per signal; their files keep the exact name."""
    out = _out(spark, "new_signals", out_dir)
    rows = new_signals.new_signal_rows(drops_table(spark, data_dir))
    write_partitioned(rows.withColumn("slice", F.col("signal")), out, by="slice")
    return read_partitioned(spark, out, rows.schema)


def csv_ingest_validation(spark, data_dir): return csv_drops.csv_ingest_validation(drops_table(spark, data_dir))
def drop_file_versions(spark, data_dir): return csv_drops.drop_file_versions(drops_table(spark, data_dir))
def csv_schema_report(spark, data_dir): return csv_drops.csv_schema_report(drops_table(spark, data_dir))
def csv_bad_timestamps(spark, data_dir): return csv_drops.csv_bad_timestamps(drops_table(spark, data_dir))
def group_folder_names(spark, data_dir): return signal_groups.group_folder_names(groups_table(spark, data_dir))
def keyword_group_membership(spark, data_dir): return signal_groups.keyword_group_membership(groups_table(spark, data_dir))


def split_by_signal(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-signal slices written as one folder per signal (``signal=<name>``)."""
    out = _out(spark, "split_by_signal", out_dir)
    write_partitioned(split.split_by_signal(sensor_table(spark, data_dir)), out, by="signal")
    return read_partitioned(spark, out, SIGNAL_SLICE_SCHEMA)


def _split_groups(spark, data_dir, membership: DataFrame, job: str, out_dir) -> DataFrame:
    out = _out(spark, job, out_dir)
    groups = signal_groups.collect_groups(membership)
    rows = split.split_by_groups(sensor_table(spark, data_dir), groups)
    write_partitioned(rows, out, by="folder")
    return read_partitioned(spark, out, GROUP_SLICE_SCHEMA)


def split_by_group(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Slices per exact column group, one folder per group (``folder=<name>``)."""
    membership = signal_groups.exact_membership(groups_table(spark, data_dir))
    return _split_groups(spark, data_dir, membership, "split_by_group", out_dir)


def split_by_keyword_group(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Slices per keyword column group, one folder per group."""
    membership = signal_groups.keyword_group_membership(groups_table(spark, data_dir))
    return _split_groups(spark, data_dir, membership, "split_by_keyword_group", out_dir)


def humidity_clean_slice(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the humidity slice (ids + in-range readings) and return it."""
    out = _out(spark, "humidity_slice", out_dir)
    write_partitioned(humidity.humidity_clean_slice(sensor_table(spark, data_dir)), out)
    return read_partitioned(spark, out, HUMIDITY_SLICE_SCHEMA)


def humidity_anomaly_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole humidity health job.

    Writes the humidity slice, computes summary, sustained breaches, rapid
    rises and rolling elevation from the written slice, writes each result
    table, and returns the per-run report built from the written results.
    """
    out = _out(spark, "humidity_report", out_dir)
    slice_df = humidity_clean_slice(spark, data_dir, f"{out}/humidity_slice")
    parts = {
        "summary": humidity.humidity_summary(slice_df),
        "streaks": humidity.humidity_sustained_breaches(slice_df),
        "rises": humidity.humidity_rapid_rises(slice_df),
        "elevation": humidity.humidity_rolling_elevation(slice_df),
    }
    written = {}
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        written[name] = spark.read.schema(df.schema).parquet(f"{out}/{name}")
    return humidity.humidity_anomaly_report(slice_df, parts=written)


def csv_plain_convert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert each current CSV file to Parquet with types inferred from its text."""
    from fathomkit.sources.plain_csv import convert_plain

    return convert_plain(drops_table(spark, data_dir), _out(spark, "csv_plain", out_dir))
