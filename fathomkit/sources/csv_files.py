"""Telemetry CSV files on disk: read a drop folder as file versions.

``read_csv_files`` and ``stream_csv_files`` read each file whole (``wholetext``)
together with its path and modification time, giving the same (path,
modified_utc, content) rows as the drop table.

``csv_to_sensor_rows`` converts files of any size: Spark cuts them into byte
ranges, which many tasks parse. What a range can't know by itself, the file's
header and whether it begins inside a quoted field, comes from a small table with
one row per range. Both ways share the by-name parser, which handles headers in
any column order, blank lines, repeated headers and bad timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathomkit.session import computed_once
from fathomkit.sources import csv_drops


def _as_versions(files: DataFrame) -> DataFrame:
    return files.select(F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_modification_time").alias("modified_utc"),
                        F.col("value").alias("content"))


def read_csv_files(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """File versions (path, modified_utc, content) of the CSV files below ``path``."""
    # text() sets its own defaults for these options, so they go in as keywords
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern)
    return _as_versions(files)


def stream_csv_files(spark: SparkSession, path: str, pattern: str = "*.csv",
                     max_files: int | None = None) -> DataFrame:
    """The same rows as a stream of files arriving below ``path``."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _as_versions(reader.text(path, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern))


def _range_lines(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Physical lines with their file, byte range, place in the range and number of quotes."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern)
    return lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))


def _ranges(lines: DataFrame) -> DataFrame:
    """Per byte range: the file's header line, whether its quotes pair up, and the quotes before the range."""
    per_range = lines.groupBy("path", "range").agg(F.min_by("line", "place").alias("first_line"), F.sum("quotes").alias("n"))
    file = Window.partitionBy("path")
    total = F.sum("n").over(file)
    earlier = F.sum("n").over(file.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    return per_range.select("path", "range", F.min_by("first_line", "range").over(file).alias("header_line"),
                            ((total > 0) & (total % 2 == 0)).alias("quoted"), F.coalesce(earlier, F.lit(0)).alias("quotes_before"))


def _joined_fields(lines: DataFrame) -> DataFrame:
    """Lines of quoted files, those that a quoted field spans put together.

    Only the lines of such fields are grouped; a group is one row of the file.
    """
    within = Window.partitionBy("path", "range").orderBy("place")
    before = F.col("quotes_before") + F.coalesce(F.sum("quotes").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marked = lines.withColumn("continues", before % 2 == 1)
    whole = ~F.col("continues") & (F.col("quotes") % 2 == 0)
    # A field is open from one odd line to the next, so counting the odd lines that open one numbers them.
    opens = ~F.col("continues") & (F.col("quotes") % 2 == 1)
    parts = marked.where(~whole).withColumn("opened", F.sum(opens.cast("long")).over(within))
    per_range = parts.groupBy("path", "range").agg(F.max("opened").alias("n"))
    earlier = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("path", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("opened_before"))
    numbered = parts.join(offsets, ["path", "range"]).withColumn("field", F.col("opened_before") + F.col("opened"))
    ordered = F.array_sort(F.collect_list(F.struct("range", "place", "line")))
    joined = numbered.groupBy("path", "field").agg(ordered.alias("lines"), F.first("header_line").alias("header_line"))
    return marked.where(whole).select("path", "header_line", "line").unionByName(
        joined.select("path", "header_line", F.array_join("lines.line", "\n").alias("line")))


def csv_to_sensor_rows(spark: SparkSession, path: str, drop_empty_rows: bool = False, pattern: str = "*.csv") -> DataFrame:
    """Canonical sensor rows (plus path) of the CSV files below ``path``.

    ``drop_empty_rows`` removes rows that carry no signal value at all.
    """
    lines = _range_lines(spark, path, pattern)
    known = lines.join(computed_once(_ranges(lines)), ["path", "range"])
    plain = known.where(~F.col("quoted")).select("path", "header_line", "line")
    every = plain.unionByName(_joined_fields(known.where("quoted")))
    line, header_line = csv_drops.strip_cr(F.col("line")), csv_drops.strip_cr(F.col("header_line"))
    data = every.select(
        "path", F.lit(None).cast("timestamp").alias("modified_utc"), F.lit(None).cast("long").alias("line_number"),
        line.alias("line"), csv_drops.split_fields(header_line).alias("header"), csv_drops.is_data_line(line, header_line).alias("is_data"))
    rows = csv_drops.parse_lines(data).select(*csv_drops.INGEST_COLUMNS)
    return rows.where(~csv_drops.no_signal(rows)) if drop_empty_rows else rows
