"""Readings of sensors that the schema doesn't know yet, found by the headers of dropped files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.schema import REQUIRED_COLUMNS
from fathomkit.sources.csv_drops import file_lines, latest_versions, parse_lines, split_fields

NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def new_signal_rows(drops: DataFrame) -> DataFrame:
    """One row per data line and unknown column with a name and a text in that line.

    ``value`` is the text as a number, NULL if it is none. A name that a header
    holds twice gives a row for each of its fields.
    """
    known = F.array(*[F.lit(c) for c in [*REQUIRED_COLUMNS, "source", ""]])
    lines = file_lines(latest_versions(drops)).where(F.col("is_data") & (F.size(F.array_except("header", known)) > 0))
    fields = F.arrays_zip("header", "values")
    lines = lines.withColumn("values", split_fields(F.col("line"))).withColumn(
        "unknown", F.filter(fields, lambda f: ~F.array_contains(known, f["header"]) & (f["values"] != "")))
    rows = parse_lines(lines, carry=("unknown",)).withColumn("field", F.explode("unknown"))
    text = F.col("field")["values"]
    return rows.select(
        F.col("field")["header"].alias("signal"), "timestamp_utc", "seq", "run_id", "source", text.alias("value_text"),
        F.when(text.rlike(NUMBER), text.try_cast("double")).alias("value"), "path")
