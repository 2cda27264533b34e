"""Plain CSV to Parquet conversion with column types inferred from the text.

Types are inferred per file and column by a distributed aggregation over the
file's cells: a column is bigint if every non-empty cell reads as an
integer, else double, else timestamp, else string. Files sharing the same
(name, type) layout are written together, one Parquet folder per layout,
partitioned by file path.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.schema import parse_utc_timestamp
from fathomkit.session import computed_once, new_work_dir
from fathomkit.sources.csv_drops import file_lines, latest_versions, split_fields, spread_files


def infer_column_types(drops: DataFrame) -> DataFrame:
    """(path, modified_utc, position, column_name, inferred_type) of current files."""
    lines = file_lines(latest_versions(drops)).where("is_data")
    cells = lines.select("path", "modified_utc", "header",
                         F.posexplode(split_fields(F.col("line"))).alias("position", "text"))
    cells = cells.select("path", "modified_utc", "position",
                         F.try_element_at(F.col("header"), (F.col("position") + 1).cast("int")).alias("column_name"),
                         F.when(F.col("text") != "", F.col("text")).alias("text"))
    g = cells.where(F.col("column_name").isNotNull()).groupBy("path", "modified_utc", "position", "column_name").agg(
        F.count("text").alias("_n"),
        F.count(F.col("text").try_cast("bigint")).alias("_long"),
        F.count(F.col("text").try_cast("double")).alias("_double"),
        F.count(parse_utc_timestamp(F.col("text"))).alias("_ts"))
    kind = (F.when(F.col("_n") == 0, "string").when(F.col("_long") == F.col("_n"), "bigint")
            .when(F.col("_double") == F.col("_n"), "double").when(F.col("_ts") == F.col("_n"), "timestamp")
            .otherwise("string"))
    return g.select("path", "modified_utc", F.col("position").cast("long").alias("position"), "column_name",
                    kind.alias("inferred_type"))


def _safe_names(names: list[str]) -> list[str]:
    out, seen = [], set()
    for i, n in enumerate(names):
        s = re.sub(r"[ ,;{}()\n\t=]", "_", n) or f"col{i}"
        base, k = s, 1
        while s in seen:
            k += 1
            s = f"{base}_{k}"
        seen.add(s)
        out.append(s)
    return out


def convert_plain(drops: DataFrame, out: str) -> DataFrame:
    """Write every current file as typed Parquet; returns the inferred column types
    with the folder each file was written to."""
    types = computed_once(infer_column_types(drops))
    layouts = (types.groupBy("path", "modified_utc")
               .agg(F.array_sort(F.collect_list(F.struct("position", "column_name", "inferred_type"))).alias("cols"))
               .withColumn("layout", F.sha2(F.to_json("cols"), 256)))
    distinct = layouts.select("layout", "cols").dropDuplicates(["layout"]).toLocalIterator()
    # The texts are sorted by layout once, so that each layout's job reads only its own files.
    texts = new_work_dir(drops.sparkSession, "csv_texts")
    latest_versions(drops).join(layouts.select("path", "layout"), "path").write.partitionBy("layout").parquet(texts)
    casts = {"bigint": lambda c: c.try_cast("bigint"), "double": lambda c: c.try_cast("double"),
             "timestamp": parse_utc_timestamp, "string": lambda c: c}
    for row in distinct:
        cols = sorted(row["cols"], key=lambda c: c["position"])
        names = _safe_names([c["column_name"] for c in cols])
        fields = split_fields(F.col("line"))
        typed = []
        for c, name in zip(cols, names):
            cell = F.try_element_at(fields, F.lit(int(c["position"]) + 1))
            typed.append(casts[c["inferred_type"]](F.when(cell != "", cell)).alias(name))
        alike = drops.sparkSession.read.schema(drops.schema).parquet(f"{texts}/layout={row['layout']}")
        (file_lines(spread_files(alike)).where("is_data").select("path", *typed)
         .write.mode("overwrite").partitionBy("path").parquet(f"{out}/layout={row['layout'][:16]}"))
    result = types.join(layouts.select("path", "modified_utc", F.concat(F.lit(f"{out}/layout="),
                                                                         F.substring("layout", 1, 16)).alias("folder")),
                        on=["path", "modified_utc"])
    return result
