"""Tables with rows per run that streaming jobs update run by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathomkit.streaming.files import path_exists, spread_folders


def upsert_by_run(spark: SparkSession, table: str, schema: T.StructType, touched: DataFrame,
                  fresh: DataFrame, buckets: int) -> None:
    """Replace the rows of touched runs in a run-bucketed table.

    The table is partitioned by a hash bucket of run_id; only buckets holding
    touched runs are rewritten (dynamic partition overwrite) after a reliable
    checkpoint of the merged rows.
    """
    bucket = F.pmod(F.xxhash64("run_id"), F.lit(buckets)).cast("int")
    fresh = fresh.withColumn("_bucket", bucket)
    touched_b = touched.withColumn("_bucket", bucket)
    if path_exists(spark, table):
        old = (spark.read.schema(T.StructType(schema.fields + [T.StructField("_bucket", T.IntegerType())]))
               .parquet(table)
               .join(touched_b.select("_bucket").distinct(), on="_bucket", how="left_semi")
               .join(touched, on="run_id", how="left_anti"))
        merged = old.unionByName(fresh)
    else:
        merged = fresh
    merged = merged.checkpoint()
    spread_folders(merged, "_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(table)


def read_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())
