"""Exact discrete percentiles per group without gathering a group in one task.

``percentile_disc`` buffers every value of a group in one aggregation
buffer. Here the value range is narrowed in stages instead: values are
counted per order-preserving bin (log-scale, a fixed number of bins per
octave), the bin holding the wanted rank is found from cumulative bin
counts, and only that bin's values go on to a finer binning and finally to
exact ranking of its distinct values. Every stage is a distributed
aggregation over small per-(group, bin) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bins per octave for each narrowing stage, coarse to fine. An octave holds
# 2^52 doubles, so the exact ranking after the last stage sees at most 2^24
# distinct values per group and wanted rank.
BIN_LEVELS = (16, 65536, 2**28)
_SHIFT = 1200  # octaves below 1.0 that a double can reach, plus slack


def _monotone_bin(v: Column, per_octave: int) -> Column:
    mag = F.floor(F.log2(F.abs(v)) * F.lit(per_octave)) + F.lit(_SHIFT * per_octave + 1)
    return (F.when(F.isnan(v), F.lit(2**62))
            .when(v > 0, mag)
            .when(v == 0, F.lit(0))
            .otherwise(-mag)).cast("long")


def exact_percentiles(df: DataFrame, key: str, value: str,
                      wanted: dict[str, int]) -> DataFrame:
    """Per ``key``: for each name -> basis points p, the smallest value with
    at least p/10000 of the group's values less than or equal to it.

    NULL values are ignored. Returns ``key`` plus one column per name.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(key).alias("_k"), F.col(value).alias("_v"))
    totals = vals.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    targets = totals.select("_k", F.explode(F.array(*[
        F.struct(F.lit(name).alias("_p"),
                 F.expr(f"(_n * {bp} + 9999) div 10000").alias("_rank"))
        for name, bp in wanted.items()])).alias("_t")).select("_k", "_t._p", "_t._rank")

    # First stage: bins per group; each wanted rank picks the bin holding it.
    cand = vals
    group = ["_k"]
    for per_octave in BIN_LEVELS:
        binned = cand.withColumn("_bin", _monotone_bin(F.col("_v"), per_octave))
        counts = binned.groupBy(*group, "_bin").agg(F.count(F.lit(1)).alias("_c"))
        upto = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
        counts = counts.withColumn("_cum", F.sum("_c").over(upto))
        hit = (counts.join(targets, on=group)
               .where((F.col("_cum") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
               .select("_k", "_p", "_bin", (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_rank")))
        # Later stages rank only the values of the chosen bin, per wanted rank.
        cand = binned.join(hit.select("_k", "_p", "_bin"), on=group + ["_bin"]).select("_k", "_p", "_v")
        targets = hit.select("_k", "_p", "_rank")
        group = ["_k", "_p"]

    distinct = cand.groupBy("_k", "_p", "_v").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy("_k", "_p").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (distinct.withColumn("_cum", F.sum("_c").over(upto))
              .join(targets, on=["_k", "_p"])
              .where((F.col("_cum") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum"))))
    out = ranked.groupBy("_k").pivot("_p", list(wanted)).agg(F.first("_v"))
    return out.withColumnRenamed("_k", key)
