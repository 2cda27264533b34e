"""Signals side by side: every sample with the last known value of each signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathomkit.functions.sequencing import Sequencing, sequence
from fathomkit.schema import SIGNAL_COLUMNS


def aligned_samples(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Every timed row with each signal's latest reading at or before its time.

    If several readings share that time, the greatest counter and then the greatest
    value count. ``oldest_value_seconds`` is the age of the oldest value shown.
    Rows move once, to their part of the run. What earlier parts end with, and what
    later ones have for the time a part ends at, comes from a small table.
    """
    timed = sensor.where(F.col("timestamp_utc").isNotNull()).select("run_id", "seq", "timestamp_utc", *SIGNAL_COLUMNS)
    rows = sequence(timed, cfg=cfg)
    reading = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("_t").alias("at"), "seq", F.col(c).alias("value"))) for c in SIGNAL_COLUMNS}
    # The range ends with the last row of the same time, so rows of one time agree.
    upto = Window.partitionBy("run_id", "_chunk").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = rows.select("run_id", "seq", "timestamp_utc", "_t", "_chunk", *[F.max(r).over(upto).alias(c) for c, r in reading.items()])

    # A long run may be cut within a time that very many rows share, so a part's last rows may need readings of later parts.
    first = {c: F.max(F.when(F.col(c).isNotNull(), F.struct((-F.col("_t")).alias("before"), "seq", F.col(c).alias("value")))) for c in SIGNAL_COLUMNS}
    parts = rows.where("_cut").groupBy("run_id", "_chunk").agg(
        F.min("_t").alias("_from"), F.max("_t").alias("_to"), *[F.max(r).alias(c) for c, r in reading.items()],
        *[f.alias(f"_first_{c}") for c, f in first.items()])
    earlier = Window.partitionBy("run_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(F.col("run_id").alias("_run"), F.col("_chunk").alias("_part"), "_to",
                           *[F.max(c).over(earlier).alias(f"_earlier_{c}") for c in SIGNAL_COLUMNS])
    same_time = parts.groupBy(F.col("run_id").alias("_of"), F.col("_from").alias("_at")).agg(*[
        F.max(F.when(F.col(f"_first_{c}.before") == -F.col("_from"),
                     F.struct(F.col("_from").alias("at"), f"_first_{c}.seq", f"_first_{c}.value"))).alias(f"_same_{c}") for c in SIGNAL_COLUMNS])
    carried = carried.join(F.broadcast(same_time), F.col("_run").eqNullSafe(F.col("_of")) & (F.col("_to") == F.col("_at")), "left")
    found = known.join(F.broadcast(carried), F.col("run_id").eqNullSafe(F.col("_run")) & (F.col("_chunk") == F.col("_part")), "left").select(
        "run_id", "seq", "timestamp_utc", "_t",
        *[F.greatest(c, f"_earlier_{c}", F.when(F.col("_t") == F.col("_to"), F.col(f"_same_{c}"))).alias(c) for c in SIGNAL_COLUMNS])
    oldest = F.least(*[F.col(c)["at"] for c in SIGNAL_COLUMNS])
    return found.select("run_id", "seq", "timestamp_utc", *[F.col(c)["value"].alias(c) for c in SIGNAL_COLUMNS],
                        ((F.col("_t") - oldest) / F.lit(1_000_000.0)).alias("oldest_value_seconds"))
