"""Last known values: what a run's readings were at or before a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathomkit.functions.sequencing import Sequencing, chunk_window, order_key, sequence


def last_known(rows: DataFrame, values: list[str], before: tuple[str, ...] = ()) -> DataFrame:
    """Each of ``values`` replaced by the run's last non-NULL one up to the row; for those named in ``before``, the row's own doesn't count.

    ``rows`` are sequenced, without halo rows. What a chunk ends with is carried
    to the later ones by way of a table with one row per chunk of the runs that have
    several, so long runs stay in parts and no row moves again.
    """
    upto = {v: chunk_window().rowsBetween(Window.unboundedPreceding, -1 if v in before else 0) for v in values}
    ends = rows.where("_cut").groupBy("run_id", "_chunk").agg(*[
        F.max_by(v, F.when(F.col(v).isNotNull(), order_key())).alias(v) for v in values])
    earlier = Window.partitionBy("run_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col("run_id").alias("_run"), F.col("_chunk").alias("_part"),
                          *[F.last(v, ignorenulls=True).over(earlier).alias(f"_carried_{v}") for v in values])
    filled = rows.withColumns({v: F.last(v, ignorenulls=True).over(upto[v]) for v in values})
    joined = filled.join(F.broadcast(carried), F.col("run_id").eqNullSafe(F.col("_run")) & (F.col("_chunk") == F.col("_part")), "left")
    return joined.withColumns({v: F.coalesce(v, f"_carried_{v}") for v in values}).drop(
        "_run", "_part", *[f"_carried_{v}" for v in values])


def join_as_of(left: DataFrame, right: DataFrame, before: bool = False, cfg: Sequencing | None = None) -> DataFrame:
    """``left`` rows with the values of the run's latest ``right`` row at or before their time.

    Both have ``run_id`` and ``timestamp_utc``; ``right`` has one row per run and
    time, none of them NULL, and its other columns are added, NULL where the run has
    no earlier row. With ``before``, rows of the same time don't count.
    """
    added = [c for c in right.columns if c not in ("run_id", "timestamp_utc")]
    asked = left.select("run_id", "timestamp_utc", F.lit(-1 if before else 1).cast("long").alias("seq"), F.struct(*left.columns).alias("_row"))
    known = right.select("run_id", "timestamp_utc", F.lit(0).cast("long").alias("seq"), F.struct(*added).alias("_value"))
    ordered = sequence(asked.unionByName(known, allowMissingColumns=True), cfg=cfg)
    return last_known(ordered, ["_value"]).where(F.col("_row").isNotNull()).select("_row.*", *[F.col("_value")[c].alias(c) for c in added])
