"""The fleet's dive log: every single dive with its depth and energy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathomkit.functions.as_of import last_known
from fathomkit.functions.sequencing import Sequencing, chunk_window, drop_halo, running_sum, sequence
from fathomkit.operators.depth import SURFACE_DEPTH_M
from fathomkit.operators.power import battery_rows
from fathomkit.session import computed_once


def single_dives(sensor: DataFrame, surface: float = SURFACE_DEPTH_M, cfg: Sequencing | None = None) -> DataFrame:
    """Maximal stretches of consecutive depth samples below ``surface``, numbered per run.

    Samples are ordered by time, counter and depth. A single sample is enough, and
    dives cut off by the start or end of the log count.
    """
    rows = sensor.where(F.col("depth_m").isNotNull() & F.col("timestamp_utc").isNotNull()).select(
        "run_id", "timestamp_utc", "seq", "depth_m")
    below = F.col("depth_m") > F.lit(float(surface))
    # Rounding down keeps the order; what it makes equal is ordered by the depth itself.
    s = sequence(rows, lookback=1, cfg=cfg, tie=F.floor(F.col("depth_m") * 1e9))
    w = chunk_window(within=("depth_m",))
    starts = (below & ~F.coalesce(F.lag(below).over(w), F.lit(False))).cast("long")
    marked = lambda part: drop_halo(part.withColumn("_starts", starts))
    s = running_sum(marked(s), F.col("_starts"), "dive_number", within=("depth_m",), longer=marked(s.where("_cut")))
    return s.where(below).groupBy("run_id", F.col("dive_number").cast("long").alias("dive_number")).agg(
        F.min("timestamp_utc").alias("started_at"), F.max("timestamp_utc").alias("ended_at"),
        ((F.max("_t") - F.min("_t")) / F.lit(1_000_000.0)).alias("duration_seconds"),
        F.count(F.lit(1)).alias("samples"), F.max("depth_m").alias("max_depth_m"), F.avg("depth_m").alias("avg_depth_m"))


def dive_energy(dives: DataFrame, sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """``run_id, dive_number, energy_wh`` over the battery intervals that end within each dive.

    Dives of a run follow one another and share at most an instant. So a battery
    sample lies in the last dive that started before it, unless that has ended, and
    in every dive that starts with it. Battery samples are put in order once, together
    with the moments at which dives start.
    """
    starts = dives.groupBy("run_id", F.col("started_at").alias("timestamp_utc")).agg(
        F.collect_list("dive_number").alias("starting"), F.max("dive_number").alias("dive_number"),
        F.max_by("ended_at", "dive_number").alias("ended_at"))
    in_order = Window.partitionBy("run_id").orderBy("timestamp_utc")
    lasting = F.when(F.lag("ended_at").over(in_order) >= F.col("timestamp_utc"), F.array(F.lag("dive_number").over(in_order)))
    starts = starts.select("run_id", "timestamp_utc", F.lit(-2**63).cast("long").alias("seq"), F.struct(
        F.col("timestamp_utc").alias("started_at"), "ended_at", F.array("dive_number").alias("later"),
        F.concat("starting", F.coalesce(lasting, F.array().cast("array<long>"))).alias("at_start")).alias("_dive"))
    samples = battery_rows(sensor).where("timestamp_utc IS NOT NULL").select(
        "run_id", "timestamp_utc", "seq", (F.col("battery_voltage_v") * F.col("battery_current_a")).alias("power_w"))
    ordered = sequence(samples.unionByName(starts, allowMissingColumns=True), cfg=cfg, tie=F.xxhash64("power_w"))
    ordered = ordered.withColumn("_sampled", F.when(F.col("power_w").isNotNull(), F.col("_t")))
    known = last_known(ordered, ["_dive", "_sampled"], before=("_sampled",)).where("power_w IS NOT NULL AND _sampled IS NOT NULL")
    within = F.when(F.col("timestamp_utc") == F.col("_dive.started_at"), F.col("_dive.at_start")).when(
        F.col("timestamp_utc") <= F.col("_dive.ended_at"), F.col("_dive.later"))
    used = known.select("run_id", (F.col("power_w") * ((F.col("_t") - F.col("_sampled")) / F.lit(1_000_000.0))).alias("ws"),
                        F.explode(within).alias("dive_number"))
    return used.groupBy("run_id", "dive_number").agg((F.sum("ws") / F.lit(3600.0)).alias("energy_wh"))


def dive_log(sensor: DataFrame, surface: float = SURFACE_DEPTH_M, cfg: Sequencing | None = None) -> DataFrame:
    """One row per dive: times, samples, depths and energy (NULL without battery samples)."""
    dives = computed_once(single_dives(sensor, surface, cfg))
    return dives.join(dive_energy(dives, sensor, cfg), ["run_id", "dive_number"], "left")
