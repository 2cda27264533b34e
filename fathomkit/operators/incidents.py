"""Events of all kinds that occur close together, gathered into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.functions.as_of import join_as_of
from fathomkit.functions.sequencing import Sequencing, delta_seconds, drop_halo, running_sum, sequence
from fathomkit.operators import humidity, motion, power
from fathomkit.session import computed_once

KINDS = ["voltage_sags", "motion_anomalies", "humidity_breaches"]


def timed_events(sensor: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Voltage sags, motion anomalies and the starts of humidity breaches that have a time."""
    breaches = humidity.humidity_sustained_breaches(humidity.humidity_clean_slice(sensor), cfg=cfg)
    found = [power.voltage_sag_events(sensor, cfg=cfg), motion.motion_anomalies(sensor, cfg=cfg),
             breaches.withColumnRenamed("streak_start", "timestamp_utc")]
    first, *others = [f.select("run_id", "timestamp_utc", F.lit(k).cast("long").alias("seq")) for k, f in enumerate(found)]
    for other in others:
        first = first.unionByName(other)
    return first.where(F.col("timestamp_utc").isNotNull())


def incident_report(sensor: DataFrame, gap_seconds: float = 30.0, cfg: Sequencing | None = None) -> DataFrame:
    """Incidents per run: a new one begins where an event is more than ``gap_seconds`` after the one before.

    ``depth_m`` is the last depth known when the incident began, the greatest if
    several readings share that time.
    """
    # Events and incidents are few, but their plans are long and read several times each.
    s = sequence(computed_once(timed_events(sensor, cfg)), lookback=1, cfg=cfg)
    apart = F.coalesce(delta_seconds() > F.lit(float(gap_seconds)), F.lit(True))
    s = running_sum(drop_halo(s.withColumn("_new", apart.cast("long"))), F.col("_new"), "_incident")
    incidents = s.groupBy("run_id", "_incident").agg(
        F.min("timestamp_utc").alias("timestamp_utc"), F.max("timestamp_utc").alias("ended_at"),
        *[F.count_if(F.col("seq") == k).alias(kind) for k, kind in enumerate(KINDS)])
    depths = (sensor.where(F.col("depth_m").isNotNull() & F.col("timestamp_utc").isNotNull())
              .groupBy("run_id", "timestamp_utc").agg(F.max("depth_m").alias("depth_m")))
    return join_as_of(computed_once(incidents), depths, cfg=cfg).select(
        "run_id", F.col("timestamp_utc").alias("started_at"), "ended_at", *KINDS, "depth_m")
