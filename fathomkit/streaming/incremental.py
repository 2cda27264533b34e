"""Per-run metrics and event alerts kept up to date as telemetry arrives.

Each micro-batch recomputes the days it touches, from all their samples received
so far and the few earlier ones these look back on (see ``block_store``). Order-
dependent results stay exact when samples arrive late or out of order, a replayed
batch is harmless, and a long history doesn't slow later batches down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathomkit.functions.sequencing import Sequencing
from fathomkit.operators import depth, humidity, motion, power
from fathomkit.session import checkpoint_root, new_work_dir
from fathomkit.streaming.block_store import DAY_MICROS, BlockStore, Samples
from fathomkit.streaming.files import read_telemetry_stream
from fathomkit.streaming.run_table import read_table, upsert_by_run

METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("samples", T.LongType()),
    T.StructField("last_timestamp", T.TimestampType()), T.StructField("energy_wh", T.DoubleType()),
    T.StructField("max_depth_m", T.DoubleType())])
METRIC_PARTS = "samples long, last_timestamp timestamp, max_depth_m double, energy_ws double"
METRIC_KINDS = {"rows": Samples(lambda rows: rows, 0), "depth": Samples(depth.depth_rows, 1), "energy": Samples(power.battery_rows, 1)}
EVENT_KINDS = {"voltage_sag": Samples(power.battery_rows, 10), "motion_anomaly": Samples(motion.imu_rows, motion.FRAME_ROWS_BEFORE),
               "humidity_rise": Samples(humidity.humidity_clean_slice, 1)}
RUN_BUCKETS = 256


def run_metrics(rows: DataFrame) -> DataFrame:
    """samples, last timestamp, energy and max depth per run of ``rows``."""
    base = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("samples"),
                                      F.max("timestamp_utc").alias("last_timestamp"))
    energy = power.energy_per_run(rows)
    dive = depth.depth_run_summary(rows).select("run_id", "max_depth_m")
    return (base.join(energy, on="run_id", how="left").join(dive, on="run_id", how="left")
            .select(*METRICS_SCHEMA.fieldNames()))


def run_events(rows: DataFrame, cfg: Sequencing | None = None) -> DataFrame:
    """Sag, motion and humidity-rise events of ``rows`` (run, kind, time, seq)."""
    sags = power.voltage_sag_events(rows, cfg=cfg).select("run_id", F.lit("voltage_sag").alias("kind"), "timestamp_utc", "seq")
    moves = motion.motion_anomalies(rows, cfg=cfg).select("run_id", F.lit("motion_anomaly").alias("kind"), "timestamp_utc", "seq")
    rises = _rises_with_seq(rows, cfg)
    return sags.unionByName(moves).unionByName(rises)


def _rises_with_seq(rows: DataFrame, cfg: Sequencing | None) -> DataFrame:
    rises = humidity.rapid_rise_rows(humidity.humidity_clean_slice(rows), cfg=cfg)
    return rises.select("run_id", F.lit("humidity_rise").alias("kind"), "timestamp_utc", "seq")


class Metrics:
    """A table with one row per run, whose days are computed one by one."""

    def __init__(self, spark: SparkSession, work: str, block_micros: int = DAY_MICROS):
        self.spark, self.work = spark, work
        self.store = BlockStore(spark, f"{work}/blocks", METRIC_KINDS, METRIC_PARTS, block_micros)

    def _days(self, rows: DataFrame, earlier: DataFrame, cfg: Sequencing) -> DataFrame:
        def of(kind: str, samples: DataFrame, *values) -> DataFrame:
            return self.store.in_blocks(samples).groupBy("run_id", F.lit(kind).alias("kind"), "block").agg(*values)

        used = power.battery_intervals(rows, cfg).where(F.col("delta_seconds").isNotNull())
        return (of("rows", rows, F.count(F.lit(1)).alias("samples"), F.max("timestamp_utc").alias("last_timestamp"))
                .unionByName(of("depth", depth.run_phase_segments(rows, cfg=cfg), F.max("depth_m").alias("max_depth_m")), allowMissingColumns=True)
                .unionByName(of("energy", used, F.sum(F.col("power_w") * F.col("delta_seconds")).alias("energy_ws")), allowMissingColumns=True))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(self.spark)
        touched = self.store.process(batch, batch_id, self._days).select("run_id").distinct()
        runs = self.store.results().join(touched, "run_id", "left_semi").groupBy("run_id").agg(
            F.sum("samples").alias("samples"), F.max("last_timestamp").alias("last_timestamp"),
            (F.sum("energy_ws") / F.lit(3600.0)).alias("energy_wh"), F.max("max_depth_m").alias("max_depth_m"))
        upsert_by_run(self.spark, f"{self.work}/metrics", METRICS_SCHEMA, touched, runs, RUN_BUCKETS)


class Alerts:
    """Events of all kinds; each keeps the batch that first raised it."""

    def __init__(self, spark: SparkSession, work: str, block_micros: int = DAY_MICROS):
        self.spark, self.work = spark, work
        self.store = BlockStore(spark, f"{work}/blocks", EVENT_KINDS, "timestamp_utc timestamp, seq long, first_batch long", block_micros)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def events(rows: DataFrame, earlier: DataFrame, cfg: Sequencing) -> DataFrame:
            keys = ["run_id", "kind", "timestamp_utc", "seq"]
            found = self.store.in_blocks(run_events(rows, cfg))
            seen = earlier.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min("first_batch").alias("first_batch"))
            return found.join(seen, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left").select(
                *keys, "block", F.coalesce("first_batch", F.lit(batch_id).cast("long")).alias("first_batch"))

        checkpoint_root(self.spark)
        self.store.process(batch, batch_id, events)


def _start(spark, job: Metrics | Alerts, source: str, max_files, available_now):
    writer = (read_telemetry_stream(spark, source, max_files).writeStream
              .option("checkpointLocation", f"{job.work}/checkpoint").foreachBatch(job.process))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_run_metrics(spark: SparkSession, source: str, work: str, max_files: int | None = None,
                      available_now: bool = True, block_micros: int = DAY_MICROS):
    return _start(spark, Metrics(spark, work, block_micros), source, max_files, available_now)


def start_event_alerts(spark: SparkSession, source: str, work: str, max_files: int | None = None,
                       available_now: bool = True, block_micros: int = DAY_MICROS):
    return _start(spark, Alerts(spark, work, block_micros), source, max_files, available_now)


def read_metrics(spark: SparkSession, work: str) -> DataFrame:
    return read_table(spark, f"{work}/metrics", METRICS_SCHEMA)


def read_alerts(spark: SparkSession, work: str) -> DataFrame:
    return Alerts(spark, work).store.results().select("run_id", "kind", "timestamp_utc")


def run_metrics_incremental(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the data folder's telemetry until caught up; return the metrics table."""
    work = work or new_work_dir(spark, "run_metrics")
    q = start_run_metrics(spark, f"{data_dir.rstrip('/')}/telemetry.parquet", work)
    q.awaitTermination()
    return read_metrics(spark, work)


def event_alerts_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the data folder's telemetry until caught up; return the alerts."""
    work = work or new_work_dir(spark, "event_alerts")
    q = start_event_alerts(spark, f"{data_dir.rstrip('/')}/telemetry.parquet", work)
    q.awaitTermination()
    return read_alerts(spark, work)
