"""A catalog table over a folder, and the dashboard views stored over it as SQL text.

``store_dashboard`` creates both in a database. The catalog keeps them for other
sessions and tools (with a persistent metastore), and as text the views are planned
anew whenever they are read: rows appended to the table show up without storing
anything again.

The windows of the views look back over a run's samples in order. So that a long
run isn't sorted by one task, the SQL cuts runs into chunks of whole hours and
copies the few hours a later chunk looks back on; an hour of one run stays whole.
Only runs of several chunks are in the table of chunks, so samples look theirs up
where they are read and move once. Every view counts the samples of all signals and
cuts runs at the same hours, so a query over several views counts them once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathomkit.functions.sequencing import DEFAULT_SEQUENCING, LAST, NULL_BUCKET, Sequencing
from fathomkit.plans.tables import drops_table, sensor_table
from fathomkit.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA
from fathomkit.session import new_work_dir
from fathomkit.sources.csv_drops import csv_drop_rows

TABLE = "sensor_data"

ORDERED_ROWS = """
WITH samples AS (
  SELECT *, coalesce(floor(unix_micros(timestamp_utc) / {hour}), {untimed} + floor(coalesce(seq, {last}) / {counters})) AS bucket
  FROM {table}),
source AS (SELECT run_id, timestamp_utc, seq, {columns}, bucket FROM samples WHERE {where}),
counts AS (
  SELECT run_id, bucket, count_if({battery}) AS battery, count_if({depth}) AS depth, count_if({motion}) AS motion
  FROM samples GROUP BY run_id, bucket),
starts AS (
  SELECT run_id, bucket, {signal} AS n, coalesce(sum({signal}) OVER earlier, 0) AS start,
         coalesce(sum(greatest(battery, depth, motion)) OVER earlier, 0) div {chunk} AS own
  FROM counts WINDOW earlier AS (PARTITION BY run_id ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
later AS (
  SELECT *, max(own) OVER (PARTITION BY run_id) AS last_chunk,
         collect_list(struct(start AS start, own AS chunk)) OVER (
           PARTITION BY run_id ORDER BY bucket ROWS BETWEEN 1 FOLLOWING AND {lookback} FOLLOWING) AS ahead
  FROM starts WHERE n > 0),
places AS (
  SELECT run_id AS of_run, bucket AS of_bucket, concat(array(struct(own AS chunk, false AS halo)), transform(
           array_distinct(transform(filter(ahead, x -> x.chunk != own AND x.start < start + n + {lookback}), x -> x.chunk)),
           c -> struct(c AS chunk, true AS halo))) AS targets
  FROM later WHERE last_chunk > 0),
placed AS (
  SELECT /*+ BROADCAST(places) */ source.*, explode(coalesce(targets, array(struct(0L AS chunk, false AS halo)))) AS place
  FROM source LEFT JOIN places ON run_id <=> of_run AND bucket = of_bucket),
moved AS (SELECT run_id, timestamp_utc, seq, {columns}, place.chunk AS chunk, place.halo AS halo FROM placed DISTRIBUTE BY run_id, chunk),
ordered AS (
  SELECT *, unix_micros(timestamp_utc) AS t, coalesce(unix_micros(timestamp_utc), {last}) AS k1, coalesce(seq, {last}) AS k2,
         xxhash64({columns}) AS k3
  FROM moved)
"""

# The columns of each kind of sample, and which rows are one.
SIGNALS = {
    "battery": ("battery_voltage_v, battery_current_a", "battery_voltage_v IS NOT NULL AND battery_current_a IS NOT NULL"),
    "depth": ("depth_m", "depth_m IS NOT NULL"),
    "motion": ("imu_ax_mps2, imu_ay_mps2, imu_az_mps2", "imu_ax_mps2 IS NOT NULL AND imu_ay_mps2 IS NOT NULL AND imu_az_mps2 IS NOT NULL"),
}
IN_ORDER = "PARTITION BY run_id, chunk ORDER BY k1, k2, k3"

ENERGY_PER_RUN = f"""
SELECT run_id, sum(battery_voltage_v * battery_current_a * delta) / 3600 AS energy_wh
FROM (SELECT *, (t - lag(t) OVER ({IN_ORDER})) / 1e6D AS delta FROM ordered)
WHERE NOT halo AND delta IS NOT NULL GROUP BY run_id"""

VOLTAGE_SAG_EVENTS = f"""
SELECT run_id, timestamp_utc, seq, battery_voltage_v, battery_current_a, baseline_voltage_v, baseline_current_a,
       battery_voltage_v - baseline_voltage_v AS delta_voltage, battery_current_a - baseline_current_a AS delta_current
FROM (SELECT *, avg(battery_voltage_v) OVER before AS baseline_voltage_v, avg(battery_current_a) OVER before AS baseline_current_a
      FROM ordered WINDOW before AS ({IN_ORDER} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
WHERE NOT halo AND battery_voltage_v - baseline_voltage_v <= -0.45D AND battery_current_a - baseline_current_a >= 8D"""

RATES = f""",
moves AS (
  SELECT run_id, timestamp_utc, seq, depth_m, (t - before) / 1e6D AS delta_seconds,
         (depth_m - depth_before) / nullif((t - before) / 1e6D, 0D) AS vertical_rate_mps
  FROM (SELECT *, lag(t) OVER ({IN_ORDER}) AS before, lag(depth_m) OVER ({IN_ORDER}) AS depth_before FROM ordered)
  WHERE NOT halo AND before IS NOT NULL)"""

RUN_PHASE_SEGMENTS = f"""{RATES}
SELECT *, CASE WHEN depth_m <= 0.25D THEN 'surface' WHEN vertical_rate_mps >= 0.03D THEN 'descending'
               WHEN vertical_rate_mps <= -0.03D THEN 'ascending' ELSE 'holding_depth' END AS phase
FROM moves"""

DEPTH_RUN_SUMMARY = f"""{RATES},
deepest AS (SELECT run_id AS of_run, max(depth_m) AS deepest_m FROM moves GROUP BY run_id)
SELECT run_id, max(depth_m) AS max_depth_m, avg(depth_m) AS avg_depth_m,
       avg(CASE WHEN vertical_rate_mps > 0 THEN vertical_rate_mps END) AS avg_descent_rate_mps,
       avg(CASE WHEN vertical_rate_mps < 0 THEN vertical_rate_mps END) AS avg_ascent_rate_mps,
       sum(CASE WHEN depth_m >= 0.9D * deepest_m THEN delta_seconds END) AS time_at_depth_seconds
FROM moves LEFT JOIN deepest ON run_id <=> of_run GROUP BY run_id"""

SCORES = f""",
scores AS (
  SELECT run_id, timestamp_utc, seq, accel_mag, rolling_mean, rolling_std,
         CASE WHEN rolling_std > 0 THEN (accel_mag - rolling_mean) / rolling_std ELSE 0D END AS z_score
  FROM (SELECT *, avg(accel_mag) OVER recent AS rolling_mean, stddev_samp(accel_mag) OVER recent AS rolling_std
        FROM (SELECT *, sqrt(imu_ax_mps2 * imu_ax_mps2 + imu_ay_mps2 * imu_ay_mps2 + imu_az_mps2 * imu_az_mps2) AS accel_mag FROM ordered)
        WINDOW recent AS ({IN_ORDER} ROWS BETWEEN 10 PRECEDING AND CURRENT ROW))
  WHERE NOT halo)"""

MOTION_ANOMALIES = f"{SCORES}\nSELECT * FROM scores WHERE abs(z_score) >= 3D"

MOTION_ZSCORE_SUMMARY = f"""{SCORES}
SELECT run_id, rows_seen, max_abs_z_score, avg_abs_z_score, p[0] AS p95_abs_z_score, p[1] AS p99_abs_z_score
FROM (SELECT run_id, count(*) AS rows_seen, max(abs(z_score)) AS max_abs_z_score, avg(abs(z_score)) AS avg_abs_z_score,
             percentile_approx(abs(z_score), array(0.95D, 0.99D), 10000) AS p
      FROM scores GROUP BY run_id)"""

# How many samples the views of a signal look back on. One number for all of them lets them share the ordered samples.
LOOKBACK = {"battery": 10, "depth": 1, "motion": 10}
# View name: its signal, and its query over the ordered samples.
DASHBOARD = {
    "energy_per_run": ("battery", ENERGY_PER_RUN),
    "depth_run_summary": ("depth", DEPTH_RUN_SUMMARY),
    "voltage_sag_events": ("battery", VOLTAGE_SAG_EVENTS),
    "motion_anomalies": ("motion", MOTION_ANOMALIES),
    "motion_zscore_summary": ("motion", MOTION_ZSCORE_SUMMARY),
    "run_phase_segments": ("depth", RUN_PHASE_SEGMENTS),
}


def view_sql(name: str, table: str, cfg: Sequencing = DEFAULT_SEQUENCING) -> str:
    """The text of a dashboard view over ``table``."""
    signal, query = DASHBOARD[name]
    columns, where = SIGNALS[signal]
    present = {s: condition for s, (_, condition) in SIGNALS.items()}
    return ORDERED_ROWS.format(signal=signal, columns=columns, where=where, table=table, lookback=LOOKBACK[signal], last=LAST,
                               untimed=NULL_BUCKET, hour=cfg.time_bucket_micros, counters=cfg.seq_bucket, chunk=cfg.chunk_rows,
                               **present).rstrip() + query


def store_dashboard(spark: SparkSession, database: str, folder: str, cfg: Sequencing = DEFAULT_SEQUENCING) -> None:
    """Create table ``sensor_data`` over the Parquet files of ``folder``, and the dashboard views over it.

    The folder may be empty or hold rows already, in the canonical columns.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CANONICAL_SCHEMA)
    spark.sql(f"CREATE TABLE `{database}`.{TABLE} ({columns}) USING parquet LOCATION '{folder}'")
    for name in DASHBOARD:
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS {view_sql(name, f'`{database}`.{TABLE}', cfg)}")


def append_samples(rows: DataFrame, database: str) -> None:
    """Append canonical rows to the database's ``sensor_data``."""
    rows.select(*CANONICAL_COLUMNS).write.insertInto(f"`{database}`.{TABLE}")


def read_dashboard(spark: SparkSession, database: str) -> DataFrame:
    """One row per run that any stored view returns: energy, depth, motion, and numbers of events and phase samples."""
    values = {"energy_per_run": "energy_wh", "depth_run_summary": "max_depth_m", "motion_zscore_summary": "max_abs_z_score"}
    counts = {"voltage_sag_events": "sag_events", "motion_anomalies": "motion_anomalies", "run_phase_segments": "phase_samples"}
    parts = []
    for view in DASHBOARD:
        rows = spark.table(f"`{database}`.{view}")
        of_view = [(F.col(c) if v == view else F.lit(None).cast("double")).alias(c) for v, c in values.items()]
        parts.append(rows.select("run_id", *of_view, *[F.lit(int(v == view)).cast("long").alias(c) for v, c in counts.items()]))
    return reduce(DataFrame.unionByName, parts).groupBy("run_id").agg(
        *[F.max(c).alias(c) for c in values.values()], *[F.sum(c).alias(c) for c in counts.values()])


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store table and views over the telemetry, append the rows of the dropped CSV files, and read the views."""
    folder = new_work_dir(spark, TABLE)
    database = folder.rpartition("/")[2].replace("-", "_")
    store_dashboard(spark, database, folder)
    append_samples(sensor_table(spark, data_dir), database)
    append_samples(csv_drop_rows(drops_table(spark, data_dir)), database)
    return read_dashboard(spark, database)
