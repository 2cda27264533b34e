"""DuckDB reference SQL for the data quality and catalog queries."""

from fathomkit.operators.sql_common import SEQ_ORDER

SIGNALS = ["battery_voltage_v", "battery_current_a", "depth_m", "humidity_pct",
           "imu_ax_mps2", "imu_ay_mps2", "imu_az_mps2"]

SEQUENCE_QUALITY_SQL = f"""
WITH base AS (
  SELECT run_id, count(*) AS samples, count(DISTINCT seq) AS distinct_seq,
         max(seq) - min(seq) + 1 - count(DISTINCT seq) AS missing_seq,
         count(*) - count(DISTINCT seq) AS duplicate_seq_rows,
         count(*) FILTER (WHERE timestamp_utc IS NULL) AS null_timestamps
  FROM telemetry GROUP BY run_id),
o AS (SELECT run_id, timestamp_utc, lag(timestamp_utc) OVER ({SEQ_ORDER}) AS pt FROM telemetry),
rv AS (SELECT run_id, count(*) AS n FROM o WHERE timestamp_utc < pt GROUP BY run_id)
SELECT base.*, coalesce(rv.n, 0) AS time_reversals FROM base LEFT JOIN rv ON base.run_id = rv.run_id
"""

SEQ_GAPS_SQL = """
WITH d AS (SELECT DISTINCT run_id, seq FROM telemetry WHERE seq IS NOT NULL),
l AS (SELECT run_id, seq, lag(seq) OVER (PARTITION BY run_id ORDER BY seq) AS p FROM d)
SELECT run_id, p + 1 AS gap_start, seq - 1 AS gap_end, seq - p - 1 AS missing FROM l WHERE seq - p > 1
"""

TIME_REVERSALS_SQL = f"""
WITH o AS (SELECT run_id, seq, timestamp_utc, lag(seq) OVER ({SEQ_ORDER}) AS prev_seq,
                  lag(timestamp_utc) OVER ({SEQ_ORDER}) AS prev_timestamp FROM telemetry)
SELECT run_id, seq, timestamp_utc, prev_seq, prev_timestamp,
       (epoch_us(prev_timestamp) - epoch_us(timestamp_utc)) / 1e6 AS back_seconds
FROM o WHERE timestamp_utc < prev_timestamp
"""

_COPY_KEY = " || '|' || ".join(
    f"coalesce(CAST({c} AS VARCHAR), '~')" for c in ["timestamp_utc"] + SIGNALS)
DUPLICATE_SAMPLES_SQL = f"""
SELECT run_id, seq, count(*) AS copies, count(DISTINCT timestamp_utc) AS distinct_timestamps,
       count(DISTINCT {_COPY_KEY}) = 1 AS identical
FROM telemetry GROUP BY run_id, seq HAVING count(*) > 1
"""

SIGNAL_COVERAGE_SQL = """
SELECT run_id, count(*) AS samples, count(battery_voltage_v) AS voltage, count(battery_current_a) AS current,
       count(depth_m) AS depth, count(humidity_pct) AS humidity,
       count(*) FILTER (WHERE imu_ax_mps2 IS NOT NULL AND imu_ay_mps2 IS NOT NULL AND imu_az_mps2 IS NOT NULL) AS imu
FROM telemetry GROUP BY run_id
"""

RUN_CATALOG_SQL = """
SELECT run_id, count(*) AS samples, min(timestamp_utc) AS first_timestamp, max(timestamp_utc) AS last_timestamp,
       (epoch_us(max(timestamp_utc)) - epoch_us(min(timestamp_utc))) / 1e6 AS duration_seconds,
       count(*) FILTER (WHERE timestamp_utc IS NULL) AS null_timestamps
FROM telemetry GROUP BY run_id
"""

TABLE_VALIDATION_SQL = """
SELECT count(*) AS row_count, count(DISTINCT run_id) AS run_count,
       count(*) FILTER (WHERE timestamp_utc IS NULL) AS null_timestamps FROM telemetry
"""

SIGNAL_STATS_PER_RUN_SQL = "\nUNION ALL\n".join(
    f"""SELECT run_id, '{c}' AS signal, count({c}) AS readings, min({c}) AS min_value, max({c}) AS max_value,
       avg({c}) AS mean_value FROM telemetry WHERE {c} IS NOT NULL GROUP BY run_id""" for c in SIGNALS)

SIGNAL_SLICE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT run_id, '{c}' AS signal, count(*) AS rows FROM telemetry WHERE {c} IS NOT NULL GROUP BY run_id"
    for c in SIGNALS)
