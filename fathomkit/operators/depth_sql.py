"""DuckDB reference SQL for the dive profile analyses."""

from fathomkit.operators.sql_common import MICROS, RUN_ORDER


def _segments(source: str) -> str:
    """Rows with an interval to the previous row, rate and phase."""
    return f"""
WITH r AS (
  SELECT *, row_number() OVER ({RUN_ORDER}) AS rn,
         lag({MICROS}) OVER ({RUN_ORDER}) AS pt, lag(depth_m) OVER ({RUN_ORDER}) AS pd
  FROM ({source})),
seg AS (
  SELECT *, ({MICROS} - pt) / 1e6 AS delta_seconds,
         (depth_m - pd) / nullif(({MICROS} - pt) / 1e6, 0) AS vertical_rate_mps
  FROM r WHERE pt IS NOT NULL)
SELECT *, CASE WHEN depth_m <= 0.25e0 THEN 'surface'
               WHEN vertical_rate_mps >= 0.03e0 THEN 'descending'
               WHEN vertical_rate_mps <= -0.03e0 THEN 'ascending'
               ELSE 'holding_depth' END AS phase
FROM seg
"""


DEPTH_ROWS = "SELECT * FROM telemetry WHERE depth_m IS NOT NULL"
PHASE_ROWS = _segments(DEPTH_ROWS)

RUN_PHASE_SEGMENTS_SQL = f"""
SELECT run_id, timestamp_utc, seq, depth_m, delta_seconds, vertical_rate_mps, phase FROM ({PHASE_ROWS})
"""


def _summary(segments: str) -> str:
    return f"""
WITH s AS ({segments}),
mx AS (SELECT run_id, max(depth_m) AS m FROM s GROUP BY run_id)
SELECT s.run_id, max(depth_m) AS max_depth_m, avg(depth_m) AS avg_depth_m,
       avg(CASE WHEN vertical_rate_mps > 0 THEN vertical_rate_mps END) AS avg_descent_rate_mps,
       avg(CASE WHEN vertical_rate_mps < 0 THEN vertical_rate_mps END) AS avg_ascent_rate_mps,
       sum(CASE WHEN depth_m >= 0.9e0 * mx.m THEN delta_seconds END) AS time_at_depth_seconds
FROM s JOIN mx ON s.run_id = mx.run_id GROUP BY s.run_id
"""


DEPTH_RUN_SUMMARY_SQL = _summary(PHASE_ROWS)
DEPTH_RUN_SUMMARY_UNFILTERED_SQL = _summary(_segments("SELECT * FROM telemetry"))

PHASE_SUMMARY_SQL = f"""
SELECT run_id, phase, count(*) AS samples, sum(delta_seconds) AS seconds,
       avg(battery_current_a) AS avg_current_a, avg(battery_voltage_v) AS avg_voltage_v,
       sum(battery_voltage_v * battery_current_a * delta_seconds) / 3600e0 AS energy_wh
FROM ({PHASE_ROWS}) GROUP BY run_id, phase
"""

PHASE_INTERVALS_SQL = f"""
WITH l AS ({PHASE_ROWS}),
c AS (SELECT *, CASE WHEN lag(phase) OVER (PARTITION BY run_id ORDER BY rn) = phase THEN 0 ELSE 1 END AS st FROM l),
g AS (SELECT *, sum(st) OVER (PARTITION BY run_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gid
      FROM c)
SELECT run_id, min(phase) AS phase, arg_min_null(timestamp_utc, rn) AS start_timestamp,
       arg_max_null(timestamp_utc, rn) AS end_timestamp, count(*) AS samples, sum(delta_seconds) AS seconds
FROM g GROUP BY run_id, gid
"""

FLEET_MAX_DEPTH_SQL = "SELECT max(depth_m) AS max_depth_m FROM telemetry"

PHASE_ENERGY_SHARE_SQL = f"""
WITH s AS ({PHASE_SUMMARY_SQL})
SELECT run_id, phase, seconds, energy_wh,
       energy_wh / nullif(sum(energy_wh) OVER (PARTITION BY run_id), 0) AS energy_share
FROM s
"""
