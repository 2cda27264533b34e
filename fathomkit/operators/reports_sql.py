"""DuckDB reference SQL for the dashboard reports."""

from fathomkit.operators.depth_sql import DEPTH_RUN_SUMMARY_SQL
from fathomkit.operators.humidity_sql import HUMIDITY_RAPID_RISES_SQL, HUMIDITY_SUSTAINED_BREACHES_SQL
from fathomkit.operators.motion_sql import MOTION_ANOMALIES_SQL, MOTION_SCORES_SQL
from fathomkit.operators.power_sql import ENERGY_PER_RUN_SQL, VOLTAGE_SAG_EVENTS_SQL

RUN_COLUMNS = """timestamp_utc, seq, run_id, battery_voltage_v, battery_current_a, depth_m, humidity_pct,
       imu_ax_mps2, imu_ay_mps2, imu_az_mps2, source"""

RUN_SAMPLES_SQL = f"SELECT {RUN_COLUMNS} FROM telemetry WHERE run_id = 'sub01-20260201-endurance'"

TELEMETRY_TIME_RANGE_SQL = f"""
SELECT {RUN_COLUMNS} FROM telemetry
WHERE run_id = 'sub01-20260201-endurance'
  AND timestamp_utc >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND timestamp_utc < TIMESTAMPTZ '2026-02-15 00:00:00+00'
"""

EVENTS_PER_RUN_SQL = f"""
WITH e AS (
  SELECT run_id, 1 AS a, 0 AS b, 0 AS c, 0 AS d FROM ({VOLTAGE_SAG_EVENTS_SQL})
  UNION ALL SELECT run_id, 0, 1, 0, 0 FROM ({MOTION_ANOMALIES_SQL})
  UNION ALL SELECT run_id, 0, 0, 1, 0 FROM ({HUMIDITY_SUSTAINED_BREACHES_SQL})
  UNION ALL SELECT run_id, 0, 0, 0, 1 FROM ({HUMIDITY_RAPID_RISES_SQL}))
SELECT run_id, CAST(sum(a) AS BIGINT) AS sag_events, CAST(sum(b) AS BIGINT) AS motion_anomalies,
       CAST(sum(c) AS BIGINT) AS humidity_streaks, CAST(sum(d) AS BIGINT) AS rapid_rises
FROM e GROUP BY run_id
"""

COMPARE_RUNS_SQL = f"""
WITH runs AS (SELECT run_id, count(*) AS samples FROM telemetry GROUP BY run_id),
en AS ({ENERGY_PER_RUN_SQL}),
dv AS ({DEPTH_RUN_SUMMARY_SQL}),
mz AS (SELECT run_id, max(abs(z_score)) AS max_abs_z_score FROM ({MOTION_SCORES_SQL}) GROUP BY run_id),
sg AS (SELECT run_id, count(*) AS n FROM ({VOLTAGE_SAG_EVENTS_SQL}) GROUP BY run_id),
ma AS (SELECT run_id, count(*) AS n FROM ({MOTION_ANOMALIES_SQL}) GROUP BY run_id)
SELECT runs.run_id, runs.samples, en.energy_wh, dv.max_depth_m, dv.avg_depth_m, dv.time_at_depth_seconds,
       mz.max_abs_z_score, coalesce(sg.n, 0) AS sag_events, coalesce(ma.n, 0) AS motion_anomalies
FROM runs LEFT JOIN en ON runs.run_id = en.run_id LEFT JOIN dv ON runs.run_id = dv.run_id
LEFT JOIN mz ON runs.run_id = mz.run_id LEFT JOIN sg ON runs.run_id = sg.run_id
LEFT JOIN ma ON runs.run_id = ma.run_id
"""
