"""DuckDB reference SQL for the motion analyses."""

from fathomkit.operators.sql_common import RUN_ORDER

IMU_ROWS = """SELECT * FROM telemetry
WHERE imu_ax_mps2 IS NOT NULL AND imu_ay_mps2 IS NOT NULL AND imu_az_mps2 IS NOT NULL"""
FRAME = f"{RUN_ORDER} ROWS BETWEEN 10 PRECEDING AND CURRENT ROW"


def _scores(source: str) -> str:
    return f"""
WITH m AS (
  SELECT run_id, timestamp_utc, seq,
         sqrt(imu_ax_mps2 * imu_ax_mps2 + imu_ay_mps2 * imu_ay_mps2 + imu_az_mps2 * imu_az_mps2) AS accel_mag
  FROM ({source})),
r AS (SELECT *, avg(accel_mag) OVER ({FRAME}) AS rolling_mean,
             stddev_samp(accel_mag) OVER ({FRAME}) AS rolling_std FROM m)
SELECT run_id, timestamp_utc, seq, accel_mag, rolling_mean, rolling_std,
       CASE WHEN rolling_std > 0 THEN (accel_mag - rolling_mean) / rolling_std ELSE 0e0 END AS z_score
FROM r
"""


MOTION_SCORES_SQL = _scores(IMU_ROWS)
MOTION_ANOMALIES_SQL = f"SELECT * FROM ({MOTION_SCORES_SQL}) WHERE abs(z_score) >= 3e0"
MOTION_ANOMALIES_UNFILTERED_SQL = f"SELECT * FROM ({_scores('SELECT * FROM telemetry')}) WHERE abs(z_score) >= 3e0"
MOTION_ANOMALY_COUNTS_SQL = f"SELECT run_id, count(*) AS anomalies FROM ({MOTION_ANOMALIES_SQL}) GROUP BY run_id"

# Exact discrete percentiles: the value at rank ceil(p * n) in ascending order.
MOTION_ZSCORE_SUMMARY_EXACT_SQL = f"""
WITH a AS (SELECT run_id, abs(z_score) AS az FROM ({MOTION_SCORES_SQL})),
r AS (SELECT run_id, az, row_number() OVER (PARTITION BY run_id ORDER BY az) AS rk,
             count(*) OVER (PARTITION BY run_id) AS n FROM a)
SELECT run_id, count(*) AS rows_seen, max(az) AS max_abs_z_score, avg(az) AS avg_abs_z_score,
       max(CASE WHEN rk = ceil(n * 0.95) THEN az END) AS p95_abs_z_score,
       max(CASE WHEN rk = ceil(n * 0.99) THEN az END) AS p99_abs_z_score
FROM r GROUP BY run_id
"""
