"""DuckDB reference SQL for the humidity analyses."""

from fathomkit.operators.sql_common import HUMIDITY_SLICE, MICROS, RUN_ORDER

HUMIDITY_CLEAN_SLICE_SQL = HUMIDITY_SLICE

HUMIDITY_OUT_OF_RANGE_SQL = """
SELECT run_id, timestamp_utc, seq, humidity_pct FROM telemetry
WHERE humidity_pct IS NOT NULL AND (isnan(humidity_pct) OR humidity_pct < 0 OR humidity_pct > 100)
"""

HUMIDITY_SUMMARY_SQL = f"""
SELECT run_id, round(min(humidity_pct), 2) AS min_pct, round(avg(humidity_pct), 2) AS avg_pct,
       round(max(humidity_pct), 2) AS max_pct, round(max(humidity_pct) - min(humidity_pct), 2) AS total_rise_pct
FROM ({HUMIDITY_SLICE}) GROUP BY run_id
"""

HUMIDITY_SUSTAINED_BREACHES_SQL = f"""
WITH o AS (
  SELECT *, sum(CASE WHEN humidity_pct > 70 THEN 0 ELSE 1 END)
              OVER ({RUN_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gid
  FROM ({HUMIDITY_SLICE}))
SELECT run_id, min(timestamp_utc) AS streak_start, max(timestamp_utc) AS streak_end,
       count(*) AS consecutive_samples, round(max(humidity_pct), 2) AS peak_humidity
FROM o WHERE humidity_pct > 70 GROUP BY run_id, gid HAVING count(*) >= 3
"""

HUMIDITY_RAPID_RISES_SQL = f"""
WITH l AS (
  SELECT run_id, timestamp_utc, humidity_pct, lag(humidity_pct) OVER ({RUN_ORDER}) AS prev_h,
         ({MICROS} - lag({MICROS}) OVER ({RUN_ORDER})) / 6e7 AS dt
  FROM ({HUMIDITY_SLICE})),
r AS (SELECT *, (humidity_pct - prev_h) / nullif(dt, 0) AS rate FROM l WHERE dt IS NOT NULL)
SELECT run_id, timestamp_utc, round(humidity_pct, 2) AS humidity_pct, round(prev_h, 2) AS prev_humidity,
       round(dt, 4) AS dt_minutes, round(rate, 4) AS rise_rate_per_min
FROM r WHERE round(rate, 4) > 3e0
"""

HUMIDITY_ROLLING_ELEVATION_SQL = f"""
WITH r AS (SELECT run_id, avg(humidity_pct) OVER ({RUN_ORDER} ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS ra
           FROM ({HUMIDITY_SLICE}))
SELECT run_id, count(*) AS samples_elevated, round(max(ra), 2) AS peak_rolling_avg, round(avg(ra), 2) AS mean_rolling_avg
FROM r WHERE ra > 70 GROUP BY run_id
"""

HUMIDITY_BREACH_COUNTS_SQL = (
    f"SELECT run_id, count(*) AS streak_count FROM ({HUMIDITY_SUSTAINED_BREACHES_SQL}) GROUP BY run_id")
HUMIDITY_RISE_COUNTS_SQL = (
    f"SELECT run_id, count(*) AS rapid_rise_count FROM ({HUMIDITY_RAPID_RISES_SQL}) GROUP BY run_id")

HUMIDITY_ANOMALY_REPORT_SQL = f"""
SELECT s.run_id, s.min_pct, s.avg_pct, s.max_pct, s.total_rise_pct,
       coalesce(b.streak_count, 0) AS streak_count, coalesce(r.rapid_rise_count, 0) AS rapid_rise_count,
       coalesce(e.samples_elevated, 0) AS samples_elevated
FROM ({HUMIDITY_SUMMARY_SQL}) s
LEFT JOIN ({HUMIDITY_BREACH_COUNTS_SQL}) b ON s.run_id = b.run_id
LEFT JOIN ({HUMIDITY_RISE_COUNTS_SQL}) r ON s.run_id = r.run_id
LEFT JOIN ({HUMIDITY_ROLLING_ELEVATION_SQL}) e ON s.run_id = e.run_id
"""

HUMIDITY_LEAK_TREND_SQL = f"""
SELECT run_id, count(*) AS samples,
       CASE WHEN count(*) >= 3 THEN regr_slope(humidity_pct, (epoch_us(timestamp_utc) - t0) / 3.6e9) END AS slope_pct_per_hour,
       CASE WHEN count(*) >= 3 THEN regr_r2(humidity_pct, (epoch_us(timestamp_utc) - t0) / 3.6e9) END AS r2
FROM (SELECT *, min(epoch_us(timestamp_utc)) OVER (PARTITION BY run_id) AS t0
      FROM ({HUMIDITY_SLICE}) WHERE timestamp_utc IS NOT NULL)
GROUP BY run_id
"""
