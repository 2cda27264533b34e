"""DuckDB reference SQL for the battery analyses."""

from fathomkit.operators.sql_common import BATTERY_ROWS, MICROS, RUN_ORDER

ENERGY_PER_RUN_SQL = f"""
WITH kept AS ({BATTERY_ROWS}),
spaced AS (
  SELECT run_id, battery_voltage_v * battery_current_a AS power_w,
         ({MICROS} - lag({MICROS}) OVER ({RUN_ORDER})) / 1e6 AS dt
  FROM kept)
SELECT run_id, sum(power_w * dt) / 3600e0 AS energy_wh
FROM spaced WHERE dt IS NOT NULL GROUP BY run_id
"""

ENERGY_PER_RUN_UNFILTERED_SQL = f"""
WITH spaced AS (
  SELECT run_id, battery_voltage_v * battery_current_a AS power_w,
         ({MICROS} - lag({MICROS}) OVER ({RUN_ORDER})) / 1e6 AS dt
  FROM telemetry)
SELECT run_id, sum(power_w * dt) / 3600e0 AS energy_wh
FROM spaced WHERE dt IS NOT NULL GROUP BY run_id
"""

ENERGY_CUMULATIVE_SQL = f"""
WITH kept AS ({BATTERY_ROWS}),
s AS (
  SELECT run_id, timestamp_utc, seq, battery_voltage_v * battery_current_a AS power_w,
         ({MICROS} - lag({MICROS}) OVER ({RUN_ORDER})) / 1e6 AS delta_seconds,
         row_number() OVER ({RUN_ORDER}) AS rn
  FROM kept)
SELECT run_id, timestamp_utc, seq, power_w, delta_seconds,
       sum(power_w * delta_seconds) OVER (PARTITION BY run_id ORDER BY rn
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 3600e0
         AS cumulative_energy_wh
FROM s WHERE rn > 1
"""

VOLTAGE_SAG_EVENTS_SQL = f"""
WITH kept AS ({BATTERY_ROWS}),
b AS (
  SELECT *, avg(battery_voltage_v) OVER ({RUN_ORDER} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS baseline_voltage_v,
            avg(battery_current_a) OVER ({RUN_ORDER} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS baseline_current_a,
            row_number() OVER ({RUN_ORDER}) AS rn
  FROM kept)
SELECT run_id, timestamp_utc, seq, battery_voltage_v, battery_current_a, baseline_voltage_v, baseline_current_a,
       battery_voltage_v - baseline_voltage_v AS delta_voltage,
       battery_current_a - baseline_current_a AS delta_current
FROM b
WHERE rn > 1 AND battery_voltage_v - baseline_voltage_v <= -0.45e0 AND battery_current_a - baseline_current_a >= 8e0
"""


def _steps(source: str) -> str:
    return f"""
WITH s AS (
  SELECT run_id, timestamp_utc, seq, battery_voltage_v, battery_current_a,
         battery_voltage_v - lag(battery_voltage_v) OVER ({RUN_ORDER}) AS delta_voltage,
         battery_current_a - lag(battery_current_a) OVER ({RUN_ORDER}) AS delta_current
  FROM ({source}))
SELECT * FROM s WHERE delta_voltage <= -0.05e0 AND delta_current >= 0.5e0
"""


VOLTAGE_SAG_STEPS_SQL = _steps("SELECT * FROM telemetry")
VOLTAGE_SAG_STEPS_FILTERED_SQL = _steps(BATTERY_ROWS)

VOLTAGE_SAG_COUNTS_SQL = f"""
SELECT run_id, count(*) AS events FROM ({VOLTAGE_SAG_EVENTS_SQL}) GROUP BY run_id
"""

FLEET_AVG_VOLTAGE_SQL = "SELECT avg(battery_voltage_v) AS avg_voltage_v FROM telemetry"

# Internal resistance per sag event, -delta_voltage / delta_current; lower
# median = the value at rank ceil(n / 2).
PACK_RESISTANCE_ESTIMATE_SQL = f"""
WITH e AS (SELECT run_id, -delta_voltage / delta_current AS r FROM ({VOLTAGE_SAG_EVENTS_SQL})),
k AS (SELECT run_id, r, row_number() OVER (PARTITION BY run_id ORDER BY r) AS rk,
             count(*) OVER (PARTITION BY run_id) AS n FROM e)
SELECT run_id, count(*) AS sag_events, avg(r) AS mean_resistance_ohm,
       max(CASE WHEN rk = ceil(n * 0.5) THEN r END) AS median_resistance_ohm,
       min(r) AS min_resistance_ohm, max(r) AS max_resistance_ohm
FROM k GROUP BY run_id
"""
