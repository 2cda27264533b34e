"""Shared pieces of the DuckDB reference SQL used to test the analyses.

The reference statements read the raw ``telemetry`` table and state each
analysis directly with plain per-run windows; tests compare them with the
Spark results.
"""

# Sample order within a run: time ascending (NULL last), then counter.
RUN_ORDER = "PARTITION BY run_id ORDER BY timestamp_utc ASC NULLS LAST, seq ASC NULLS LAST"
# Counter order within a run: counter, then time (NULL last).
SEQ_ORDER = "PARTITION BY run_id ORDER BY seq ASC NULLS LAST, timestamp_utc ASC NULLS LAST"
# Microseconds since the epoch.
MICROS = "epoch_us(timestamp_utc)"

BATTERY_ROWS = """SELECT run_id, timestamp_utc, seq, battery_voltage_v, battery_current_a
FROM telemetry WHERE battery_voltage_v IS NOT NULL AND battery_current_a IS NOT NULL"""

HUMIDITY_SLICE = """SELECT timestamp_utc, seq, run_id, humidity_pct FROM telemetry
WHERE humidity_pct IS NOT NULL AND humidity_pct BETWEEN 0 AND 100"""
