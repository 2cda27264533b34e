"""DuckDB reference SQL for the load, build and slice jobs."""

from fathomkit.operators.humidity_sql import HUMIDITY_ANOMALY_REPORT_SQL, HUMIDITY_CLEAN_SLICE_SQL
from fathomkit.schema import SIGNAL_COLUMNS
from fathomkit.sources.csv_drops_sql import (
    CSV_BAD_TIMESTAMPS_SQL, CSV_DROP_INGEST_SIGNAL_ROWS_SQL, CSV_DROP_INGEST_SQL, CSV_INGEST_VALIDATION_SQL,
    CSV_SCHEMA_REPORT_SQL, DROP_FILE_VERSIONS_SQL)
from fathomkit.sources.signal_groups_sql import (
    GROUP_FOLDER_NAMES_SQL, KEYWORD_GROUP_MEMBERSHIP_SQL, SPLIT_BY_GROUP_SQL, SPLIT_BY_KEYWORD_GROUP_SQL)

SENSOR_COLUMNS = ", ".join(["timestamp_utc", "seq", "run_id"] + SIGNAL_COLUMNS + ["source"])

SENSOR_DATA_LOAD_SQL = f"SELECT {SENSOR_COLUMNS} FROM telemetry"

SENSOR_DATA_BUILD_SQL = f"""
SELECT {SENSOR_COLUMNS}, 'parquet' AS origin FROM telemetry
UNION ALL
SELECT {SENSOR_COLUMNS}, path AS origin FROM ({CSV_DROP_INGEST_SQL})
"""

SPLIT_BY_SIGNAL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS signal, timestamp_utc, seq, run_id, source, {c} AS value FROM telemetry WHERE {c} IS NOT NULL"
    for c in SIGNAL_COLUMNS)

INGEST_REFERENCE_SQL = {
    "sensor_data_load": SENSOR_DATA_LOAD_SQL,
    "sensor_data_build": SENSOR_DATA_BUILD_SQL,
    "csv_drop_ingest": CSV_DROP_INGEST_SQL,
    "csv_drop_ingest_signal_rows": CSV_DROP_INGEST_SIGNAL_ROWS_SQL,
    "csv_ingest_validation": CSV_INGEST_VALIDATION_SQL,
    "csv_bad_timestamps": CSV_BAD_TIMESTAMPS_SQL,
    "drop_file_versions": DROP_FILE_VERSIONS_SQL,
    "csv_schema_report": CSV_SCHEMA_REPORT_SQL,
    "group_folder_names": GROUP_FOLDER_NAMES_SQL,
    "keyword_group_membership": KEYWORD_GROUP_MEMBERSHIP_SQL,
    "split_by_signal": SPLIT_BY_SIGNAL_SQL,
    "split_by_group": SPLIT_BY_GROUP_SQL,
    "split_by_keyword_group": SPLIT_BY_KEYWORD_GROUP_SQL,
    "humidity_clean_slice": HUMIDITY_CLEAN_SLICE_SQL,
    "humidity_anomaly_report": HUMIDITY_ANOMALY_REPORT_SQL,
}
