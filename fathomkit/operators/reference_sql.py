"""Index of the DuckDB reference statements by analysis name."""

from fathomkit.operators import depth_sql, humidity_sql, motion_sql, power_sql, quality_sql, reports_sql

REFERENCE_SQL = {
    "energy_per_run": power_sql.ENERGY_PER_RUN_SQL,
    "energy_per_run_unfiltered": power_sql.ENERGY_PER_RUN_UNFILTERED_SQL,
    "energy_cumulative": power_sql.ENERGY_CUMULATIVE_SQL,
    "voltage_sag_events": power_sql.VOLTAGE_SAG_EVENTS_SQL,
    "voltage_sag_steps": power_sql.VOLTAGE_SAG_STEPS_SQL,
    "voltage_sag_steps_filtered": power_sql.VOLTAGE_SAG_STEPS_FILTERED_SQL,
    "voltage_sag_counts": power_sql.VOLTAGE_SAG_COUNTS_SQL,
    "fleet_avg_voltage": power_sql.FLEET_AVG_VOLTAGE_SQL,
    "pack_resistance_estimate": power_sql.PACK_RESISTANCE_ESTIMATE_SQL,
    "depth_run_summary": depth_sql.DEPTH_RUN_SUMMARY_SQL,
    "depth_run_summary_unfiltered": depth_sql.DEPTH_RUN_SUMMARY_UNFILTERED_SQL,
    "run_phase_segments": depth_sql.RUN_PHASE_SEGMENTS_SQL,
    "phase_summary": depth_sql.PHASE_SUMMARY_SQL,
    "phase_intervals": depth_sql.PHASE_INTERVALS_SQL,
    "fleet_max_depth": depth_sql.FLEET_MAX_DEPTH_SQL,
    "phase_energy_share": depth_sql.PHASE_ENERGY_SHARE_SQL,
    "motion_scores": motion_sql.MOTION_SCORES_SQL,
    "motion_anomalies": motion_sql.MOTION_ANOMALIES_SQL,
    "motion_anomalies_unfiltered": motion_sql.MOTION_ANOMALIES_UNFILTERED_SQL,
    "motion_anomaly_counts": motion_sql.MOTION_ANOMALY_COUNTS_SQL,
    "motion_zscore_summary_exact": motion_sql.MOTION_ZSCORE_SUMMARY_EXACT_SQL,
    "humidity_clean_slice": humidity_sql.HUMIDITY_CLEAN_SLICE_SQL,
    "humidity_out_of_range": humidity_sql.HUMIDITY_OUT_OF_RANGE_SQL,
    "humidity_summary": humidity_sql.HUMIDITY_SUMMARY_SQL,
    "humidity_sustained_breaches": humidity_sql.HUMIDITY_SUSTAINED_BREACHES_SQL,
    "humidity_rapid_rises": humidity_sql.HUMIDITY_RAPID_RISES_SQL,
    "humidity_rolling_elevation": humidity_sql.HUMIDITY_ROLLING_ELEVATION_SQL,
    "humidity_breach_counts": humidity_sql.HUMIDITY_BREACH_COUNTS_SQL,
    "humidity_rise_counts": humidity_sql.HUMIDITY_RISE_COUNTS_SQL,
    "humidity_anomaly_report": humidity_sql.HUMIDITY_ANOMALY_REPORT_SQL,
    "humidity_leak_trend": humidity_sql.HUMIDITY_LEAK_TREND_SQL,
    "sequence_quality": quality_sql.SEQUENCE_QUALITY_SQL,
    "seq_gaps": quality_sql.SEQ_GAPS_SQL,
    "time_reversals": quality_sql.TIME_REVERSALS_SQL,
    "duplicate_samples": quality_sql.DUPLICATE_SAMPLES_SQL,
    "signal_coverage": quality_sql.SIGNAL_COVERAGE_SQL,
    "run_catalog": quality_sql.RUN_CATALOG_SQL,
    "table_validation": quality_sql.TABLE_VALIDATION_SQL,
    "signal_stats_per_run": quality_sql.SIGNAL_STATS_PER_RUN_SQL,
    "signal_slice_counts": quality_sql.SIGNAL_SLICE_COUNTS_SQL,
    "run_samples": reports_sql.RUN_SAMPLES_SQL,
    "telemetry_time_range": reports_sql.TELEMETRY_TIME_RANGE_SQL,
    "events_per_run": reports_sql.EVENTS_PER_RUN_SQL,
    "compare_runs": reports_sql.COMPARE_RUNS_SQL,
}
