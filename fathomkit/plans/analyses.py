"""Telemetry analyses as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathomkit.operators import alignment, depth, dives, expected_power, humidity, incidents, motion, power, quality, reports, timeline, trends
from fathomkit.plans.tables import sensor_table

# Run shown by the run-filtered dashboard jobs when no run is chosen: the
# long endurance run, present in every telemetry drop.
DEFAULT_RUN_ID = "sub01-20260201-endurance"
# Time window of the time-picker job when none is chosen.
DEFAULT_RANGE = ("2026-02-01 00:00:00", "2026-02-15 00:00:00")


def _s(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_table(spark, data_dir)


def energy_per_run(spark, data_dir): return power.energy_per_run(_s(spark, data_dir))
def energy_per_run_unfiltered(spark, data_dir): return power.energy_per_run_unfiltered(_s(spark, data_dir))
def energy_cumulative(spark, data_dir): return power.energy_cumulative(_s(spark, data_dir))
def voltage_sag_events(spark, data_dir): return power.voltage_sag_events(_s(spark, data_dir))
def voltage_sag_steps(spark, data_dir): return power.voltage_sag_steps(_s(spark, data_dir))
def voltage_sag_steps_filtered(spark, data_dir): return power.voltage_sag_steps_filtered(_s(spark, data_dir))
def voltage_sag_counts(spark, data_dir): return power.voltage_sag_counts(_s(spark, data_dir))
def fleet_avg_voltage(spark, data_dir): return power.fleet_avg_voltage(_s(spark, data_dir))
def pack_resistance_estimate(spark, data_dir): return power.pack_resistance_estimate(_s(spark, data_dir))
def expected_power_per_run(spark, data_dir): return expected_power.expected_power_per_run(_s(spark, data_dir))

def depth_run_summary(spark, data_dir): return depth.depth_run_summary(_s(spark, data_dir))
def depth_run_summary_unfiltered(spark, data_dir): return depth.depth_run_summary_unfiltered(_s(spark, data_dir))
def run_phase_segments(spark, data_dir): return depth.run_phase_segments(_s(spark, data_dir))
def phase_summary(spark, data_dir): return depth.phase_summary(_s(spark, data_dir))
def phase_intervals(spark, data_dir): return depth.phase_intervals(_s(spark, data_dir))
def fleet_max_depth(spark, data_dir): return depth.fleet_max_depth(_s(spark, data_dir))
def phase_energy_share(spark, data_dir): return depth.phase_energy_share(_s(spark, data_dir))

def motion_scores(spark, data_dir): return motion.motion_scores(_s(spark, data_dir))
def motion_anomalies(spark, data_dir): return motion.motion_anomalies(_s(spark, data_dir))
def motion_anomalies_unfiltered(spark, data_dir): return motion.motion_anomalies_unfiltered(_s(spark, data_dir))
def motion_anomaly_counts(spark, data_dir): return motion.motion_anomaly_counts(_s(spark, data_dir))
def motion_zscore_summary(spark, data_dir): return motion.motion_zscore_summary(_s(spark, data_dir))
def motion_zscore_summary_exact(spark, data_dir): return motion.motion_zscore_summary_exact(_s(spark, data_dir))

def aligned_samples(spark, data_dir): return alignment.aligned_samples(_s(spark, data_dir))
def dive_log(spark, data_dir): return dives.dive_log(_s(spark, data_dir))
def corrected_timeline(spark, data_dir): return timeline.corrected_timeline(_s(spark, data_dir))
def incident_report(spark, data_dir): return incidents.incident_report(_s(spark, data_dir))
def vehicle_trends(spark, data_dir): return trends.vehicle_trends(_s(spark, data_dir))


def _slice(spark, data_dir):
    return humidity.humidity_clean_slice(_s(spark, data_dir))


def humidity_clean_slice(spark, data_dir): return _slice(spark, data_dir)
def humidity_out_of_range(spark, data_dir): return humidity.humidity_out_of_range(_s(spark, data_dir))
def humidity_summary(spark, data_dir): return humidity.humidity_summary(_slice(spark, data_dir))
def humidity_sustained_breaches(spark, data_dir): return humidity.humidity_sustained_breaches(_slice(spark, data_dir))
def humidity_rapid_rises(spark, data_dir): return humidity.humidity_rapid_rises(_slice(spark, data_dir))
def humidity_rolling_elevation(spark, data_dir): return humidity.humidity_rolling_elevation(_slice(spark, data_dir))
def humidity_breach_counts(spark, data_dir): return humidity.humidity_breach_counts(_slice(spark, data_dir))
def humidity_rise_counts(spark, data_dir): return humidity.humidity_rise_counts(_slice(spark, data_dir))
def humidity_leak_trend(spark, data_dir): return humidity.humidity_leak_trend(_slice(spark, data_dir))

def sequence_quality(spark, data_dir): return quality.sequence_quality(_s(spark, data_dir))
def seq_gaps(spark, data_dir): return quality.seq_gaps(_s(spark, data_dir))
def time_reversals(spark, data_dir): return quality.time_reversals(_s(spark, data_dir))
def duplicate_samples(spark, data_dir): return quality.duplicate_samples(_s(spark, data_dir))
def signal_coverage(spark, data_dir): return quality.signal_coverage(_s(spark, data_dir))
def run_catalog(spark, data_dir): return quality.run_catalog(_s(spark, data_dir))
def table_validation(spark, data_dir): return quality.table_validation(_s(spark, data_dir))
def table_head(spark, data_dir): return quality.table_head(_s(spark, data_dir))
def signal_stats_per_run(spark, data_dir): return quality.signal_stats_per_run(_s(spark, data_dir))
def signal_slice_counts(spark, data_dir): return quality.signal_slice_counts(_s(spark, data_dir))

def events_per_run(spark, data_dir): return reports.events_per_run(_s(spark, data_dir))
def compare_runs(spark, data_dir): return reports.compare_runs(_s(spark, data_dir))
def run_samples(spark, data_dir, run_id=DEFAULT_RUN_ID): return reports.run_samples(_s(spark, data_dir), run_id)


def telemetry_time_range(spark, data_dir, run_id=DEFAULT_RUN_ID, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]):
    return reports.telemetry_time_range(_s(spark, data_dir), run_id, start, end)
