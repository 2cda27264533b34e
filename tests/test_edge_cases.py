"""Hand-built rows for the edge cases of each analysis.

All rows here are made up for the tests.
"""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fathomkit.functions.sequencing import Sequencing
from fathomkit.operators import depth, humidity, motion, power, quality
from fathomkit.schema import CANONICAL_SCHEMA

T0 = datetime(2026, 3, 1, 12, 0, 0)
SMALL = Sequencing(chunk_rows=11, time_bucket_micros=2_000_000, seq_bucket=2)


def rows(spark, data):
    """Rows from dicts; missing columns are NULL; t is seconds after T0."""
    out = []
    for d in data:
        ts = None if d.get("t") is None else T0 + timedelta(seconds=d["t"])
        out.append((ts, d.get("seq"), d.get("run", "r1"), d.get("v"), d.get("i"), d.get("d"), d.get("h"),
                    d.get("ax"), d.get("ay"), d.get("az"), d.get("src")))
    return spark.createDataFrame(out, CANONICAL_SCHEMA)


@pytest.fixture(params=[None, SMALL], ids=["default", "tiny_chunks"])
def cfg(request):
    return request.param


def test_energy_one_row_and_untimed_runs_absent(spark, cfg):
    df = rows(spark, [
        {"t": 0, "seq": 0, "v": 10.0, "i": 2.0}, {"t": 1, "seq": 1, "v": 10.0, "i": 2.0},
        {"t": 3, "seq": 2, "v": 10.0, "i": 2.0}, {"t": None, "seq": 3, "v": 10.0, "i": 2.0},
        {"t": 5, "seq": 0, "run": "one", "v": 12.0, "i": 1.0},
        {"t": None, "seq": 0, "run": "untimed", "v": 12.0, "i": 1.0},
        {"t": None, "seq": 1, "run": "untimed", "v": 12.0, "i": 1.0}])
    got = {r.run_id: r.energy_wh for r in power.energy_per_run(df, cfg).collect()}
    assert got == {"r1": pytest.approx(60.0 / 3600.0)}
    cum = power.energy_cumulative(df, cfg).where("run_id = 'r1'").orderBy("seq").collect()
    assert [r.seq for r in cum] == [1, 2, 3]
    assert cum[-1].delta_seconds is None
    assert cum[-1].cumulative_energy_wh == pytest.approx(60.0 / 3600.0)


def test_equal_timestamps_hold_depth_and_shuffle_does_not_matter(spark, cfg):
    data = [{"t": 0, "seq": 0, "d": 1.0}, {"t": 1, "seq": 1, "d": 1.5}, {"t": 1, "seq": 2, "d": 1.6},
            {"t": 2, "seq": 3, "d": 0.2}, {"t": 3, "seq": 4, "d": 0.1}]
    a = depth.run_phase_segments(rows(spark, data), cfg=cfg).orderBy("seq").collect()
    b = depth.run_phase_segments(rows(spark, list(reversed(data))).repartition(3), cfg=cfg).orderBy("seq").collect()
    assert a == b
    assert [r.phase for r in a] == ["descending", "holding_depth", "surface", "surface"]
    assert a[1].delta_seconds == 0.0 and a[1].vertical_rate_mps is None


def test_depth_surface_only_and_negative_only(spark, cfg):
    df = rows(spark, [{"t": 0, "seq": 0, "d": 0.0}, {"t": 1, "seq": 1, "d": 0.0}, {"t": 3, "seq": 2, "d": 0.0},
                      {"t": 0, "seq": 0, "run": "neg", "d": -0.1}, {"t": 1, "seq": 1, "run": "neg", "d": -0.2}])
    got = {r.run_id: r for r in depth.depth_run_summary(df, cfg=cfg).collect()}
    assert got["r1"].time_at_depth_seconds == 3.0
    assert got["neg"].time_at_depth_seconds is None
    assert got["neg"].max_depth_m == -0.2


def _imu(values):
    return [{"t": k * 0.1, "seq": k, "ax": 0.0, "ay": 0.0, "az": v} for k, v in enumerate(values)]


def test_motion_spike_bounds(spark, cfg):
    flat = [9.81] * 12
    at_10 = flat[:9] + [12.0] + flat[10:]
    at_11 = flat[:10] + [12.0] + flat[11:]
    s10 = motion.motion_scores(rows(spark, _imu(at_10)), cfg=cfg).orderBy("seq").collect()
    s11 = motion.motion_scores(rows(spark, _imu(at_11)), cfg=cfg).orderBy("seq").collect()
    assert s10[0].rolling_std is None and s10[0].z_score == 0.0
    assert s10[9].z_score == pytest.approx(9 / 10 ** 0.5)
    assert s11[10].z_score == pytest.approx(10 / 11 ** 0.5)
    assert motion.motion_anomalies(rows(spark, _imu(at_10)), cfg=cfg).count() == 0
    assert [r.seq for r in motion.motion_anomalies(rows(spark, _imu(at_11)), cfg=cfg).collect()] == [10]


def test_sag_baseline_starts_at_second_row(spark, cfg):
    df = rows(spark, [{"t": 0, "seq": 0, "v": 16.0, "i": 2.0}, {"t": 1, "seq": 1, "v": 15.0, "i": 10.0},
                      {"t": 2, "seq": 2, "v": 16.0, "i": 2.0}])
    got = power.voltage_sag_events(df, cfg=cfg).collect()
    assert [(r.seq, r.baseline_voltage_v, r.delta_current) for r in got] == [(1, 16.0, 8.0)]


def test_humidity_glitches_inside_streak_and_ceiling(spark, cfg):
    h = [71.0, -1.0, 72.0, None, 101.0, 73.0, 70.0, 75.0, 76.0, 50.0]
    df = rows(spark, [{"t": k, "seq": k, "h": v} for k, v in enumerate(h)])
    slice_df = humidity.humidity_clean_slice(df)
    got = humidity.humidity_sustained_breaches(slice_df, cfg=cfg).collect()
    assert [(r.consecutive_samples, r.peak_humidity) for r in got] == [(3, 73.0)]
    assert humidity.humidity_out_of_range(df).count() == 2


def test_rise_rate_rounding(spark, cfg):
    df = rows(spark, [{"t": 0, "seq": 0, "h": 50.0}, {"t": 60, "seq": 1, "h": 53.00004},
                      {"t": 120, "seq": 2, "h": 56.0005}])
    got = humidity.humidity_rapid_rises(humidity.humidity_clean_slice(df), cfg=cfg).collect()
    assert [r.rise_rate_per_min for r in got] == [3.0005]


def test_sequence_quality_gaps_duplicates_reversals(spark, cfg):
    df = rows(spark, [{"t": 0, "seq": 0}, {"t": 1, "seq": 1}, {"t": 1, "seq": 1}, {"t": 0.5, "seq": 2},
                      {"t": 3, "seq": 5}, {"t": None, "seq": 6}])
    q = quality.sequence_quality(df, cfg=cfg).collect()[0]
    assert (q.samples, q.distinct_seq, q.missing_seq, q.duplicate_seq_rows, q.null_timestamps, q.time_reversals) \
        == (6, 5, 2, 1, 1, 1)
    gaps = [(r.gap_start, r.gap_end, r.missing) for r in quality.seq_gaps(df, cfg=cfg).collect()]
    assert gaps == [(3, 4, 2)]
    rev = quality.time_reversals(df, cfg=cfg).collect()
    assert [(r.seq, r.prev_seq, r.back_seconds) for r in rev] == [(2, 1, 0.5)]
    dup = quality.duplicate_samples(df).collect()
    assert [(r.seq, r.copies, r.distinct_timestamps, r.identical) for r in dup] == [(1, 2, 1, True)]


def test_phase_intervals_merge_consecutive_phases(spark, cfg):
    d = [1.0, 1.5, 2.0, 2.0, 2.0, 0.1, 0.1]
    df = rows(spark, [{"t": k, "seq": k, "d": v} for k, v in enumerate(d)])
    got = depth.phase_intervals(df, cfg=cfg).orderBy("start_timestamp").collect()
    assert [(r.phase, r.samples, r.seconds) for r in got] == [
        ("descending", 2, 2.0), ("holding_depth", 2, 2.0), ("surface", 2, 2.0)]


def test_exact_percentiles_match_definition(spark):
    from fathomkit.functions.percentiles import exact_percentiles

    values = [0.0, 0.0, 0.5, 1e-9, 2.5, 3.0, 3.0, 0.25, 7.0, float("nan")] * 3 + [-1.0]
    df = spark.createDataFrame([("a", v) for v in values], "k string, v double")
    got = exact_percentiles(df, "k", "v", {"p50": 5000, "p95": 9500}).collect()[0]
    ordered = sorted(values, key=lambda x: (x != x, x))
    import math
    assert got.p50 == ordered[math.ceil(0.5 * len(values)) - 1]
    p95 = ordered[math.ceil(0.95 * len(values)) - 1]
    assert (math.isnan(got.p95) and math.isnan(p95)) or got.p95 == p95
    assert spark.createDataFrame([("a", 1.0)], "k string, v double").where(F.lit(False)).count() == 0


def test_pack_resistance_from_sags(spark, cfg):
    steady = [{"t": k, "seq": k, "v": 12.0, "i": 2.0} for k in range(31)]
    steady[10] = {"t": 10, "seq": 10, "v": 11.0, "i": 12.0}  # 1 V drop at a 10 A step: 0.1 ohm
    steady[30] = {"t": 30, "seq": 30, "v": 10.5, "i": 12.0}  # 1.5 V drop at a 10 A step: 0.15 ohm
    quiet = [{"t": k, "seq": k, "run": "quiet", "v": 12.0, "i": 2.0} for k in range(15)]
    got = power.pack_resistance_estimate(rows(spark, steady + quiet), cfg=cfg).collect()
    assert len(got) == 1 and got[0].run_id == "r1" and got[0].sag_events == 2
    assert got[0].mean_resistance_ohm == pytest.approx(0.125)
    assert got[0].median_resistance_ohm == pytest.approx(0.1)
    assert (got[0].min_resistance_ohm, got[0].max_resistance_ohm) == (pytest.approx(0.1), pytest.approx(0.15))
