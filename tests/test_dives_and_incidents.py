"""Dives, incidents and aligned signals against plain Python over the same rows, also with tiny chunks."""

import bisect
import math
from collections import defaultdict
from datetime import timedelta

import pytest

from fathomkit.functions.sequencing import Sequencing
from fathomkit.operators import alignment, dives, incidents
from fathomkit.operators.reference_sql import REFERENCE_SQL
from fathomkit.plans.tables import sensor_table
from fathomkit.schema import SIGNAL_COLUMNS
from fathomkit.session import new_work_dir
from support import data_dir, duck_query

TINY = Sequencing(chunk_rows=50, time_bucket_micros=5_000_000, seq_bucket=37)


@pytest.fixture(scope="module", params=["odd", "minutes"])
def folder(request, spark):
    """Rows that differ in time or counter; ``minutes`` has its clock cut to whole minutes, so times repeat a lot."""
    from pyspark.sql import functions as F

    rows = sensor_table(spark, data_dir("odd" if request.param == "odd" else "sf0.001"))
    if request.param == "minutes":
        rows = rows.withColumn("timestamp_utc", F.date_trunc("minute", "timestamp_utc"))
    out = new_work_dir(spark, "test-telemetry")
    rows.orderBy(*rows.columns).dropDuplicates(["run_id", "timestamp_utc", "seq"]).coalesce(1).write.parquet(f"{out}/telemetry.parquet")
    return out


@pytest.fixture(scope="module")
def by_run(folder, spark):
    runs = defaultdict(list)
    for r in sensor_table(spark, folder).collect():
        runs[r["run_id"]].append(r)
    return runs


def _same(got, want):
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=repr), sorted(want, key=repr)):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)), (g, w)


@pytest.mark.parametrize("cfg", [None, TINY])
def test_aligned_samples(spark, folder, by_run, cfg):
    want = []
    for run, rows in by_run.items():
        timed = [r for r in rows if r["timestamp_utc"]]
        known = {}
        for c in SIGNAL_COLUMNS:
            values = sorted((r["timestamp_utc"], r["seq"], r[c]) for r in timed if r[c] is not None)
            known[c] = values, [v[0] for v in values]
        for r in timed:
            shown = [known[c][0][k - 1] if (k := bisect.bisect_right(known[c][1], r["timestamp_utc"])) else None for c in SIGNAL_COLUMNS]
            ages = [(r["timestamp_utc"] - s[0]) / timedelta(seconds=1) for s in shown if s]
            want.append((run, r["seq"], r["timestamp_utc"], *(s and s[2] for s in shown), max(ages, default=None)))
    _same([tuple(r) for r in alignment.aligned_samples(sensor_table(spark, folder), cfg).collect()], want)


@pytest.mark.parametrize("cfg", [None, TINY])
def test_dive_log(spark, folder, by_run, cfg):
    power = defaultdict(list)
    for r in duck_query(REFERENCE_SQL["energy_cumulative"], folder).itertuples():
        if r.timestamp_utc == r.timestamp_utc and r.delta_seconds == r.delta_seconds:
            power[r.run_id].append((r.timestamp_utc.tz_localize(None), r.power_w * r.delta_seconds / 3600))
    want = []
    for run, rows in by_run.items():
        samples = sorted((r["timestamp_utc"], r["seq"], r["depth_m"]) for r in rows if r["timestamp_utc"] and r["depth_m"] is not None)
        found, before = [], False
        for s in samples:
            if s[2] > 0.25:
                found = found if before else [*found, []]
                found[-1].append(s)
            before = s[2] > 0.25
        for k, dive in enumerate(found, 1):
            start, end, depths = dive[0][0], dive[-1][0], [s[2] for s in dive]
            energy = [e for t, e in power[run] if start <= t <= end]
            want.append((run, k, start, end, (end - start) / timedelta(seconds=1), len(dive), max(depths),
                         sum(depths) / len(dive), sum(energy) if energy else None))
    assert want
    _same([tuple(r) for r in dives.dive_log(sensor_table(spark, folder), cfg=cfg).collect()], want)


@pytest.mark.parametrize("cfg", [None, TINY])
def test_incident_report(spark, folder, by_run, cfg):
    events = defaultdict(list)
    for kind, (name, time) in enumerate([("voltage_sag_events", "timestamp_utc"), ("motion_anomalies", "timestamp_utc"),
                                         ("humidity_sustained_breaches", "streak_start")]):
        for run, at in duck_query(REFERENCE_SQL[name], folder)[["run_id", time]].itertuples(index=False):
            if at == at:
                events[run].append((at.tz_localize(None).to_pydatetime(), kind))
    want = []
    for run, found in events.items():
        groups = []
        for at, kind in sorted(found):
            if not groups or at - groups[-1][-1][0] > timedelta(seconds=30):
                groups.append([])
            groups[-1].append((at, kind))
        depths = [(r["timestamp_utc"], r["depth_m"]) for r in by_run[run] if r["timestamp_utc"] and r["depth_m"] is not None]
        for group in groups:
            kinds = [k for _, k in group]
            want.append((run, group[0][0], group[-1][0], *(kinds.count(k) for k in range(3)),
                         max((d for d in depths if d[0] <= group[0][0]), default=(None, None))[1]))
    assert want
    _same([tuple(r) for r in incidents.incident_report(sensor_table(spark, folder), cfg=cfg).collect()], want)
