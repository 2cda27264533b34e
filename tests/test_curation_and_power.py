"""Curated samples and expected power against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from support import data_dir

from fathomkit.operators import depth, power
from fathomkit.plans import analyses
from fathomkit.plans.tables import sensor_table
from fathomkit.schema import SIGNAL_COLUMNS


def _rank(row):
    least = lambda v: (v is not None, v if v is not None else 0)
    signals = [row[c] for c in SIGNAL_COLUMNS]
    return (sum(v is not None for v in signals), least(row["timestamp_utc"]), *map(least, signals),
            (row["source"] is not None, row["source"] or ""))


def test_expected_power(spark):
    folder = data_dir("sf0.001")
    sensor = sensor_table(spark, folder)
    energy = {r["run_id"]: r["energy_wh"] for r in power.energy_per_run(sensor).collect()}
    seconds, phases = defaultdict(float), defaultdict(lambda: defaultdict(float))
    for r in power.energy_cumulative(sensor).collect():
        seconds[r["run_id"]] += r["delta_seconds"] or 0
    for r in depth.phase_summary(sensor).collect():
        phases[r["run_id"]][r["phase"]] += r["seconds"] or 0
    runs = sorted(k for k in energy if seconds[k] > 0 and sum(phases[k].values()) > 0)
    names = ["surface", "descending", "holding_depth", "ascending"]
    shares = np.array([[phases[k][p] / sum(phases[k].values()) for p in names] for k in runs])
    mean = np.array([energy[k] * 3600 / seconds[k] for k in runs])
    expected = shares @ np.linalg.lstsq(shares, mean, rcond=None)[0]
    got = {r["run_id"]: r for r in analyses.expected_power_per_run(spark, folder).collect()}
    assert sorted(got) == runs
    assert np.allclose([got[k]["mean_power_w"] for k in runs], mean)
    assert np.allclose([got[k]["expected_power_w"] for k in runs], expected, rtol=1e-6)
    assert np.allclose([got[k]["power_ratio"] for k in runs], mean / expected, rtol=1e-6)
