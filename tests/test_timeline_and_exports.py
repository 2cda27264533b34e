"""Repaired clocks, exports against the table, and unknown sensors, on small rows made up for the tests."""

import random
from datetime import datetime, timedelta
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from fathomkit.functions.sequencing import Sequencing
from fathomkit.operators import quality, reconciliation
from fathomkit.schema import SIGNAL_COLUMNS
from fathomkit.sources.new_signals import new_signal_rows

TINY = Sequencing(chunk_rows=4, time_bucket_micros=5_000_000, seq_bucket=3)
START = datetime(2026, 3, 1)


def _best_series(samples):
    """The latest of the cheapest series that never step back, by trying all of them."""
    times = sorted({t for ts in samples for t in ts})
    cost = lambda series: sum(abs(t - x) for x, ts in zip(series, samples) for t in ts)
    every = list(combinations_with_replacement(times, len(samples)))
    least = min(map(cost, every))
    return [max(x) for x in zip(*(s for s in every if cost(s) == least))]


@pytest.fixture(scope="module")
def clocks():
    rng = random.Random(5)
    rows, want = [], {}
    for k in range(60):
        run, seqs = f"run-{k}", sorted(rng.sample(range(-5, 30), rng.randint(1, 9)))
        samples = {s: [rng.randint(0, 3) + (i // 2 if k % 2 else 0) for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))] for i, s in enumerate(seqs)}
        timed = [s for s in seqs if samples[s]]
        best = dict(zip(timed, _best_series([samples[s] for s in timed]))) if timed else {}
        for s in seqs:
            rows += [(run, s, START + timedelta(microseconds=t)) for t in samples[s]] or [(run, s, None)]
            below, above = max((t for t in timed if t <= s), default=None), min((t for t in timed if t >= s), default=None)
            if s in best or below is None or above is None:
                at = best.get(s, best.get(above if below is None else below))
            else:
                at = best[below] + (best[above] - best[below]) * (s - below) // (above - below)
            want[run, s] = (None if at is None else START + timedelta(microseconds=at), s not in best)
    rng.shuffle(rows)
    return rows, want


def test_counters_in_bitmaps(spark):
    seqs = [-70_000, -1, 0, 0, 1, 32_768, 32_769, 32_769, 2**40]
    sensor = spark.createDataFrame([("a", s, START) for s in seqs], "run_id string, seq long, timestamp_utc timestamp")
    r = quality.sequence_quality(sensor).first()
    assert (r.samples, r.distinct_seq, r.duplicate_seq_rows, r.missing_seq) == (9, 7, 2, 2**40 + 70_001 - 7)


def test_exports_against_table(spark):
    rng = random.Random(7)
    make = lambda: [(rng.choice(["a", "b", None]), rng.choice([*range(12), None]), rng.choice([None, 1.0, 2.0, 3.0, 4.0]), rng.choice([None, 1.0])) for _ in range(70)]
    table, exports = make(), make() + [("only exported", 1, 1.0, 1.0)]
    frame = lambda rows: spark.createDataFrame(rows, f"run_id string, seq long, {SIGNAL_COLUMNS[0]} double, {SIGNAL_COLUMNS[1]} double").withColumns(
        {c: F.lit(None).cast("double") for c in SIGNAL_COLUMNS[2:]})
    ids = lambda rows: {r[:2] for r in rows if None not in r[:2]}
    values = lambda rows, key, i: {r[i] for r in rows if r[:2] == key} - {None}
    changed = {k for k in ids(table) & ids(exports) for i in (2, 3)
               if (t := values(table, k, i)) and (e := values(exports, k, i)) and not t & e}
    samples = reconciliation.compare_samples(frame(table), frame(exports))
    count = lambda keys, run: sum(k[0] == run for k in keys)
    want = {(run, *(count(keys, run) for keys in (ids(table), ids(exports), ids(table) & ids(exports), ids(exports) - ids(table), changed)))
            for run in ("a", "b", "only exported")}
    assert changed
    assert {tuple(r) for r in reconciliation.reconcile_runs(samples).collect()} == want
    missing = reconciliation.missing_rows(samples, frame(exports)).collect()
    assert len(missing) == sum(r[:2] in ids(exports) - ids(table) for r in exports)


def test_unknown_sensors(spark):
    text = 'seq,run_id,salinity,Depth_m,,salinity,depth_m\r\n1,a,3.5,12d,x,"4,5",1\r\n\r\n2,a,, 7 ,x\r\nbad,,1e3,,,,\r\n'
    drops = spark.createDataFrame([("new.csv", START, text), ("old.csv", START, "seq,run_id\n1,a\n")], "path string, modified_utc timestamp, content string")
    got = {(r.signal, r.seq, r.run_id, r.value_text, r.value) for r in new_signal_rows(drops).collect()}
    assert got == {("salinity", 1, "a", "3.5", 3.5), ("Depth_m", 1, "a", "12d", None), ("salinity", 1, "a", "4,5", None),
                   ("Depth_m", 2, "a", " 7 ", 7.0), ("salinity", None, None, "1e3", 1000.0)}
