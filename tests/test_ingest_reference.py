"""Load, build, CSV ingest, group and slice jobs equal their DuckDB statements."""

import pytest

from fathomkit.plans import ingest
from fathomkit.plans.ingest_sql import INGEST_REFERENCE_SQL
from support import assert_frames_match, data_dir, duck_query


def _flatten_lists(df):
    for c in df.columns:
        if df[c].dtype == object and df[c].map(lambda v: v is not None and not isinstance(v, str)
                                               and hasattr(v, "__len__")).any():
            df[c] = df[c].map(lambda v: None if v is None else "|".join(list(v)))
    return df


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(INGEST_REFERENCE_SQL))
def test_job_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    got = _flatten_lists(getattr(ingest, name)(spark, folder).toPandas())
    want = _flatten_lists(duck_query(INGEST_REFERENCE_SQL[name], folder))
    assert_frames_match(got, want)


CSV_JOBS = ["csv_drop_ingest", "csv_ingest_validation", "csv_bad_timestamps", "csv_schema_report",
            "drop_file_versions"]


@pytest.mark.parametrize("name", CSV_JOBS)
def test_csv_jobs_at_larger_scale(spark, name):
    """sf0.1 holds more file versions, offsets, space separators, repeated headers."""
    folder = data_dir("sf0.1")
    got = _flatten_lists(getattr(ingest, name)(spark, folder).toPandas())
    want = _flatten_lists(duck_query(INGEST_REFERENCE_SQL[name], folder))
    assert_frames_match(got, want)
