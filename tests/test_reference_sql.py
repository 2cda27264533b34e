"""Every analysis job equals its DuckDB reference statement at sf0.01."""

import pytest

from fathomkit.operators.reference_sql import REFERENCE_SQL
from fathomkit.plans import analyses
from support import assert_frames_match, data_dir, duck_query

NAMES = [n for n in REFERENCE_SQL if hasattr(analyses, n)]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, name):
    folder = data_dir("sf0.01")
    got = getattr(analyses, name)(spark, folder).toPandas()
    want = duck_query(REFERENCE_SQL[name], folder)
    assert_frames_match(got, want)
