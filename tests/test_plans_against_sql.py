"""Check every query that has reference SQL against the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.helpers import assert_matches_sql
from tests.results import REFERENCE_SQL, computed_ahead


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    with computed_ahead(spark, data_dir, REFERENCE_SQL) as results:
        yield results


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(result_of, data_dir, name):
    assert_matches_sql(result_of(name), data_dir, REFERENCE_SQL[name])
