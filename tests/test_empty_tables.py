"""Tests that jobs combining stored rows with a feed return complete results if either is empty."""

from __future__ import annotations

import shutil

import pytest

from cyclespark.plans.shared_sql import MERGED_OBSERVATIONS_CTE
from cyclespark.sources.snapshot import SNAPSHOT_TABLES
from tests.helpers import assert_matches_sql, assert_rows_equal, write_parquet
from tests.results import REFERENCE_SQL, computed_ahead
from tests.test_plans_against_brute_force import (
    TOLERANCE,
    load_panel_months,
    probabilities,
)

STREAM_QUERIES_WITH_SQL = [
    "stream_cycle_episodes",
    "stream_merge_updates",
    "stream_feed_report",
]


@pytest.mark.parametrize(
    "emptied", ["observation_updates", "fact_macro_observations", "dim_indicators"]
)
def test_streaming_results_match_batch_results(spark, awkward_dir, tmp_path, emptied):
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "snapshot"))
    write_parquet(
        tmp_path / "snapshot" / f"{emptied}.parquet", SNAPSHOT_TABLES[emptied], []
    )
    with computed_ahead(
        spark, data_dir, [*STREAM_QUERIES_WITH_SQL, "stream_risk_scores"]
    ) as get_result:
        for name in STREAM_QUERIES_WITH_SQL:
            assert_matches_sql(get_result(name), data_dir, REFERENCE_SQL[name])
        expected = probabilities(
            load_panel_months(data_dir),
            load_panel_months(data_dir, MERGED_OBSERVATIONS_CTE),
        )
        assert bool(expected) == (emptied != "fact_macro_observations")
        assert_rows_equal(get_result("stream_risk_scores"), expected, TOLERANCE)
