"""Tests for the physical plan and edge-case handling of feature correlations."""

from __future__ import annotations

import re

from cyclespark.modelling.collinearity import feature_correlations
from cyclespark.operators import ordering
from cyclespark.session import configured
from cyclespark.sources.snapshot import Snapshot
from tests.helpers import to_decimal, assert_rows_equal, make_monthly_rows, observations


def test_panel_sort_partitions_scale_with_row_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 2)
    for num_months in (600, 900):
        feature_correlations(
            observations(spark, make_monthly_rows("A", "1950-01", [1] * num_months))
        ).explain()
        exchange_pattern = (
            r"Exchange hashpartitioning\(economy_id#\w+, indicator_code#\w+, (\d+)\)"
        )
        assert str(num_months // 2) in re.findall(
            exchange_pattern, capsys.readouterr().out
        )


def test_feature_filter_is_pushed_down_without_extra_scans(spark, sample_dir, capsys):
    full_plan_conf = {
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, full_plan_conf):
        feature_correlations(Snapshot(spark, sample_dir).observations).explain()
    scans = re.findall("FileScan.*", capsys.readouterr().out)
    assert sorted("In(indicator_code" in scan for scan in scans) == [False, False, True]


def test_any_row_extends_calendar_but_invalid_rows_form_no_pairs(spark):
    observations_df = observations(
        spark,
        make_monthly_rows("CREDIT", "2025-01", [1, 2, 3]),
        make_monthly_rows("TWICE", "2025-01", [6, 4, 2]) * 2,
        make_monthly_rows("LATE", "2025-01", [None, 4, 6]),
        make_monthly_rows("STALE", "1980-01", [7]),
        make_monthly_rows("EMPTY", "2025-04", [None]),
        make_monthly_rows(None, "2025-04", [8, None]),
        [(1, 1, "UNDATED", None, to_decimal(9))],
        make_monthly_rows("CREDIT", "2025-01", [1, 2], economy=None),
        make_monthly_rows("STRAY", "2025-01", [1, 2], economy=None),
        make_monthly_rows("ALONE", "2025-01", [1, 2], economy=2),
    )
    expected = [
        (1, "TWICE", "CREDIT", 5, -1.0),
        (1, "LATE", "CREDIT", 4, 1.0),
        (1, "STALE", "CREDIT", 5, None),
    ]
    assert_rows_equal(feature_correlations(observations_df), expected)
    assert_rows_equal(feature_correlations(observations(spark)), [])
