"""Tests for how often the SQL views scan the observations and how they handle edge-case rows."""

from __future__ import annotations

import re

import pytest

from cyclespark.jobs import merge, views
from cyclespark.operators.selection import union_by_name
from cyclespark.plans.workspace import SNAPSHOT_SETTINGS, Workspace
from cyclespark.session import configured
from tests.helpers import (
    to_decimal,
    day,
    make_indicator_row,
    make_monthly_rows,
    collect_sorted_rows,
    update,
    write_snapshot,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def serve(spark):
    def create_views(data_dir):
        workspace = Workspace(spark, data_dir)
        warehouse = workspace.working_copy(in_catalog=True)
        views.define_views(warehouse, SNAPSHOT_SETTINGS)
        return workspace, warehouse, lambda name: spark.table(warehouse.sql_name(name))

    return create_views


def test_unioned_view_counts_reuse_scans(spark, sample_dir, serve, capsys):
    *_, read_view = serve(sample_dir)
    with configured(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        union_by_name(
            read_view(name).groupBy("economy_id").count() for name in views.VIEWS
        ).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"FileScan parquet \S*fact_macro_observations", plan)) == 4
    assert "dense_rank" not in plan


def test_revised_table_is_read_without_shuffle_when_auto_broadcast_is_disabled(
    spark, tmp_path, serve, monkeypatch, capsys
):
    monkeypatch.setattr("cyclespark.sources.tables.COMPACT_AT_SHARE", float("inf"))
    workspace, warehouse, read_view = serve(
        write_snapshot(
            tmp_path,
            dim_indicators=[make_indicator_row(1, "A")],
            fact_macro_observations=make_monthly_rows("A", "2025-01", [1, 2, 3]),
            observation_updates=[update(1, "A", "2025-02-01", 20, "2025-09-01")],
        )
    )
    with configured(spark, NO_BROADCAST_CONF):
        merge.merge_observations(
            warehouse, workspace.snapshot.updates, workspace.new_run()
        )
        observations_df = read_view("fact_macro_observations")
        observations_df.explain()
        assert collect_sorted_rows(observations_df) == make_monthly_rows(
            "A", "2025-01", [1, 20, 3]
        )
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_change_view_keeps_null_keys_duplicate_ids_and_series_without_history(
    tmp_path, serve
):
    rows = [
        *make_monthly_rows("A", "2025-01", [1, 2], economy=None),
        *make_monthly_rows(None, "2025-01", [3, 4]),
        *make_monthly_rows("A", "2025-01", [5, None]) * 2,
        *make_monthly_rows("B", "2025-02", [6], key=2),
        (1, 1, "UNDATED", None, to_decimal(7)),
        *make_monthly_rows("UNLISTED", "2025-01", [8, 9], key=3),
    ]
    indicator_rows = [
        make_indicator_row(1, "A"),
        make_indicator_row(2, "B"),
        make_indicator_row(2, "B"),
    ]
    *_, read_view = serve(
        write_snapshot(
            tmp_path, dim_indicators=indicator_rows, fact_macro_observations=rows
        )
    )
    columns = "economy_id", "indicator_code", "current_value", "previous_month_value"
    assert collect_sorted_rows(read_view("v_indicator_change"), *columns) == [
        (None, "A", 2, 1),
        (1, None, 4, 3),
        (1, "A", None, 5),
        (1, "B", 6, None),
        (1, "B", 6, None),
    ]


def test_event_studies_exclude_rows_with_null_economy_id(tmp_path, serve):
    economy_by_ticker = {"HOME": 0, "STRAY": None}
    *_, read_view = serve(
        write_snapshot(
            tmp_path,
            fact_macro_observations=[
                row
                for economy in economy_by_ticker.values()
                for code in ("REGIME", "CREDIT")
                for row in make_monthly_rows(code, "2025-01", [0, 1], economy)
            ],
            dim_tickers=[
                (*pair, "equity", None, None, None)
                for pair in economy_by_ticker.items()
            ],
            fact_market_prices=[
                (t, day("2025-01-15"), *[to_decimal(1)] * 5, 1)
                for t in economy_by_ticker
            ],
        )
    )
    assert (
        collect_sorted_rows(read_view("v_economic_cycle_episodes"), "economy_id")
        == [(None,)] * 2 + [(0,)] * 2
    )
    assert collect_sorted_rows(read_view("v_indicator_event_study"), "economy_id") == [
        (0,),
        (0,),
    ]
    assert collect_sorted_rows(read_view("v_market_event_study"), "ticker") == [
        ("HOME",)
    ]
