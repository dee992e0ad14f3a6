"""Tests for batch job outputs, failure recovery and idempotency."""

from __future__ import annotations

import uuid
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, last_day, lit

from cyclespark import schemas
from cyclespark.jobs import audit, load, merge, risk, tailored, views
from cyclespark.jobs.runs import Run
from cyclespark.jobs.tailored import FeatureSelectionStore
from cyclespark.operators.changes import with_merge_actions
from cyclespark.plans import features_sql, loading_sql
from cyclespark.plans.catalog import QUERIES
from cyclespark.plans.workspace import SNAPSHOT_SETTINGS, Workspace
from cyclespark.sources import tables
from cyclespark.sources.folders import Folder
from cyclespark.sources.formats import CSV
from cyclespark.sources.landing import FEEDS, MARKET_BARS, SERIES_VALUES
from cyclespark.sources.snapshot import Snapshot
from cyclespark.sources.warehouse import LOADED_TABLES, PROBABILITY_TABLE, Warehouse
from tests.helpers import (
    to_decimal,
    assert_matches_sql,
    assert_rows_equal,
    day,
    make_indicator_row,
    parse_utc_timestamp,
    make_monthly_rows,
    collect_sorted_rows,
    update,
    write_snapshot,
)


class SimulatedCrash(Exception):
    """Simulates an application crash at the point where it is raised."""


def make_series_info_row(request_no, code, title="A title"):
    return (request_no, 1, code, title, "Monthly", None, None, None, None, None)


def make_bar_row(ticker, date_text, price="1", fetched="2025-10-01"):
    return (ticker, parse_utc_timestamp(fetched), date_text, *[price] * 5, "10")


@pytest.fixture
def workspace(spark, tmp_path):
    # The invalid records in these feeds are synthetic.
    snapshot = write_snapshot(
        tmp_path / "snapshot",
        dim_indicators=[make_indicator_row(7, "OLD")],
        fact_macro_observations=make_monthly_rows("OLD", "2020-01", [1, 2, 3], key=7),
        dim_tickers=[(name, 1, "equity", None, None, None) for name in ("GOOD", "BAD")],
        fact_market_prices=[("BAD", day("2025-07-01"), *[to_decimal(1)] * 5, 10)],
        raw_series_info=[
            make_series_info_row(9, "NEW"),
            make_series_info_row(3, "BROKEN"),
            make_series_info_row(5, "UNTITLED", None),
        ],
        raw_series_values=[
            (1, "NEW", "2020-01-01", "1.00005"),
            (1, "NEW", "2020-02-01", "."),
            (1, "BROKEN", "2020-01-01", "1"),
            (1, "BROKEN", "2020-02-30", "2"),
            (1, "OLD", "2020-02-01", "2"),
            (1, "OLD", "2020-03-01", "30"),
            (1, "OLD", "2020-04-01", "40"),
        ],
        raw_market_bars=[
            make_bar_row("GOOD", "Ticker", "GOOD"),
            make_bar_row("GOOD", "2025-07-01"),
            make_bar_row("BAD", "2025-07-01", "5"),
            make_bar_row("BAD", "2025-07-01", "2", fetched="2025-10-02"),
            make_bar_row("BAD", "2025-07-02", "n/a"),
            make_bar_row("STRANGER", "2025-07-01"),
        ],
        observation_updates=[
            update(1, "OLD", "2020-01-01", 10, "2025-08-01"),
            update(2, "old", "2020-01-01", 11, "2025-08-01"),
        ],
    )
    return Workspace(spark, snapshot)


def collect_warehouse_tables(warehouse):
    return {
        name: collect_sorted_rows(table.read())
        for name, table in warehouse.tables.items()
    }


def test_create_warehouse_resumes_partial_attempt(spark, workspace):
    partial_warehouse = workspace.empty_warehouse()
    partial_warehouse.indicators.replace(workspace.snapshot.indicators)
    warehouse = workspace.empty_warehouse()
    load.create_warehouse(warehouse, workspace.snapshot)
    assert {t.name for t in spark.catalog.listTables(warehouse.namespace)} == set(
        warehouse.tables
    )
    for name in LOADED_TABLES:
        catalog_df = spark.table(warehouse.sql_name(name))
        source_df = workspace.snapshot.read(name)
        assert (catalog_df.dtypes, collect_sorted_rows(catalog_df)) == (
            source_df.dtypes,
            collect_sorted_rows(source_df),
        )
    assert len(warehouse.indicators.folder.glob("*/rows/*")) == 1


def test_load_rejects_only_invalid_series_and_reports_reasons(workspace):
    warehouse = workspace.working_copy()
    run = workspace.new_run()
    snapshot = workspace.snapshot
    added_df = load.load_indicators(warehouse, snapshot.series_info, run)
    observation_load = load.validate_observations(
        warehouse, snapshot.series_values, snapshot.series_info, run
    )
    price_load = load.validate_prices(warehouse, snapshot.market_bars, run)

    assert collect_sorted_rows(added_df, "indicator_id", "indicator_code") == [
        (8, "BROKEN"),
        (9, "NEW"),
    ]
    invalid_df = run.read(load.INVALID_METADATA)
    assert collect_sorted_rows(invalid_df, "series_code", "reason") == [
        ("UNTITLED", "not_null")
    ]
    assert collect_sorted_rows(observation_load.append()) == [
        (1, 9, "NEW", day("2020-01-01"), Decimal("1.0001"))
    ]
    assert collect_sorted_rows(
        observation_load.failed(), "indicator_code", "status"
    ) == [
        ("BROKEN", "bad_row"),
        ("OLD", "already_stored"),
        ("UNTITLED", "unknown_series"),
    ]
    assert collect_sorted_rows(price_load.append(), "ticker") == [("GOOD",)]
    assert collect_sorted_rows(price_load.failed(), "ticker", "status") == [
        ("BAD", "bad_row"),
        ("STRANGER", "unknown_ticker"),
    ]


def test_load_recovers_from_crash_after_each_append(spark, workspace, monkeypatch):
    landing = workspace.land(*FEEDS)
    baseline_warehouse = workspace.working_copy()
    load.load_warehouse(baseline_warehouse, landing, workspace.new_run())

    original_create = Folder.create
    crashed_stages = set()

    def crash_once_before_each_marker(folder):
        if folder.parent.name == "finished" and folder.name not in crashed_stages:
            crashed_stages.add(folder.name)
            raise SimulatedCrash
        original_create(folder)

    warehouse = Warehouse(
        spark, (workspace.folder / "broken").path, origin=workspace.snapshot
    )
    run = workspace.new_run()
    monkeypatch.setattr(Folder, "create", crash_once_before_each_marker)
    for _ in range(3):
        with pytest.raises(SimulatedCrash):
            load.load_warehouse(warehouse, landing, run)
    assert load.load_warehouse(warehouse, landing, run) == ["prices"]
    assert collect_warehouse_tables(warehouse) == collect_warehouse_tables(
        baseline_warehouse
    )
    assert ("NEW", "loaded") in collect_sorted_rows(
        run.read(load.OBSERVATION_REPORT), "indicator_code", "status"
    )

    load.load_warehouse(warehouse, landing, workspace.new_run())
    assert collect_warehouse_tables(warehouse) == collect_warehouse_tables(
        baseline_warehouse
    )


@pytest.mark.parametrize("meanwhile", ["load", "merge", "bad_file", "good_file"])
def test_load_interrupted_after_report_revalidates_on_resume(workspace, meanwhile):
    warehouse = workspace.working_copy()
    run = workspace.new_run()
    landing = workspace.land(*FEEDS)
    load.validate_prices(warehouse, landing.read(MARKET_BARS), run)

    def write_landing_bar(price):
        rows = [make_bar_row("GOOD", "2025-07-02", price)]
        landing.write(
            MARKET_BARS,
            workspace.spark.createDataFrame(rows, schemas.MARKET_BARS_SCHEMA),
        )

    other_run_args = warehouse, landing.read(MARKET_BARS), workspace.new_run()
    intervening_action, expected_status, expected_days = {
        "load": (
            lambda: load.validate_prices(*other_run_args).append(),
            "already_stored",
            [1],
        ),
        "merge": (lambda: merge.merge_prices(*other_run_args), "already_stored", [1]),
        "bad_file": (lambda: write_landing_bar("n/a"), "bad_row", []),
        "good_file": (lambda: write_landing_bar("2"), "loaded", [1, 2]),
    }[meanwhile]
    intervening_action()
    load.validate_prices(warehouse, landing.read(MARKET_BARS), run).append()
    stored_rows = collect_sorted_rows(
        warehouse.prices.read().where("ticker = 'GOOD'"), "trade_date"
    )
    assert [trade_date.day for (trade_date,) in stored_rows] == expected_days
    assert ("GOOD", expected_status) in collect_sorted_rows(
        run.read(load.PRICE_REPORT), "ticker", "status"
    )


def test_onboarding_ticker_backfills_prices(spark, workspace):
    warehouse = workspace.empty_warehouse()
    run = workspace.new_run()
    load.create_warehouse(warehouse, workspace.snapshot)
    rows = [
        ("GOOD", 9),
        ("STRANGER", 2),
        ("STRANGER", 2),
        ("ELEVENCHARS", 2),
        ("HOMELESS", None),
    ]
    rows += [("TWICE", 1), ("TWICE", 2)]
    tickers_df = spark.createDataFrame(
        [(*row, "sector", *[None] * 3) for row in rows], schemas.TICKERS_SCHEMA
    )
    for _ in range(2):
        report_df = load.onboard_tickers(
            warehouse, tickers_df, workspace.snapshot.market_bars, run
        )
        loaded_df = report_df.where("bars_added > 0")
        assert collect_sorted_rows(
            loaded_df, "ticker", "status", "economy_id", "source"
        ) == [
            ("GOOD", "already_listed", 1, None),
            ("STRANGER", "added", 2, "Yahoo Finance"),
        ]
    assert dict(
        collect_sorted_rows(run.read(load.REJECTED_TICKERS), "ticker", "reason")
    ) == {
        "ELEVENCHARS": "too_long",
        "HOMELESS": "incomplete",
        "TWICE": "listed_twice",
    }
    load.onboard_tickers(
        warehouse, tickers_df, workspace.snapshot.market_bars, workspace.new_run()
    )
    for name in ("dim_tickers", "fact_market_prices"):
        catalog_df = spark.table(warehouse.sql_name(name))
        assert collect_sorted_rows(catalog_df, "ticker") == [
            ("BAD",),
            ("GOOD",),
            ("STRANGER",),
        ]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_merge_reports_actions_after_compaction(
    spark, awkward_dir, monkeypatch, in_catalog
):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", 1)
    monkeypatch.setattr(tables, "COMPACT_AT_SHARE", 0)
    workspace = Workspace(spark, awkward_dir)
    warehouse = workspace.working_copy(in_catalog)
    changes_df = merge.merge_observations(
        warehouse, workspace.snapshot.updates, workspace.new_run()
    )
    assert not warehouse.observations.parts()[1]
    merged_df = with_merge_actions(
        warehouse.observations.read(), changes_df, schemas.OBSERVATION_KEY
    )
    assert_matches_sql(merged_df, awkward_dir, loading_sql.MERGE_OBSERVATION_UPDATES)


def test_catalog_upsert_avoids_full_table_rewrite(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", 3)
    workspace = Workspace(spark, sample_dir)
    warehouse = workspace.working_copy(in_catalog=True)
    views.define_views(warehouse, SNAPSHOT_SETTINGS)
    economy_id, indicator_id, indicator_code, *_ = (
        workspace.snapshot.observations.first()
    )
    for value in range(4):
        rows = make_monthly_rows(
            indicator_code, "2030-01", [value], economy_id, indicator_id
        )
        warehouse.observations.upsert(
            spark.createDataFrame(rows, schemas.OBSERVATIONS_SCHEMA)
        )
        latest_df = spark.table(warehouse.sql_name("v_latest_indicator_values"))
        assert collect_sorted_rows(
            latest_df.where("year(obs_date) = 2030"), "value"
        ) == [(value,)]
    source_location = workspace.snapshot.location("fact_macro_observations")
    assert warehouse.folder.size() < source_location.size() / 20
    assert len(spark.catalog.listTables(f"{warehouse.namespace}_parts")) == 4


def test_labels_are_saved_as_csv(spark, awkward_dir, folder):
    QUERIES["forward_targets"](spark, awkward_dir, output=folder.path)
    sql = f"SELECT economy_id, obs_date, target_h6 AS target FROM ({features_sql.FORWARD_TARGETS})"
    assert_matches_sql(
        risk.RiskStore(folder, stage_format=CSV).labels.read(), awkward_dir, sql
    )


def test_screening_saves_panel_labels_and_results_ranked_per_economy(
    spark, awkward_dir, tmp_path
):
    QUERIES["screen_indicators"](spark, awkward_dir, output=str(tmp_path))
    store = risk.RiskStore(Folder(spark, str(tmp_path)))
    sql = f"SELECT economy_id, obs_date, target_h6 AS target FROM ({features_sql.FORWARD_TARGETS})"
    assert_matches_sql(store.labels.read(), awkward_dir, sql)
    assert_matches_sql(store.panel.read(), awkward_dir, features_sql.MONTHLY_PANEL)
    screening_pdf = pd.concat(
        map(pd.read_csv, sorted(tmp_path.glob("screening/*/rows/*/*.csv")))
    )
    sort_keys = list(
        zip(screening_pdf.economy_id, -screening_pdf.mean_pr_auc.fillna(-1).round(9))
    )
    assert len(set(sort_keys)) > 20 and sort_keys == sorted(sort_keys)


def test_pooled_model_is_saved_with_per_economy_scaling(spark, awkward_dir, folder):
    summary_df = QUERIES["pooled_recession_model"](
        spark, awkward_dir, output=folder.path
    )
    models_df = risk.RiskStore(folder).models.read()
    term_columns = ["feature", "coefficient", "intercept"]
    assert collect_sorted_rows(
        models_df.select(term_columns).distinct()
    ) == collect_sorted_rows(summary_df, *term_columns)
    assert models_df.select("mean", "scale").distinct().count() > 2 * summary_df.count()


def test_held_out_values_do_not_leak_into_feature_selection_or_training(
    spark, awkward_dir, folder
):
    snapshot = Snapshot(spark, awkward_dir)
    tailored.train_on_chosen_features(
        snapshot.observations, snapshot.indicator_groups, folder / "first"
    )
    baseline_store = FeatureSelectionStore(folder / "first")
    held_out_df = (
        baseline_store.labels.read()
        .where("is_held_out")
        .selectExpr("economy_id", "obs_date AS month")
    )
    perturbed_df = (
        snapshot.observations.withColumn("month", last_day("obs_date"))
        .join(
            held_out_df.withColumn("factor", lit(-1)), ["economy_id", "month"], "left"
        )
        .withColumn("value", col("value") * coalesce("factor", lit(1)))
    )
    tailored.train_on_chosen_features(
        perturbed_df, snapshot.indicator_groups, folder / "second"
    )
    perturbed_store = FeatureSelectionStore(folder / "second")
    assert_rows_equal(
        perturbed_store.models.read(), collect_sorted_rows(baseline_store.models.read())
    )
    assert collect_sorted_rows(
        perturbed_store.common.scores.read()
    ) != collect_sorted_rows(baseline_store.common.scores.read())

    fitted, unfitted, all_economies = (
        set(collect_sorted_rows(table.read(), "economy_id"))
        for table in (
            baseline_store.models,
            baseline_store.common.unfitted,
            baseline_store.labels,
        )
    )
    assert fitted and unfitted == all_economies - fitted


def test_merges_quarantine_invalid_rows_and_are_idempotent(workspace):
    warehouse = workspace.working_copy()
    run = workspace.new_run()
    snapshot = workspace.snapshot
    observation_changes_df = merge.merge_observations(warehouse, snapshot.updates, run)
    price_changes_df = merge.merge_prices(warehouse, snapshot.market_bars, run)
    assert collect_sorted_rows(observation_changes_df, "value", "action") == [
        (10, "updated")
    ]
    assert collect_sorted_rows(price_changes_df, "ticker", "close", "action") == [
        ("BAD", 2, "updated"),
        ("GOOD", 1, "inserted"),
    ]
    assert collect_sorted_rows(run.read(merge.UNKNOWN_SERIES_UPDATES), "update_id") == [
        (2,)
    ]
    assert collect_sorted_rows(
        run.read(merge.QUARANTINED_BARS), "ticker", "reason"
    ) == [
        ("BAD", "bad_number"),
        ("STRANGER", "unknown_ticker"),
    ]

    merged_tables = collect_warehouse_tables(warehouse)
    second_run = workspace.new_run()
    assert merge.merge_observations(warehouse, snapshot.updates, second_run).isEmpty()
    assert merge.merge_prices(warehouse, snapshot.market_bars, second_run).isEmpty()
    assert collect_warehouse_tables(warehouse) == merged_tables


@pytest.mark.parametrize("in_catalog", [False, True])
def test_full_refresh_replaces_series_history(workspace, in_catalog):
    warehouse = workspace.working_copy(in_catalog)
    run = workspace.new_run()
    warehouse.observations.append(
        workspace.spark.createDataFrame(
            make_monthly_rows("OTHER", "2020-01", [5]), schemas.OBSERVATIONS_SCHEMA
        )
    )
    expected = make_monthly_rows("OTHER", "2020-01", [5]) + make_monthly_rows(
        "OLD", "2020-02", [2, 30, 40], key=7
    )
    for attempt, expected_counts in [
        (run, (1, 1, 1, 1)),
        (run, (1, 1, 1, 1)),
        (workspace.new_run(), (0, 0, 0, 3)),
    ]:
        report_df = merge.refresh_histories(
            warehouse, workspace.snapshot.series_values, attempt
        )
        assert collect_sorted_rows(report_df) == [(1, "OLD", *expected_counts)]
        assert collect_sorted_rows(warehouse.observations.read()) == expected


def test_repeated_merge_syncs_stale_catalog(spark, workspace):
    catalog_warehouse = workspace.working_copy(in_catalog=True)
    catalog_warehouse.declare()
    merge.merge_observations(
        workspace.working_copy(), workspace.snapshot.updates, workspace.new_run()
    )
    merge.merge_observations(
        catalog_warehouse, workspace.snapshot.updates, workspace.new_run()
    )
    catalog_df = spark.table(catalog_warehouse.sql_name("fact_macro_observations"))
    assert collect_sorted_rows(catalog_df, "value") == [(2,), (3,), (10,)]


def test_audit_saves_violations_without_modifying_tables(workspace):
    warehouse = workspace.working_copy()
    run = workspace.new_run()
    audit.audit_feeds(warehouse, {SERIES_VALUES: workspace.snapshot.series_values}, run)
    violations_df = run.read(audit.violations_table_name(SERIES_VALUES))
    assert collect_sorted_rows(
        violations_df, "indicator_code", "date_text", "rule"
    ) == [
        ("BROKEN", "2020-01-01", "foreign_key"),
        ("BROKEN", "2020-02-30", "date"),
        ("BROKEN", "2020-02-30", "foreign_key"),
        ("NEW", "2020-01-01", "foreign_key"),
        ("OLD", "2020-02-01", "stored_key"),
        ("OLD", "2020-03-01", "stored_key"),
    ]
    assert not any(table.is_written() for table in warehouse.tables.values())


def test_views_reflect_table_updates_and_match_queries(spark, awkward_dir, tmp_path):
    workspace = Workspace(spark, awkward_dir)
    warehouse = workspace.working_copy(in_catalog=True)
    views.define_views(warehouse, SNAPSHOT_SETTINGS)
    assert all(spark.table(warehouse.sql_name(view)).columns for view in views.VIEWS)
    merge.merge_observations(warehouse, workspace.snapshot.updates, workspace.new_run())
    load.load_warehouse(warehouse, workspace.land(*FEEDS), workspace.new_run())

    warehouse.export(Snapshot(spark, str(tmp_path)))
    for view in views.VIEWS:
        view_df = spark.sql(f"SELECT * FROM {warehouse.sql_name(view)}")
        query_df = QUERIES[view.removeprefix("v_")](spark, str(tmp_path))
        assert view_df.dtypes == query_df.dtypes
        assert collect_sorted_rows(view_df) == collect_sorted_rows(query_df)


def test_risk_refresh_resumes_and_replaces_probabilities_only_on_publish(
    spark, awkward_dir, folder
):
    snapshot = Snapshot(spark, awkward_dir)
    run = Run(spark, (folder / "run").path)
    warehouse = Warehouse(
        spark, folder.path, origin=snapshot, namespace=f"risk_{uuid.uuid4().hex}"
    )
    stale_rows = [(404, day("2000-01-31"), Decimal("0.5"))]
    warehouse.probabilities.replace(
        spark.createDataFrame(stale_rows, schemas.PROBABILITIES_SCHEMA)
    )

    def collect_published_rows():
        return collect_sorted_rows(spark.table(warehouse.sql_name(PROBABILITY_TABLE)))

    completed_stages = risk.refresh_risk(
        warehouse, snapshot.updates, run, until="train"
    )
    assert (completed_stages, collect_published_rows()) == (
        ["merge", "panel", "labels", "model_input", "train"],
        stale_rows,
    )
    assert risk.refresh_risk(warehouse, snapshot.updates, run) == ["publish"]
    assert risk.refresh_risk(warehouse, snapshot.updates, run) == []

    store = risk.RiskStore(run.folder)
    assert collect_published_rows() == [
        (
            economy_id,
            month,
            Decimal(str(probability)).quantize(Decimal("1e-4"), ROUND_HALF_UP),
        )
        for economy_id, month, probability in collect_sorted_rows(store.scores.read())
    ]
    reasons = dict(collect_sorted_rows(store.unfitted.read(), "economy_id", "reason"))
    assert (reasons[7], reasons[8]) == ("one_class", "no_complete_months")
    assert not set(reasons) & {
        economy_id for economy_id, *_ in collect_published_rows()
    }


def test_run_rejects_unknown_stage(spark, tmp_path):
    with pytest.raises(ValueError, match="not one of the stages"):
        Run(spark, str(tmp_path)).advance({"only": list}, until="other")
