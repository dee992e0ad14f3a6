"""Tests for the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrow_udf,
    coalesce,
    col,
    expr,
    floor,
    get,
    input_file_name,
    lit,
    spark_partition_id,
    when,
)

from cyclespark import schemas
from cyclespark.modelling import folds, inputs, screening, tailored
from cyclespark.modelling.labels import forward_targets
from cyclespark.operators import (
    event_studies,
    joins,
    ordering,
    panels,
    regimes,
    spans,
    status,
)
from cyclespark.operators.changes import with_merge_actions
from cyclespark.plans import events, exploration
from cyclespark.plans import status as status_plans
from cyclespark.plans.catalog import QUERIES
from cyclespark.session import configured
from cyclespark.sources.folders import materialize
from cyclespark.sources.snapshot import Snapshot
from cyclespark.sources.tables import Table
from cyclespark.sources.warehouse import Warehouse
from tests.helpers import (
    make_monthly_rows,
    observations,
    collect_sorted_rows,
    write_snapshot,
)

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__
    in (status_plans.__name__, events.__name__, exploration.__name__)
]
SINGLE_PASS_MODEL_QUERIES = [
    "evaluate_holdout",
    "holdout_curves",
    "probability_calibration",
    "compare_feature_sets",
    "compare_horizons",
    "cross_validate_with_gap",
    "sign_check_elimination",
    "walk_forward_backtest",
    "feature_vif",
    "vif_elimination",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    """Skewed observations: 40 economies with 20 series each, one of which has 2,000 more."""
    series_id = floor(col("id") / 60)
    month = col("id") % 60
    is_extra_series = series_id >= 800
    code = get(
        lit(["REGIME", "TRIGGER"]), when(~is_extra_series, series_id % 20).cast("int")
    )
    return spark.range(2800 * 60).select(
        when(is_extra_series, 0).otherwise(floor(series_id / 20)).alias("economy_id"),
        series_id.alias("indicator_id"),
        coalesce(code, series_id.cast("string")).alias("indicator_code"),
        add_months(lit("2020-01-01"), month.cast("int")).alias("obs_date"),
        (month % 20 > 15).cast("decimal(14,4)").alias("value"),
    )


@pytest.fixture
def many_keys(monkeypatch):
    """Simulate too many changed keys to broadcast, in a table too large for them to trigger compaction."""
    monkeypatch.setattr(spans, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("cyclespark.sources.tables.COMPACT_AT_SHARE", float("inf"))


@pytest.fixture
def crowded_dir(tmp_path, monkeypatch):
    """Snapshot of 400 economies with one recession each and enough credit spread rows for 40 tasks."""
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 30)
    rows = [
        row
        for economy in range(400)
        for code in ("REGIME", "CREDIT")
        for row in make_monthly_rows(code, "2020-01", [0, 1, 1], economy)
    ]
    return write_snapshot(
        tmp_path, fact_macro_observations=rows, indicator_groups=[("CREDIT", "credit")]
    )


def assert_small_partitions(df, partition_col):
    """Assert that ``df`` has all 1,200 months of ``crowded_dir``, with under 10% in each partition."""
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    assert sum(sizes) == 1200 and max(sizes) < 120


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_python_udfs_broadcasts_and_single_partitions(
    spark, sample_dir, plan_of, name
):
    with configured(spark, CLUSTER_LIKE_CONF):
        plan = plan_of(QUERIES[name](spark, sample_dir))
    assert not re.findall("Python|Broadcast|CartesianProduct|SinglePartition", plan)


@pytest.mark.parametrize("name", SINGLE_PASS_MODEL_QUERIES)
def test_model_queries_use_one_scan_and_one_python_udf_pass(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert re.findall(r"\w+Python|FileScan|Join", plan) == [
        "ArrowEvalPython",
        "FileScan",
    ]


def test_monthly_panel_scans_fact_table_twice(spark, sample_dir, plan_of):
    panel = panels.monthly_panel(Snapshot(spark, sample_dir).observations)
    panel.collect()
    assert plan_of(panel).split("Initial Plan")[0].count("FileScan") == 2


@pytest.mark.parametrize(
    "name, order",
    [
        ("market_event_study", ["ticker", "trade_date"]),
        ("indicator_event_study", ["indicator_id", "obs_date"]),
    ],
)
def test_event_study_is_sorted_with_one_shuffle(
    spark, sample_dir, plan_of, name, order
):
    study = QUERIES[name](spark, sample_dir)
    assert plan_of(study).split("Window")[0].count("Exchange") == 1
    keys = study.select("economy_id", "episode_number", *order).collect()
    assert keys == sorted(keys)


def test_episodes_query_pushes_down_regime_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(QUERIES["economic_cycle_episodes"](spark, sample_dir))
    assert "EqualTo(indicator_code,REGIME)" in plan
    assert "indicator_id" not in plan


@pytest.mark.parametrize(
    "operator",
    [
        panels.monthly_panel,
        lambda df: event_studies.build_indicator_study(
            df, regimes.get_recession_starts(df)
        ),
        lambda df: event_studies.get_anchor_values(
            df, regimes.get_recession_starts(df)
        ),
        lambda df: status.compare_latest_to_history(df, regimes.build_episodes(df)),
        lambda df: screening.fold_scores(
            panels.monthly_panel(df), forward_targets(df), [6]
        ),
    ],
    ids=["panel", "event_study", "anchors", "history", "screening"],
)
def test_skewed_economy_is_spread_across_partitions(spark, lopsided, operator):
    with configured(spark, CLUSTER_LIKE_CONF):
        sizes = [
            row["count"]
            for row in operator(lopsided)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert max(sizes) < 0.25 * sum(sizes)


def test_aqe_splits_partitions_still_skewed_after_salting(spark, lopsided, plan_of):
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    series_df = spark.range(100_000).select(
        when(col("id") < 40, col("id")).otherwise(0).alias("economy_id"),
        col("id").cast("string").alias("indicator_code"),
    )
    with configured(spark, CLUSTER_LIKE_CONF | skew_conf):
        joined_df = joins.salted_join(series_df, panels.get_calendar_bounds(lopsided))
        assert len(joined_df.collect()) == 100_000
        assert "skew=true" in plan_of(joined_df)


def test_materialized_labels_are_not_broadcast(lopsided, plan_of):
    panel = materialize(panels.monthly_panel(lopsided), "panel")
    labels = forward_targets(lopsided).withColumnRenamed("target_h6", "target")
    assert "Broadcast" not in plan_of(
        inputs.align_model_input(panel, materialize(labels, "saved"))
    )


def modify_boundary_rows(spark, table):
    """Update and delete the rows on either side of an unchanged row. Return the expected rows."""
    other_rows = make_monthly_rows("B", "2025-01", [7, 8])
    table.replace(
        observations(spark, make_monthly_rows("A", "2025-01", [1, 2, 3, 4]), other_rows)
    )
    revised = observations(spark, make_monthly_rows("A", "2025-02", [20, None], step=2))
    table.upsert(
        revised.withColumn("action", expr("if(value IS NULL, 'removed', 'updated')"))
    )
    return make_monthly_rows("A", "2025-01", [1, 20, 3]) + other_rows


@pytest.mark.parametrize("buckets", [1, spans.BUCKETS])
def test_read_with_many_changed_keys_avoids_key_broadcast_and_shuffle_join(
    spark, folder, plan_of, many_keys, monkeypatch, buckets
):
    monkeypatch.setattr(spans, "BUCKETS", buckets)
    table = Table(
        folder / "table", schemas.OBSERVATIONS_SCHEMA, schemas.OBSERVATION_KEY
    )
    expected = modify_boundary_rows(spark, table)
    assert collect_sorted_rows(table.read()) == expected
    (join,) = re.findall(r"\w+Join.*", plan_of(table.read()))
    assert join.startswith("BroadcastHashJoin") and "span_bucket" in join

    reinserted = make_monthly_rows("A", "2025-04", [40])
    table.append(observations(spark, reinserted))
    assert collect_sorted_rows(table.read()) == sorted(expected + reinserted)


def test_feature_selection_does_not_broadcast_label_history(spark, lopsided, plan_of):
    panel = materialize(panels.monthly_panel(lopsided), "panel")
    targets = materialize(
        tailored.mark_holdout_targets(forward_targets(lopsided)), "targets"
    )
    assert "Broadcast" not in plan_of(screening.screen(panel, targets))
    features = spark.createDataFrame(
        [(1, 6, "is_inverted", 0)], tailored.FEATURE_SCHEMA
    )
    plan = plan_of(tailored.model_input(panel, targets, features))
    assert not re.findall("BroadcastHashJoin.*obs_date", plan)


def test_typical_path_partitions_scale_with_row_count(spark, crowded_dir):
    assert_small_partitions(
        events.typical_indicator_path(spark, crowded_dir), spark_partition_id()
    )


def test_event_study_by_group_output_files_scale_with_row_count(spark, crowded_dir):
    assert_small_partitions(
        events.event_study_by_group(spark, crowded_dir), input_file_name()
    )


def test_event_study_range_partitions_scale_with_row_count(spark, crowded_dir):
    study = events.indicator_event_study(spark, crowded_dir)
    assert_small_partitions(study, spark_partition_id())
    keys = study.select(
        "economy_id", "episode_number", "indicator_id", "obs_date"
    ).collect()
    assert keys == sorted(keys)


def test_pivot_runs_after_shuffle_in_bounded_partitions(spark, crowded_dir, plan_of):
    wide_df = exploration.pivot_wide(spark, crowded_dir)
    assert "Aggregate" not in plan_of(wide_df).split("Exchange")[-1]
    assert_small_partitions(wide_df, spark_partition_id())


def test_sql_reads_merged_table_without_shuffle(spark, folder, plan_of, many_keys):
    warehouse = Warehouse(spark, folder.path, namespace="masked")
    expected = modify_boundary_rows(spark, warehouse.observations)
    with configured(spark, CLUSTER_LIKE_CONF):
        table_df = spark.table(warehouse.sql_name("fact_macro_observations"))
        assert "Exchange hashpartitioning" not in plan_of(table_df)
        assert collect_sorted_rows(table_df) == expected


def test_merge_actions_shuffle_only_rows_in_changed_key_ranges(
    spark, plan_of, many_keys
):
    df = materialize(
        observations(spark, make_monthly_rows("A", "2025-01", [1, 2, 3, 4])), "rows"
    )
    revised = observations(spark, make_monthly_rows("A", "2025-02", [2, 4], step=2))
    changes = revised.withColumn("action", lit("updated"))
    with configured(spark, CLUSTER_LIKE_CONF):
        merged = with_merge_actions(df, changes, schemas.OBSERVATION_KEY)
        plan_above_scan = plan_of(merged).split("FileScan")[0]
    assert re.findall(r"Exchange|\w+Join", plan_above_scan)[-1] == "BroadcastHashJoin"
    expected = [(1, "kept"), (2, "updated"), (3, "kept"), (4, "updated")]
    assert collect_sorted_rows(merged, "value", "action") == expected


def test_history_arrow_batches_stay_under_five_megabytes(spark):
    @arrow_udf("long")
    def batch_bytes(months: pa.Array) -> pa.Array:
        return pa.array([months.nbytes] * len(months))

    df = (
        spark.newSession()
        .range(1_000_000)
        .selectExpr(
            "id div 400 AS economy_id",
            "date_from_unix_date(int(id % 400)) AS obs_date",
            "double(id) AS credit",
            "0 AS target",
        )
    )
    single_partition_df = folds.collect_histories(df, ["credit"]).repartition(1)
    assert (
        single_partition_df.select(F.max(batch_bytes("months"))).first()[0] < 5_000_000
    )


def test_event_difference_partitions_scale_with_row_count(spark, crowded_dir):
    differences = events.indicator_event_difference(spark, crowded_dir)
    assert_small_partitions(differences, spark_partition_id())


@pytest.mark.parametrize("name", ["event_study_by_group", "pivot_wide"])
def test_scan_is_split_into_small_partitions(spark, crowded_dir, folder, name):
    snapshot = Snapshot(spark, crowded_dir)
    copy_dir = folder / "copy"
    snapshot.observations.repartition(30).write.parquet(
        (copy_dir / "fact_macro_observations.parquet").path
    )
    snapshot.indicator_groups.write.parquet(
        (copy_dir / "indicator_groups.parquet").path
    )
    # Count each file as 4 MB, and stop Spark from splitting the scan just to use idle cores.
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")

    assert QUERIES[name](session, copy_dir.path).count() == 1200
    partition_counts = (
        Snapshot(session, copy_dir.path)
        .observations.groupBy(spark_partition_id())
        .count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(sizes) == 2400 and max(sizes) < 240


def test_explicit_max_partition_bytes_is_not_overridden(spark, crowded_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    events.indicator_event_difference(session, crowded_dir)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "32m"


def test_recession_start_partitions_scale_with_row_count(spark, crowded_dir):
    starts = regimes.get_recession_starts(Snapshot(spark, crowded_dir).observations)
    sizes = [
        row["count"] for row in starts.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 400 and max(sizes) < 40
