"""Tests for the command-line interface and the settings file."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest

from cyclespark.cli import main
from cyclespark.modelling import logistic, pooled
from cyclespark.plans import loading_sql
from cyclespark.plans.catalog import QUERIES
from cyclespark.plans.workspace import SNAPSHOT_SETTINGS, Workspace
from cyclespark.settings import DEFAULT_SETTINGS, Settings
from cyclespark.sources.landing import FEEDS
from cyclespark.sources.snapshot import Snapshot
from cyclespark.sources.warehouse import Warehouse
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    make_monthly_rows,
    collect_sorted_rows,
    write_snapshot,
)


def test_list_prints_all_query_names(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_uses_custom_indicator_codes_and_writes_csv(spark, tmp_path):
    snapshot = write_snapshot(
        tmp_path, fact_macro_observations=make_monthly_rows("SLUMP", "2020-01", [0, 1])
    )
    settings_path = tmp_path / "settings.json"
    output_dir = tmp_path / "result"
    settings_path.write_text(json.dumps({"regime": "SLUMP", "as_of": "2020-08-15"}))
    options = f"--snapshot {snapshot} --settings {settings_path} --output {output_dir} --format csv"
    main(["query", "recession_flag_current", *options.split()], spark)
    assert [
        line
        for file in output_dir.glob("*.csv")
        for line in file.read_text().splitlines()
    ] == [
        "economy_id,transition_date,current_status,months_since_transition",
        "1,2020-02-01,1.0000,6",
    ]


def test_create_load_and_export_warehouse(spark, awkward_dir, tmp_path):
    landing_dir = Workspace(spark, awkward_dir).land(*FEEDS).folder.path
    for command in [
        f"create --snapshot {awkward_dir}",
        f"load --landing {landing_dir} --run {tmp_path}/run",
        f"export --snapshot {tmp_path}/export",
    ]:
        main([*command.split(), "--warehouse", f"{tmp_path}/warehouse"], spark)
    assert_matches_sql(
        Snapshot(spark, f"{tmp_path}/export").observations,
        awkward_dir,
        f"FROM fact_macro_observations UNION ALL FROM ({loading_sql.LOAD_OBSERVATIONS})",
    )


def test_stream_merges_updates_into_warehouse(spark, awkward_dir, tmp_path):
    Snapshot(spark, awkward_dir).updates.write.parquet(f"{tmp_path}/inbox")
    for command in [
        f"create --snapshot {awkward_dir}",
        f"stream observations --inbox {tmp_path}/inbox --state {tmp_path}/state",
    ]:
        main([*command.split(), "--warehouse", f"{tmp_path}/warehouse"], spark)
    assert_matches_sql(
        Warehouse(spark, f"{tmp_path}/warehouse").observations.read(),
        awkward_dir,
        f"SELECT * EXCLUDE (action) FROM ({loading_sql.MERGE_OBSERVATION_UPDATES})",
    )


@pytest.mark.parametrize(
    "kind", ["", "--pooled", "--choose-by {}/indicator_groups.parquet"]
)
def test_publish_uses_saved_models_without_retraining(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    def run_cli(command):
        main([*command.split(), "--warehouse", f"{tmp_path}/warehouse"], spark)

    run_cli(f"create --snapshot {awkward_dir}")
    run_cli(f"train --save {tmp_path}/models {kind.format(awkward_dir)}")
    model_files = sorted((tmp_path / "models").rglob("*"))
    for module, function_name in [(logistic, "fit"), (pooled, "train")]:
        monkeypatch.delattr(module, function_name)
    run_cli(f"publish --models {tmp_path}/models --run {tmp_path}/run")

    published_df = Warehouse(spark, f"{tmp_path}/warehouse").probabilities.read()
    models_df = spark.read.parquet(*map(str, tmp_path.glob("models/*models/*/rows/*")))
    assert (
        set(collect_sorted_rows(published_df, "economy_id"))
        == set(collect_sorted_rows(models_df, "economy_id"))
        != set()
    )
    assert sorted((tmp_path / "models").rglob("*")) == model_files


def test_nonexistent_warehouse_path_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="holds no warehouse"):
        main(
            [
                "export",
                "--warehouse",
                f"{tmp_path}/typo",
                "--snapshot",
                f"{tmp_path}/out",
            ],
            spark,
        )


@pytest.mark.parametrize("name", ["current_status_board", "compare_feature_sets"])
def test_example_settings_give_same_results_with_remapped_codes(
    spark, awkward_dir, tmp_path, name
):
    example_path = Path(__file__).parents[1] / "examples" / "fred_settings.json"
    settings = replace(
        Settings.from_json(example_path.read_text()), as_of=SNAPSHOT_SETTINGS.as_of
    )
    for table_name in ("dim_indicators", "fact_macro_observations"):
        df = Snapshot(spark, awkward_dir).read(table_name)
        remapped_df = df.replace(
            dict(zip(DEFAULT_SETTINGS.core, settings.core)), subset="indicator_code"
        )
        remapped_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    expected = collect_sorted_rows(QUERIES[name](spark, awkward_dir))
    assert_rows_equal(QUERIES[name](spark, str(tmp_path), settings), expected)


@pytest.mark.parametrize(
    "text", ['{"features": ["MOOD"]}', '{"horizon": 9}', '{"folds": 0}']
)
def test_inconsistent_settings_are_rejected(text):
    with pytest.raises(ValueError):
        Settings.from_json(text)
