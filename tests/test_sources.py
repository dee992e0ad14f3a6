"""Tests for tables, file formats, scratch space and the relational database."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from cyclespark.operators.changes import with_merge_actions
from cyclespark.sources import tables
from cyclespark.sources.exports import export
from cyclespark.sources.folders import (
    CHECKPOINT_DIR_KEY,
    materialize_steps,
    materialize,
    scratch_scope,
)
from cyclespark.sources.formats import CSV, JSON, PARQUET
from cyclespark.sources.landing import SERIES_VALUES, LandingZone
from cyclespark.sources.tables import Table
from tests.helpers import (
    to_decimal,
    day,
    parse_utc_timestamp,
    observations,
    collect_sorted_rows,
)

SCHEMA = "key int, value string"


@pytest.fixture
def table(folder):
    return Table(folder / "table", SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def test_new_table_is_empty_with_declared_schema(table):
    assert not table.is_written()
    assert table.read().dtypes == [("key", "int"), ("value", "string")]
    assert table.read().isEmpty()


def test_read_is_isolated_from_later_writes(table, rows):
    table.replace(rows((1, "first")))
    earlier_df = table.read()
    table.replace(rows((2, "second")))
    assert (collect_sorted_rows(earlier_df), collect_sorted_rows(table.read())) == (
        [(1, "first")],
        [(2, "second")],
    )


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
def test_failed_write_leaves_table_unchanged(spark, table, rows, write):
    table.replace(rows((1, "kept")))
    failing_col = when(col("id") == 99, raise_error("lost halfway")).otherwise("new")
    with pytest.raises((PySparkException, Py4JJavaError), match="lost halfway"):
        write(
            table,
            spark.range(0, 100, 1, 10).select(
                col("id").alias("key"), failing_col.alias("value")
            ),
        )
    assert collect_sorted_rows(table.read()) == [(1, "kept")]


def test_labelled_write_is_idempotent_across_compactions(table, rows):
    for _ in range(2):
        assert collect_sorted_rows(table.append(rows((1, "appended")), "one")) == [
            (1, "appended")
        ]
        table.upsert(rows((2, "inserted")).withColumn("action", lit("inserted")), "two")
        assert collect_sorted_rows(table.append(rows((3, "after")), "three")) == [
            (3, "after")
        ]
        table.compact()
    assert collect_sorted_rows(table.read()) == [
        (1, "appended"),
        (2, "inserted"),
        (3, "after"),
    ]


@pytest.mark.parametrize(
    "share, folded_into", [(0.1, "00001"), (float("inf"), "00000/changes-*")]
)
def test_random_write_sequence_matches_reference_dict(
    table, rows, monkeypatch, share, folded_into
):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", 4)
    monkeypatch.setattr(tables, "COMPACT_AT_SHARE", share)
    rng, expected = Random(6), {}
    for step in range(14):
        batch = {key: f"step {step}" for key in rng.sample(range(8), 3)}
        if step % 3 == 0:
            inserts = {
                key: value for key, value in batch.items() if key not in expected
            }
            table.append(rows(*inserts.items()))
            expected |= inserts
        elif step % 3 == 1:
            table.upsert(rows(*batch.items()))
            expected |= batch
        else:
            table.upsert(rows(*batch.items()).withColumn("action", lit("removed")))
            expected = {
                key: value for key, value in expected.items() if key not in batch
            }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert len({changes.parent for _, changes in table.parts()[1]}) < 4
    assert table.folder.glob(folded_into)


def test_append_rejects_entire_batch_on_existing_or_duplicate_key(table, rows):
    stale_state = table.state()
    table.upsert(rows((1, "stored")))
    for conflicting_row in [(1, "taken"), (2, "repeated")]:
        with pytest.raises(tables.DuplicateKeyError):
            table.append(rows((2, "new"), conflicting_row), vetted_at=stale_state)
    assert collect_sorted_rows(table.read()) == [(1, "stored")]


def test_files_are_written_in_declared_sort_order(folder, rows):
    table = Table(folder / "sorted", SCHEMA, ["key"], sort_by=["value"])
    written_df = table.append(rows((1, "c"), (2, "a"), (3, "b")).coalesce(1))
    assert [row.key for row in written_df.collect()] == [2, 3, 1]


def test_working_copy_does_not_modify_origin(folder, rows):
    origin_df = export(rows((1, "old"), (2, "old")), folder / "origin")
    origin_files = sorted(Path(folder.path, "origin").iterdir())
    working_copy = Table(folder / "copy", SCHEMA, ["key"], origin=folder / "origin")
    changes = working_copy.upsert(rows((2, "new")))
    merged = with_merge_actions(working_copy.read(), changes, working_copy.key)
    assert collect_sorted_rows(merged) == [(1, "old", "kept"), (2, "new", "updated")]
    working_copy.compact()
    assert collect_sorted_rows(working_copy.read()) == [(1, "old"), (2, "new")]
    assert collect_sorted_rows(origin_df) == [(1, "old"), (2, "old")]
    assert sorted(Path(folder.path, "origin").iterdir()) == origin_files


def test_export_fails_if_folder_exists(folder, rows):
    export(rows((1, "first")), folder / "result")
    with pytest.raises(FileExistsError):
        export(rows((2, "second")), folder / "result")


def test_materialize_writes_to_session_checkpoint_dir(spark, rows):
    files = materialize(rows((1, "a")), "test").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_files_even_on_error(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    unscoped_df = materialize(spark.range(3), "earlier")
    with scratch_scope():
        outer_df = materialize(unscoped_df, "scoped")
        with pytest.raises(KeyError), scratch_scope():
            materialize(outer_df, "scoped")
            raise KeyError
        assert outer_df.count() == 3 and len(list(checkpoint_dir.glob("scoped-*"))) == 1
    assert unscoped_df.count() == 3 and not list(checkpoint_dir.glob("scoped-*"))


def test_materialize_steps_retains_only_latest_result_and_input(spark):
    def double_ids(df):
        return materialize(df, "link").withColumn("id", 2 * col("id"))

    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    input_df = materialize(spark.range(1, 2), "given")
    actual = [
        (result.first().id, len(list(checkpoint_dir.glob("link-*"))))
        for result in materialize_steps(input_df, [("link", double_ids)] * 3)
    ]
    assert actual == [(2, 1), (4, 1), (8, 1)] and input_df.first().id == 1


@pytest.mark.parametrize("file_format", [CSV, JSON, PARQUET], ids=lambda fmt: fmt.name)
def test_file_formats_round_trip_losslessly(spark, folder, file_format):
    # Generate random strings from characters that commonly break parsers.
    rng = Random(7)
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "\0",
        "\ufeff",
        "é😀",
        "a",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3000)]
    typed_values = [
        (
            day("1492-10-12"),
            to_decimal("-9999999999.9999"),
            0.1 + 0.2,
            parse_utc_timestamp("2025-10-01T01:02:03.456789"),
        ),
        (
            day("1885-01-01"),
            to_decimal("0.0001"),
            1e-300,
            parse_utc_timestamp("1969-12-31T23:59:59"),
        ),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(
        [
            (text, *rng.choice(typed_values), text)
            for text in [*texts, None, "null", "x" * 50_000]
        ],
        "first string, day date, amount decimal(14,4), ratio double, at timestamp, last string",
    )
    assert collect_sorted_rows(
        export(df, folder / "rows", file_format)
    ) == collect_sorted_rows(df)


def test_landing_zone_rejects_header_that_does_not_match_schema(spark, tmp_path):
    (tmp_path / SERIES_VALUES).mkdir()
    swapped_columns_csv = (
        "economy_id,series_code,value_text,date_text\n1,A,5,2020-01-01\n"
    )
    (tmp_path / SERIES_VALUES / "a.csv").write_text(swapped_columns_csv)
    with pytest.raises((PySparkException, Py4JJavaError), match="does not conform"):
        LandingZone(spark, str(tmp_path)).read(SERIES_VALUES).collect()
