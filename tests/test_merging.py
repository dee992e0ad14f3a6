"""Tests for the scan cost and correctness of merging update batches into a table."""

from __future__ import annotations

import itertools

import pytest

from cyclespark import schemas
from cyclespark.operators import spans
from cyclespark.session import configured
from cyclespark.sources.tables import Table
from cyclespark.streaming.inbox import ParquetStreamSource
from cyclespark.streaming.readings import MergedObservations
from tests.helpers import (
    make_indicator_row,
    make_monthly_rows,
    collect_sorted_rows,
    update,
    write_parquet,
)


@pytest.fixture
def stream_into(spark, folder, tmp_path, monkeypatch):
    """Return a factory that creates a seeded table and a function to stream a batch into it."""
    monkeypatch.setattr("cyclespark.sources.tables.COMPACT_AT_SHARE", float("inf"))
    indicators_df = spark.createDataFrame(
        [make_indicator_row(7, "A"), make_indicator_row(8, "B")],
        schemas.INDICATORS_SCHEMA,
    )
    origin = folder / "stored.parquet"
    batch_ids = itertools.count()

    def create_table(initial_rows):
        write_parquet(tmp_path / origin.name, schemas.OBSERVATIONS_SCHEMA, initial_rows)
        table = Table(
            folder / "copy",
            schemas.OBSERVATIONS_SCHEMA,
            schemas.OBSERVATION_KEY,
            origin=origin,
        )
        job = MergedObservations(folder / "job", table, indicators_df)

        def process_batch(*rows):
            write_parquet(
                tmp_path / "inbox" / f"{next(batch_ids)}.parquet",
                schemas.UPDATES_SCHEMA,
                rows,
            )
            job.catch_up(
                ParquetStreamSource(folder / "inbox", schemas.UPDATES_SCHEMA).stream(),
                partitions=2,
            )

        return table, process_batch

    return create_table


def test_each_batch_scans_stored_rows_once(stream_into, monkeypatch):
    table, process_batch = stream_into(make_monthly_rows("A", "2025-01", [1, 2, 3, 4]))
    dataframe_class = type(table.read())
    original_write = dataframe_class.write.fget
    input_files = []

    def record_input_files(df):
        input_files.extend(path.rsplit("/", 1)[-1] for path in df.inputFiles())
        return original_write(df)

    monkeypatch.setattr(dataframe_class, "write", property(record_input_files))
    monkeypatch.setattr(spans, "MAX_BROADCAST_KEYS", 0)
    process_batch(update(1, "A", "2025-01-01", 10, "2025-09-01"))
    process_batch(update(2, "A", "2025-03-01", 30, "2025-09-02"))
    assert input_files.count("stored.parquet") == 2
    assert table.mask()
    assert collect_sorted_rows(table.read()) == make_monthly_rows(
        "A", "2025-01", [10, 2, 30, 4]
    )


@pytest.mark.parametrize(
    "buckets, broadcast", [(1, "-1"), (spans.BUCKETS, "-1"), (1, "10m")]
)
def test_merge_preserves_null_key_and_duplicate_rows(
    spark, stream_into, monkeypatch, buckets, broadcast
):
    monkeypatch.setattr(spans, "BUCKETS", buckets)
    monkeypatch.setattr("cyclespark.sources.tables.MAX_CHANGE_FOLDERS", 2)
    null_key_rows = [
        *make_monthly_rows("A", "2025-02", [5], economy=None),
        *make_monthly_rows(None, "2025-02", [6]),
        (1, 1, "A", None, None),
    ]
    duplicate_rows = make_monthly_rows("B", "2025-02", [9]) * 2
    table, process_batch = stream_into(
        null_key_rows
        + make_monthly_rows("A", "2025-01", [1, None, 3, 4])
        + duplicate_rows
    )
    revision = update(1, "A", "2025-01-01", 10, "2025-09-02")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        process_batch(
            revision, revision, update(2, None, "2025-02-01", 60, "2025-09-02")
        )
        process_batch()
        process_batch(
            update(3, "A", "2025-01-01", 11, "2025-09-01"),
            update(4, "A", "2025-02-01", 50, "2025-09-03", economy=None),
            update(5, "A", "2025-03-01", None, "2025-09-03"),
            update(6, "A", "2025-04-01", 40, "2025-09-03"),
            update(7, "A", "2025-05-01", 5, "2025-09-03"),
        )
    updated_rows = make_monthly_rows("A", "2025-01", [10, None, 3, 40])
    inserted_rows = make_monthly_rows("A", "2025-05", [5], key=7)
    assert (
        collect_sorted_rows(table.read())
        == null_key_rows + updated_rows + duplicate_rows + inserted_rows
    )
