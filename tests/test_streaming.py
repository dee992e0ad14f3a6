"""Tests for the streaming jobs across micro-batches, restarting from the checkpoint each time."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.errors import StreamingQueryException

from cyclespark import schemas
from cyclespark.modelling.logistic import MODEL_SCHEMA
from cyclespark.operators import changes, spans
from cyclespark.session import configured
from cyclespark.settings import Settings
from cyclespark.sources.tables import Table
from cyclespark.streaming.bars import BarIngestionJob
from cyclespark.streaming.cycle import LiveEpisodes, LiveRiskScores
from cyclespark.streaming.inbox import ParquetStreamSource
from cyclespark.streaming.job import deduplicate_stream
from cyclespark.streaming.monitoring import FeedReport, ThresholdAlerts
from cyclespark.streaming.readings import (
    LatestValues,
    MergedObservations,
    MonthlyValues,
)
from tests.brute_force import sigmoid
from tests.helpers import (
    assert_rows_equal,
    day,
    make_indicator_row,
    parse_utc_timestamp,
    make_monthly_rows,
    observations,
    collect_sorted_rows,
    update,
    write_parquet,
)

FIRST_RELEASE = update(9, "CREDIT", "2025-08-01", 1, "2025-09-01")
REVISION = update(2, "CREDIT", "2025-08-01", 2, "2025-10-01")


@pytest.fixture
def indicators(spark):
    codes = ["CREDIT", "REGIME", "TRIGGER", "MOOD"]
    return spark.createDataFrame(
        [make_indicator_row(*pair) for pair in enumerate(codes)],
        schemas.INDICATORS_SCHEMA,
    )


@pytest.fixture
def deliver(folder, tmp_path):
    """Return a function that adds an input file, runs a job on it and returns the job's output."""
    file_ids = itertools.count()

    def run(job, *rows, schema=schemas.UPDATES_SCHEMA):
        write_parquet(tmp_path / "inbox" / f"{next(file_ids)}.parquet", schema, rows)
        job.catch_up(ParquetStreamSource(folder / "inbox", schema).stream())
        return job.read()

    return run


def test_late_first_release_does_not_overwrite_revision(
    spark, folder, indicators, deliver
):
    table = Table(
        folder / "table", MergedObservations.TRACED_SCHEMA, schemas.OBSERVATION_KEY
    )
    stored = observations(spark, make_monthly_rows("CREDIT", "2025-07", [7, 8]))
    table.replace(stored.selectExpr("*", "NULL AS update_id"))
    job = MergedObservations(folder / "job", table, indicators)
    assert collect_sorted_rows(job.read(), "value", "update_id") == [
        (7, None),
        (8, None),
    ]
    assert collect_sorted_rows(deliver(job, REVISION), "value", "update_id") == [
        (2, 2),
        (7, None),
    ]

    null_update = update(3, "CREDIT", "2025-08-01", None, "2025-11-01")
    unknown_code_update = update(4, "credit", "2025-08-01", 3, "2025-11-01")
    restarted_job = MergedObservations(folder / "job", table, indicators)
    merged = deliver(restarted_job, FIRST_RELEASE, null_update, unknown_code_update)
    assert collect_sorted_rows(merged, "value", "update_id") == [(2, 2), (7, None)]
    assert collect_sorted_rows(restarted_job.set_aside(), "update_id") == [(4,)]


def test_latest_values_ignores_revision_of_older_date(folder, indicators, deliver):
    job = LatestValues(folder / "job", indicators)
    assert collect_sorted_rows(deliver(job, FIRST_RELEASE), "update_id") == [(9,)]
    old_date_update = update(20, "CREDIT", "2025-01-01", 5, "2026-01-01")
    assert collect_sorted_rows(deliver(job, old_date_update), "update_id") == [(9,)]
    assert collect_sorted_rows(deliver(job, REVISION), "update_id") == [(2,)]


def test_monthly_values_update_across_batches_and_count_distinct_dates(folder, deliver):
    job = MonthlyValues(folder / "job")
    columns = ("source_date", "value", "dates_seen")
    assert collect_sorted_rows(deliver(job, FIRST_RELEASE, REVISION), *columns) == [
        (day("2025-08-01"), 2, 1)
    ]
    month_end_update = update(1, "CREDIT", "2025-08-31", 3, "2025-09-01")
    assert collect_sorted_rows(deliver(job, month_end_update, REVISION), *columns) == [
        (day("2025-08-31"), 3, 2)
    ]


def test_revised_regime_flag_retracts_its_episodes(spark, folder, indicators, deliver):
    stored = observations(
        spark,
        make_monthly_rows("REGIME", "2025-01", [0, 0, 0]),
        make_monthly_rows("REGIME", "2025-01", [1], economy=2),
    )
    baseline = [
        (1, 1, 0, day("2025-01-01"), None, True),
        (2, 1, 1, day("2025-01-01"), None, True),
    ]
    job = LiveEpisodes(folder / "job", stored, indicators)
    assert collect_sorted_rows(
        deliver(job, update(1, "REGIME", "2025-02-01", 1, "2025-08-01"))
    ) == [
        (1, 1, 0, day("2025-01-01"), day("2025-02-01"), False),
        (1, 2, 1, day("2025-02-01"), day("2025-03-01"), False),
        (1, 3, 0, day("2025-03-01"), None, True),
        baseline[1],
    ]
    restarted_job = LiveEpisodes(folder / "job", stored, indicators)
    assert (
        collect_sorted_rows(
            deliver(restarted_job, update(2, "REGIME", "2025-02-01", 0, "2025-09-01"))
        )
        == baseline
    )


def test_revision_rescores_all_forward_filled_months(
    spark, folder, indicators, deliver
):
    models = spark.createDataFrame([(1, "CREDIT", 9, 0.0, 1.0, 1.0, 0.0)], MODEL_SCHEMA)
    stored = observations(spark, make_monthly_rows("CREDIT", "2025-07", [-1, 0]))
    job = LiveRiskScores(
        folder / "job", stored, indicators, models, Settings(features=("CREDIT",))
    )

    def make_expected_scores(*values):
        months = map(day, ["2025-07-31", "2025-08-31", "2025-09-30", "2025-10-31"])
        return [(1, month, sigmoid(value)) for month, value in zip(months, values)]

    assert_rows_equal(
        deliver(job, update(1, "MOOD", "2025-10-05", 50, "2025-10-06")),
        make_expected_scores(-1, 0, 0, 0),
    )
    unknown_code_update = update(3, "mood", "2026-01-01", 50, "2026-01-02")
    assert_rows_equal(
        deliver(job, REVISION, unknown_code_update), make_expected_scores(-1, 2, 2, 2)
    )


def test_redelivered_message_does_not_duplicate_alert(folder, indicators, deliver):
    trigger_update = update(1, "TRIGGER", "2025-08-01", 0.5, "2025-09-01")
    below_threshold_update = update(2, "TRIGGER", "2025-08-01", 0.4, "2025-10-01")
    inversion_update = update(3, "TERM2Y", "2025-08-01", -0.1, "2025-10-01")
    job = ThresholdAlerts(folder / "job", indicators)
    assert job.read().isEmpty()
    deliver(job, trigger_update, trigger_update)
    alerts = deliver(job, trigger_update, below_threshold_update, inversion_update)
    assert collect_sorted_rows(alerts, "update_id", "alert", "indicator_name") == [
        (1, "trigger", "Name of TRIGGER"),
        (3, "inversion", None),
    ]


def test_written_but_uncommitted_batch_is_counted_once(
    folder, indicators, deliver, monkeypatch
):
    deliver(FeedReport(folder / "job", indicators), FIRST_RELEASE)
    same_week_update = update(10, "unknown", "2025-08-01", None, "2025-09-07T23:59:59")
    original_upsert = Table.upsert

    def upsert_then_fail(table, rows, label):
        original_upsert(table, rows, label)
        raise RuntimeError("died before the commit")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Table, "upsert", upsert_then_fail)
        deliver(FeedReport(folder / "job", indicators), FIRST_RELEASE, same_week_update)
    report = deliver(FeedReport(folder / "job", indicators), same_week_update)
    assert collect_sorted_rows(report) == [(1, day("2025-09-01"), 2, 1, 1, 0)]


def test_replayed_batch_does_not_overwrite_later_write(
    spark, folder, indicators, deliver, monkeypatch
):
    table = Table(
        folder / "table", schemas.OBSERVATIONS_SCHEMA, schemas.OBSERVATION_KEY
    )
    table.replace(
        observations(spark, make_monthly_rows("CREDIT", "2025-08", [7], key=55))
    )
    job = MergedObservations(folder / "job", table, indicators)
    original_merge = MergedObservations._merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise RuntimeError("died before the commit")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(MergedObservations, "_merge", merge_then_fail)
        deliver(job, REVISION, update(3, "CREDIT", "2025-09-01", 3, "2025-10-01"))
    assert collect_sorted_rows(table.read(), "indicator_id", "value") == [
        (0, 3),
        (55, 2),
    ]
    assert [action for action, _ in table.parts()[1]] == ["inserted", "updated"]

    table.upsert(
        observations(spark, make_monthly_rows("CREDIT", "2025-08", [99], key=55))
    )
    state = table.state()
    assert collect_sorted_rows(deliver(job), "value") == [(3,), (99,)]
    assert table.state() == state


def test_state_store_uses_rocksdb_with_requested_partition_count(
    spark, folder, tmp_path
):
    write_parquet(tmp_path / "inbox" / "0.parquet", schemas.UPDATES_SCHEMA, [REVISION])
    stream = ParquetStreamSource(folder / "inbox", schemas.UPDATES_SCHEMA).stream()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    MonthlyValues(folder / "job").catch_up(stream, partitions=3)
    offset_log = (tmp_path / "job/checkpoints/months/offsets/0").read_text()
    assert "RocksDBStateStoreProvider" in offset_log
    assert '"spark.sql.shuffle.partitions":"3"' in offset_log


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, capsys):
    deduplicate_stream(
        spark.createDataFrame([REVISION], schemas.UPDATES_SCHEMA)
    ).explain()
    assert "partial_first" in capsys.readouterr().out.split("Exchange")[1]


def test_each_price_bar_is_either_accepted_or_quarantined(spark, folder, deliver):
    # The unparseable price is synthetic test data.
    valid_bar, invalid_bar = (
        ("A", parse_utc_timestamp("2025-10-01"), "2025-07-01", *[text] * 6)
        for text in ("7", "n/a")
    )
    tickers = spark.createDataFrame(
        [("A", 1, "equity", None, None, None)], schemas.TICKERS_SCHEMA
    )
    job = BarIngestionJob(folder / "job", tickers)
    deliver(job, valid_bar, schema=schemas.MARKET_BARS_SCHEMA)
    counts = deliver(job, valid_bar, invalid_bar, schema=schemas.MARKET_BARS_SCHEMA)
    assert collect_sorted_rows(counts) == [
        ("A", "accepted", 2, 1),
        ("A", "bad_number", 1, 1),
    ]
    assert collect_sorted_rows(job.accepted(), "close", "volume") == [(7, 7), (7, 7)]
    assert collect_sorted_rows(job.quarantined(), "close_text", "outcome") == [
        ("n/a", "bad_number")
    ]


def test_replay_splits_feed_into_batches_by_arrival_time(spark, folder):
    messages = [
        update(n, "CREDIT", "2025-08-01", 1, f"2025-09-{n:02d}")
        for n in range(9, 0, -1)
    ]
    feed = spark.createDataFrame(messages, schemas.UPDATES_SCHEMA)
    batches = ParquetStreamSource(folder / "inbox", schemas.UPDATES_SCHEMA).replay(
        feed, "received_at", 3, folder / "staged"
    )
    delivered = [
        collect_sorted_rows(spark.read.parquet(batch.path), "update_id")
        for batch in batches
    ]
    assert delivered == [[(n,), (n + 1,), (n + 2,)] for n in (1, 4, 7)]


def test_large_batch_filters_stored_rows_before_shuffle(
    spark, folder, indicators, deliver, monkeypatch, capsys
):
    table = Table(
        folder / "table", schemas.OBSERVATIONS_SCHEMA, schemas.OBSERVATION_KEY
    )
    table.replace(
        observations(spark, make_monthly_rows("CREDIT", "2025-07", [7, 8], key=55))
    )
    original_compare = changes.compare

    def explain_and_compare(incoming, stored, *args, **kwargs):
        stored.explain()
        return original_compare(incoming, stored, *args, **kwargs)

    monkeypatch.setattr(changes, "compare", explain_and_compare)
    monkeypatch.setattr(spans, "MAX_BROADCAST_KEYS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged = deliver(
            MergedObservations(folder / "job", table, indicators), REVISION
        )
    assert collect_sorted_rows(merged, "indicator_id", "value") == [(55, 2), (55, 7)]
    plan_above_scan = capsys.readouterr().out.split("FileScan")[0]
    assert re.findall(r"Exchange|\w+Join", plan_above_scan)[-1] == "BroadcastHashJoin"


def test_months_long_before_revision_are_not_rescored(
    spark, folder, indicators, deliver, monkeypatch
):
    stored = observations(
        spark, make_monthly_rows("CREDIT", "2020-01", [1] * 60 + [None])
    )
    original_compare, row_counts = changes.compare, []

    def make_job(coefficient):
        models = spark.createDataFrame(
            [(1, "CREDIT", 9, 0.0, 1.0, coefficient, 0.0)], MODEL_SCHEMA
        )
        settings = Settings(features=("CREDIT",))
        return LiveRiskScores(folder / "job", stored, indicators, models, settings)

    def count_and_compare(incoming_df, existing_df, *args, **kwargs):
        row_counts.append((incoming_df.count(), existing_df.count()))
        return original_compare(incoming_df, existing_df, *args, **kwargs)

    monkeypatch.setattr(changes, "compare", count_and_compare)
    scores = [
        score for *_, score in collect_sorted_rows(deliver(make_job(1.0), REVISION))
    ]
    assert scores == pytest.approx([sigmoid(1)] * 67 + [sigmoid(2)])
    assert row_counts == [(8, 1)]

    later_revision = update(3, "CREDIT", "2025-08-01", 3, "2025-11-01")
    new_model_scores = [
        score
        for *_, score in collect_sorted_rows(deliver(make_job(-1.0), later_revision))
    ]
    assert new_model_scores == pytest.approx([sigmoid(-1)] * 67 + [sigmoid(-3)])
