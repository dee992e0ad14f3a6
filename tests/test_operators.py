"""Edge case tests for the operators, using datasets small enough to check by hand."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.types import StructType

from cyclespark import schemas
from cyclespark.operators import (
    changes,
    event_studies,
    joins,
    ordering,
    panels,
    regimes,
    status,
)
from cyclespark.operators.selection import Slice, conform_to_schema, select_slices
from cyclespark.plans import events
from cyclespark.plans.status import latest_indicator_values
from cyclespark.session import configured
from cyclespark.settings import Settings
from tests.helpers import (
    to_decimal,
    day,
    make_indicator_row,
    make_monthly_rows,
    observations,
    collect_sorted_rows,
    make_series_rows,
)

AUGUST_2020_SETTINGS = Settings(as_of=day("2020-08-15"))
MARCH_2020_RECESSION = make_monthly_rows("REGIME", "2020-02", [0, 1])


def test_lookback_levels_use_row_offsets_scaled_for_quarterly_series(spark):
    df = observations(
        spark,
        make_monthly_rows("CREDIT", "2010-01", range(1, 122), key=1),
        make_monthly_rows("OUTPUT", "2010-01", range(1, 42), key=2, step=3),
        make_series_rows(
            "GAP",
            {"2020-01-01": 1, "2020-02-01": 9, "2020-02-20": 2, "2020-04-01": 4},
            key=3,
        ),
    )
    indicator_rows = [
        make_indicator_row(1, "CREDIT"),
        make_indicator_row(2, "OUTPUT"),
        make_indicator_row(3, "GAP"),
    ]
    levels_df = status.compute_lookback_levels(
        df, spark.createDataFrame(indicator_rows, schemas.INDICATORS_SCHEMA)
    )
    assert collect_sorted_rows(
        levels_df, "indicator_code", "current_value", *status.LOOKBACKS.values()
    ) == [
        ("CREDIT", 121, 120, 118, 109, 85, 61, 1),
        ("GAP", 4, 2, None, None, None, None, None),
        ("OUTPUT", 41, None, 40, 37, 29, 21, 1),
    ]


def test_episodes_are_contiguous_and_last_ends_at_as_of_date(spark):
    df = observations(spark, make_monthly_rows("REGIME", "2020-01", [0, 0, 1, 1, 0]))
    assert collect_sorted_rows(regimes.build_episodes(df, AUGUST_2020_SETTINGS)) == [
        (1, 1, 0, day("2020-01-01"), day("2020-03-01"), 2, False),
        (1, 2, 1, day("2020-03-01"), day("2020-05-01"), 2, False),
        (1, 3, 0, day("2020-05-01"), day("2020-08-15"), 3, True),
    ]
    assert collect_sorted_rows(regimes.get_regime_status(df, AUGUST_2020_SETTINGS)) == [
        (1, day("2020-05-01"), 0, 3)
    ]


def test_null_flag_splits_episode_but_is_not_a_transition(spark):
    df = observations(
        spark, make_monthly_rows("REGIME", "2020-01", [0, None, 0, None, 1])
    )
    assert collect_sorted_rows(
        regimes.build_episodes(df), "episode_number", "state"
    ) == [(1, 0), (2, 0), (3, 1)]
    assert regimes.get_regime_status(df).isEmpty()


def test_weekend_event_is_anchored_to_previous_trading_day(spark):
    closes = [
        ("OLD", "2020-02-28", 200),
        ("OLD", "2020-03-02", 210),
        ("NEW", "2020-03-02", 5),
    ]
    prices_df = spark.createDataFrame(
        [
            (ticker, day(trade_date), to_decimal(close))
            for ticker, trade_date, close in closes
        ],
        "ticker string, trade_date date, close decimal(12,4)",
    )
    tickers_df = spark.createDataFrame(
        [("OLD", 1), ("NEW", 1)], "ticker string, economy_id bigint"
    )
    starts_df = regimes.get_recession_starts(observations(spark, MARCH_2020_RECESSION))
    study_df = event_studies.build_market_study(prices_df, tickers_df, starts_df)
    assert collect_sorted_rows(
        study_df, "ticker", "days_from_event", "normalized_price"
    ) == [
        ("OLD", -2, 100),
        ("OLD", 1, 105),
    ]


def test_event_window_spanning_leap_day_excludes_twelfth_prior_month(spark):
    df = observations(
        spark, MARCH_2020_RECESSION, make_monthly_rows("MOOD", "2018-01", [1] * 60)
    )
    study_df = event_studies.build_indicator_study(df, regimes.get_recession_starts(df))
    assert collect_sorted_rows(study_df, "months_from_event") == [
        (months,) for months in range(-11, 13)
    ]


def test_indicator_study_handles_stale_null_zero_and_negative_anchors(spark):
    df = observations(
        spark,
        MARCH_2020_RECESSION,
        make_series_rows("NEGATIVE", {"2001-01-01": -2, "2020-04-01": -1}),
        make_series_rows(
            "NULL", {"2000-01-01": 5, "2001-01-01": None, "2020-04-01": 1}
        ),
        make_series_rows("OLD", {"2000-01-01": 9, "2001-01-01": 4, "2020-04-01": 1}),
        make_series_rows("ZERO", {"2001-01-01": 0, "2020-04-01": 1}),
    )
    starts_df = regimes.get_recession_starts(df)
    ratios = collect_sorted_rows(
        event_studies.build_indicator_study(df, starts_df),
        "indicator_code",
        "normalized_price",
    )
    differences = collect_sorted_rows(
        event_studies.compute_indicator_differences(df, starts_df),
        "indicator_code",
        "difference",
    )
    assert ratios == [("NEGATIVE", 50), ("NULL", None), ("OLD", 25), ("ZERO", None)]
    assert differences == [("NEGATIVE", 1), ("NULL", None), ("OLD", -3), ("ZERO", 1)]


def test_monthly_resampling_uses_last_non_null_value(spark):
    df = observations(
        spark,
        make_series_rows(
            "A", {"2020-01-10": 5, "2020-01-20": None, "2020-02-05": None}
        ),
    )
    assert collect_sorted_rows(
        panels.resample_monthly(df), "month_end", "source_date", "value"
    ) == [
        (day("2020-01-31"), day("2020-01-10"), 5),
        (day("2020-02-29"), None, None),
    ]


def test_long_and_wide_panels_forward_fill_over_full_calendar(spark):
    df = observations(
        spark,
        make_series_rows("A", {"1988-01-01": 6, "1989-12-01": 7}),
        make_series_rows("B", {"1990-02-14": 1}),
        make_series_rows("OTHER", {"1990-03-01": None}),
    )
    expected = [
        (1, day("1990-01-31"), 7, None),
        (1, day("1990-02-28"), 7, 1),
        (1, day("1990-03-31"), 7, 1),
    ]
    long_df = panels.monthly_panel(df, include=["A", "B"])
    assert collect_sorted_rows(panels.pivot_wide(long_df, ["A", "B"])) == expected
    assert collect_sorted_rows(panels.build_wide_panel(df, ["A", "B"])) == expected


def test_row_appears_in_every_matching_slice(spark):
    df = observations(spark, make_series_rows("A", {"2020-06-30": 1, "2020-07-01": 2}))
    slices = {
        "june": Slice(end="2020-06"),
        "all": Slice(),
        "none": Slice(exclude=["A"]),
    }
    assert collect_sorted_rows(select_slices(df, slices), "slice_name", "value") == [
        ("all", 1),
        ("all", 2),
        ("june", 1),
    ]


def test_conform_to_schema_renames_fills_defaults_and_casts(spark):
    df = spark.createDataFrame(
        [("A", "2020-01-31", 1.23456)], "code string, date string, value double"
    )
    conformed_df = conform_to_schema(
        df,
        StructType.fromDDL(schemas.OBSERVATIONS_SCHEMA),
        renames={"code": "indicator_code", "date": "obs_date"},
        defaults={"economy_id": 1, "indicator_id": 9, "value": 0},
    )
    assert collect_sorted_rows(conformed_df) == [
        (1, 9, "A", day("2020-01-31"), Decimal("1.2346"))
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_linear_search(spark, forward):
    rng = Random(3)

    def generate_key_date_pairs(count):
        return [
            (rng.randrange(5), day("2020-01-01") + timedelta(rng.randrange(40)))
            for _ in range(count)
        ]

    left_rows = generate_key_date_pairs(150)
    right_rows = [
        (key, right_date, rng.choice([None, 1, 2]))
        for key, right_date in set(generate_key_date_pairs(30))
        if key
    ]
    expected = []
    for key, left_date in left_rows:
        matches = [
            r[1:]
            for r in right_rows
            if r[0] == key and (r[1] >= left_date if forward else r[1] <= left_date)
        ]
        expected.append(
            (key, left_date, *(min if forward else max)(matches, default=(None, None)))
        )
    joined_df = joins.asof_join(
        spark.createDataFrame(left_rows, "key int, asked date"),
        spark.createDataFrame(right_rows, "key int, known date, value int"),
        ["key"],
        "asked",
        "known",
        forward,
    )
    assert collect_sorted_rows(joined_df) == sorted(expected, key=lambda row: row[:2])


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = Random(4)
    group_sizes = {"hot": 900, "small": 40, "single": 1}
    values_by_group = {
        name: [rng.randrange(9) for _ in range(size)]
        for name, size in group_sizes.items()
    }
    expected = [
        (name, position, value, running_total, sum(values))
        for name, values in values_by_group.items()
        for position, (value, running_total) in enumerate(
            zip(values, accumulate(values))
        )
    ]
    shuffled_rows = rng.sample([row[:3] for row in expected], len(expected))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = spark.createDataFrame(shuffled_rows, "name string, place int, value int")
        totals_df = ordering.with_running_totals(df, ["name"], "place", ["value"])
        numbered_df = ordering.with_row_numbers(
            df.filter("name = 'hot'"), "place", "number", after=10
        )
        assert len(totals_df.inputFiles()) > len(group_sizes)
    assert collect_sorted_rows(totals_df) == sorted(expected)
    assert collect_sorted_rows(numbered_df, "place", "number") == [
        (position, position + 11) for position in range(900)
    ]


def test_compare_uses_null_safe_equality(spark):
    schema = "key int, owner string, value int"
    stored_df = spark.createDataFrame(
        [(1, "old", 1), (2, "old", None), (3, "old", None), (4, "old", 4)], schema
    )
    incoming_df = spark.createDataFrame(
        [(1, "new", None), (2, "new", None), (3, "new", 3), (5, "new", 5)], schema
    )
    changes_df = changes.compare(
        incoming_df, stored_df, ["key"], keep_stored=["owner"], remove_absent=True
    )
    assert collect_sorted_rows(changes_df) == [
        (1, "old", None, "updated"),
        (2, "old", None, "kept"),
        (3, "old", 3, "updated"),
        (4, "old", None, "removed"),
        (5, "new", 5, "inserted"),
    ]


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (latest_indicator_values, ["economy_id", "indicator_name"]),
        (
            events.market_event_study,
            ["economy_id", "episode_number", "ticker", "trade_date"],
        ),
        (
            events.indicator_event_study,
            ["economy_id", "episode_number", "indicator_id", "obs_date"],
        ),
    ],
)
def test_reports_are_sorted_in_presentation_order(spark, sample_dir, query, order):
    sort_keys = [
        [row[column] for column in order] for row in query(spark, sample_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_event_study_filters_by_group(spark, awkward_dir):
    all_rows = collect_sorted_rows(events.event_study_by_group(spark, awkward_dir))
    labor_rows = collect_sorted_rows(
        events.event_study_by_group(spark, awkward_dir, group="labor")
    )
    assert labor_rows and labor_rows == [row for row in all_rows if row[0] == "labor"]
