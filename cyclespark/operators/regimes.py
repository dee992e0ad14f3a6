"""Derive expansions and recessions from each economy's recession flag.

Windows are partitioned by economy but cover a single series, so partition size is bounded by
the length of the calendar.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    lag,
    lead,
    row_number,
    when,
)

from cyclespark.functions.dates import (
    as_of_date,
    calendar_months_between,
    full_months_between,
    month_number,
)
from cyclespark.operators.joins import asof_join, salted_join
from cyclespark.operators.ordering import get_latest_records, repartition_by_key
from cyclespark.operators.selection import (
    Slice,
    get_matching_condition_names,
    select_series,
)
from cyclespark.schemas import ECONOMY_KEY
from cyclespark.settings import DEFAULT_SETTINGS, INVERSION_FLAG, Settings

EXPANSION = 0
RECESSION = 1

# Maps each era name to the earliest start year of the episodes it includes.
ERAS = {"all": None, "since_1945": "1945", "since_1980": "1980"}


def _with_previous_flag(observations: DataFrame, settings: Settings) -> DataFrame:
    """Return the recession flag readings with the lagged value as ``previous``."""
    economy_window = Window.partitionBy(*ECONOMY_KEY).orderBy("obs_date")
    return select_series(observations, [settings.regime]).select(
        *ECONOMY_KEY,
        "obs_date",
        "value",
        lag("value").over(economy_window).alias("previous"),
    )


def get_regime_status(
    observations: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each economy's latest regime transition and the full months elapsed since.

    A transition requires two consecutive non-null readings. Economies with no transition are
    omitted.
    """
    transitions = _with_previous_flag(observations, settings).filter(
        col("value") != col("previous")
    )
    return get_latest_records(transitions, ECONOMY_KEY).select(
        *ECONOMY_KEY,
        col("obs_date").alias("transition_date"),
        col("value").alias("current_status"),
        full_months_between(col("obs_date"), as_of_date(settings.as_of)).alias(
            "months_since_transition"
        ),
    )


def build_episodes(
    observations: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group consecutive readings with the same state into numbered episodes per economy.

    A reading starts an episode if the previous one differs or is null, so the flags 0, null, 0
    form two episodes. Each episode ends where the next begins. The last episode is ongoing and
    is measured up to the as-of date.
    """
    is_episode_start = col("previous").isNull() | (col("value") != col("previous"))
    economy_window = Window.partitionBy(*ECONOMY_KEY).orderBy("obs_date")
    end_date = coalesce("next_start", as_of_date(settings.as_of))
    return (
        _with_previous_flag(observations, settings)
        .filter(is_episode_start)
        .select(
            *ECONOMY_KEY,
            row_number().over(economy_window).alias("episode_number"),
            F.round("value").cast("bigint").alias("state"),
            col("obs_date").alias("start_date"),
            lead("obs_date").over(economy_window).alias("next_start"),
        )
        .withColumns(
            {
                "end_date": end_date,
                "duration_months": calendar_months_between("start_date", end_date),
                "is_ongoing": col("next_start").isNull(),
            }
        )
        .drop("next_start")
    )


def get_recession_starts(
    observations: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each recession's start as the ``event_date`` used by all event studies."""
    flags = repartition_by_key(
        select_series(observations, [settings.regime]), *ECONOMY_KEY
    )
    recessions = build_episodes(flags, settings).filter(col("state") == RECESSION)
    return recessions.select(
        *ECONOMY_KEY, "episode_number", col("start_date").alias("event_date")
    )


def tag_regime(
    df: DataFrame,
    episodes: DataFrame,
    join_keys: Sequence[str],
    date_col: str = "obs_date",
) -> DataFrame:
    """Add ``episode_number`` and ``state`` as of each row's date; null before the first episode."""
    episode_starts = episodes.select(
        *join_keys, "start_date", "episode_number", "state"
    )
    return asof_join(df, episode_starts, join_keys, date_col, "start_date").drop(
        "start_date"
    )


def join_prices_with_regime(
    prices: DataFrame, tickers: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Join each daily close to the episode of its ticker's economy, for recession shading."""
    ticker_economies = tickers.select("ticker", *ECONOMY_KEY)
    closes = prices.select("ticker", "trade_date", "close")
    tagged = tag_regime(
        closes,
        salted_join(ticker_economies, episodes, "ticker"),
        ["ticker"],
        "trade_date",
    )
    return tagged.join(ticker_economies, "ticker", "left").select(
        "ticker", "trade_date", *ECONOMY_KEY, "close", "episode_number", "state"
    )


def compute_duration_stats(
    episodes: DataFrame, eras: Mapping[str, str | None] = ERAS
) -> DataFrame:
    """Summarize completed and ongoing episode durations per economy, era and state."""
    completed_months = when(~col("is_ongoing"), col("duration_months"))
    ongoing_months = when(col("is_ongoing"), col("duration_months"))
    era_conditions = {
        era: Slice(start=start_year).condition("start_date")
        for era, start_year in eras.items()
    }
    return (
        episodes.filter(col("state").isin(EXPANSION, RECESSION))
        .withColumn(
            "ongoing_months",
            F.max(ongoing_months).over(Window.partitionBy(*ECONOMY_KEY, "state")),
        )
        .withColumn("era", explode(get_matching_condition_names(era_conditions)))
        .groupBy(*ECONOMY_KEY, "era", col("state").cast("int").alias("state"))
        .agg(
            count(completed_months).alias("completed_episodes"),
            avg(completed_months).alias("mean_months"),
            F.max(completed_months).alias("max_months"),
            F.max("ongoing_months").alias("ongoing_months"),
        )
    )


def compute_inversion_lead_times(
    monthly_flags: DataFrame, recession_starts: DataFrame
) -> DataFrame:
    """Return each yield curve inversion spell and the months from its start to the next recession.

    ``monthly_flags`` holds the inversion flag per economy and month.
    """
    economy_window = Window.partitionBy(*ECONOMY_KEY).orderBy("obs_date")
    spells = (
        monthly_flags.filter(col(INVERSION_FLAG) == 1)
        .withColumn(
            "spell", month_number("obs_date") - row_number().over(economy_window)
        )
        .groupBy(*ECONOMY_KEY, "spell")
        .agg(
            F.min("obs_date").alias("spell_start"),
            F.max("obs_date").alias("spell_end"),
            count("*").cast("int").alias("spell_months"),
        )
        .withColumn("day_after", date_add("spell_start", 1))
    )
    return asof_join(
        spells, recession_starts, ECONOMY_KEY, "day_after", "event_date", forward=True
    ).select(
        *ECONOMY_KEY,
        "spell_start",
        "spell_end",
        "spell_months",
        col("event_date").alias("next_recession_start"),
        calendar_months_between("spell_start", "event_date").alias("lead_months"),
    )
