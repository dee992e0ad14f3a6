"""Resample series of any frequency to month-end panels.

Each economy has one calendar covering every month from its earliest to its latest row, across
all its series and including rows with null values. Values are aligned by observation date, not
release date; ``vintages.build_point_in_time_panel`` shows the resulting look-ahead bias.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    last,
    lead,
    least,
    lit,
    max_by,
    reverse,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from cyclespark.functions.dates import (
    month_end,
    month_number,
    month_range,
    period_bounds,
)
from cyclespark.operators.joins import salted_join
from cyclespark.operators.ordering import repartition_by_key
from cyclespark.operators.selection import select_series, union_by_name
from cyclespark.schemas import ECONOMY_KEY, MONTH_KEY, SERIES_KEY
from cyclespark.settings import DEFAULT_SETTINGS, Settings


def get_first_panel_month(settings: Settings) -> Column:
    """Return the month number at which panels start."""
    return month_number(lit(period_bounds(settings.panel_start)[0]))


def get_calendar_bounds(observations: DataFrame) -> DataFrame:
    """Return each economy's ``first_month`` and ``last_month`` as month numbers."""
    return observations.groupBy(*ECONOMY_KEY).agg(
        month_number(F.min("obs_date")).alias("first_month"),
        month_number(F.max("obs_date")).alias("last_month"),
    )


def get_series_date_bounds(observations: DataFrame) -> DataFrame:
    """Return one row per series, with its min and max date in the ``ends`` array."""
    date_bounds = array(F.min("obs_date"), F.max("obs_date")).alias("ends")
    return observations.groupBy(*SERIES_KEY).agg(date_bounds)


def select_series_with_calendar_bounds(
    observations: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Select the given series, adding null-valued rows that preserve each calendar's date range."""
    boundary_rows = get_series_date_bounds(observations).select(
        *SERIES_KEY, explode("ends").alias("obs_date")
    )
    return union_by_name([select_series(observations, codes), boundary_rows])


def build_reading_spans(
    observations: DataFrame,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Split each series' calendar into ``from_month`` to ``to_month`` spans of one reading each.

    The last reading of a month starts a span, which ends the month before the next reading.
    Months before the first reading form a span with a null date and value. Two sentinel rows per
    series mark the calendar bounds, so the readings are shuffled only once. ``tasks`` sets the
    number of partitions for the sort; by default Spark chooses.
    """
    # Series and calendar bounds derive from the same aggregate. Both read all of its columns,
    # which lets Spark compute it once.
    series_bounds = get_series_date_bounds(observations)
    calendar_bounds = get_calendar_bounds(
        series_bounds.withColumn("obs_date", explode("ends"))
    )
    first_month = least("first_month", month_number(array_min("ends")))
    sentinel_rows = salted_join(
        select_series(series_bounds, include, exclude), calendar_bounds
    ).select(
        *SERIES_KEY,
        explode(array(first_month, col("last_month") + 1)).alias("from_month"),
    )
    selected = select_series(observations, include, exclude)
    readings = selected.filter(col("value").isNotNull()).select(
        *SERIES_KEY, month_number("obs_date").alias("from_month"), "obs_date", "value"
    )
    combined = union_by_name([readings, sentinel_rows])
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(
        "from_month", asc_nulls_first("obs_date")
    )
    return (
        (repartition_by_key(combined, *SERIES_KEY, tasks=tasks) if tasks else combined)
        .withColumn("to_month", lead("from_month").over(series_window) - 1)
        .filter(col("from_month") <= col("to_month"))
    )


def resample_monthly(observations: DataFrame) -> DataFrame:
    """Return each series' last non-null reading per calendar month, leaving gaps null."""
    spans = build_reading_spans(observations)
    months = spans.withColumn("month", explode(sequence("from_month", "to_month")))
    is_source_month = col("month") == col("from_month")
    return months.select(
        *SERIES_KEY,
        month_end("month").alias("month_end"),
        when(is_source_month, col("obs_date")).alias("source_date"),
        when(is_source_month, col("value")).alias("value"),
    )


def monthly_panel(
    observations: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per series and panel month end, with the latest value as of that date.

    Values are forward-filled without limit, including from before the panel start. ``include``
    and ``exclude`` filter series codes, but the calendar is always derived from all series.
    ``tasks`` sets the number of partitions; by default Spark chooses.
    """
    spans = build_reading_spans(observations, include, exclude, tasks)
    panel_months = month_range(
        greatest("from_month", get_first_panel_month(settings)), col("to_month")
    )
    return spans.withColumn("month", explode(panel_months)).select(
        *SERIES_KEY, month_end("month").alias("obs_date"), "value"
    )


def build_wide_panel(
    observations: DataFrame, codes: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a wide monthly panel for a few series, with one lowercase column per code.

    Rows are partially aggregated by economy and month before any shuffle, so large economies do
    not cause skew and the calendar is derived from the same scan.
    """
    start_month = get_first_panel_month(settings)
    codes = list(dict.fromkeys(codes))
    value_columns = [code.lower() for code in codes]

    def get_last_reading(code: str) -> Column:
        is_reading = (col("indicator_code") == code) & col("value").isNotNull()
        return max_by("value", when(is_reading, col("obs_date"))).alias(code.lower())

    # Only the latest reading before the panel start matters, so group all earlier rows into one month.
    clamped_month = greatest(month_number("obs_date"), start_month - 1).alias(
        "from_month"
    )
    monthly_values = observations.groupBy(*ECONOMY_KEY, clamped_month).agg(
        *map(get_last_reading, codes)
    )

    economy_window = Window.partitionBy(*ECONOMY_KEY).orderBy("from_month")
    cumulative_window = economy_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = monthly_values.select(
        *ECONOMY_KEY,
        "from_month",
        coalesce(lead("from_month").over(economy_window) - 1, "from_month").alias(
            "to_month"
        ),
        *[
            last(column, ignorenulls=True).over(cumulative_window).alias(column)
            for column in value_columns
        ],
    )
    panel_months = month_range(greatest("from_month", start_month), col("to_month"))
    return forward_filled.withColumn("month", explode(panel_months)).select(
        *ECONOMY_KEY, month_end("month").alias("obs_date"), *value_columns
    )


def collect_series_values(panel: DataFrame) -> DataFrame:
    """Collect each series of a monthly panel into a ``values`` array sorted by date.

    The array starts at the first non-null value and, because the panel is forward-filled, runs
    to the end of the calendar.
    """
    reading = when(col("value").isNotNull(), struct("obs_date", "value"))
    values = sort_array(collect_list(reading))["value"]
    return panel.groupBy(*SERIES_KEY).agg(values.alias("values"))


def join_month_columns(panel: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Add the series' ``last_value`` and the monthly columns to each ``value`` of a monthly panel.

    ``monthly_df`` must have one row per economy and panel month. Joining on month would spread
    each series across all partitions. Instead, both sides are collected into arrays and zipped
    from the end of the calendar, which keeps each series in one partition.
    """
    columns = [column for column in monthly_df.columns if column not in MONTH_KEY]
    newest_first = sort_array(collect_list(struct("obs_date", *columns)), asc=False)
    economy_arrays = monthly_df.groupBy(*ECONOMY_KEY).agg(
        *[newest_first[name].alias(name) for name in columns]
    )
    return (
        salted_join(collect_series_values(panel), economy_arrays)
        .withColumn("last_value", try_element_at("values", lit(-1)))
        .withColumn("value", reverse("values"))
        .select(*SERIES_KEY, "last_value", inline(arrays_zip("value", *columns)))
        .filter(col("value").isNotNull())
    )


def pivot_wide(df: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Pivot to one row per economy and date, with each code's value on that exact date.

    Few rows share a date, so partial aggregation before the shuffle would only waste memory.
    Rows are repartitioned by economy first; an economy has at most one row per code and day.
    """
    selected = select_series(df, codes)
    value_columns = [
        F.max(when(col("indicator_code") == code, col("value"))).alias(code.lower())
        for code in codes
    ]
    return (
        repartition_by_key(selected, *ECONOMY_KEY)
        .groupBy(*MONTH_KEY)
        .agg(*value_columns)
    )
