"""DuckDB SQL equivalents of the plans in ``exploration``."""

from cyclespark.plans.shared_sql import (
    CALENDAR_CTE,
    PANEL_CTE,
    STORED_OBSERVATIONS_CTE,
    is_missing_sql,
    is_numeric_sql,
    parse_date_sql,
)

PROFILE_RAW_SERIES = f"""
WITH answers AS (
    SELECT DISTINCT ON (economy_id, series_code) * FROM raw_series_info ORDER BY request_no
),
lines AS (
    SELECT
        economy_id, series_code, {parse_date_sql("trim(date_text, ' ')")} AS line_date,
        {is_missing_sql("value_text")} AS is_missing, {is_numeric_sql("value_text")} AS is_number
    FROM raw_series_values
)
SELECT
    economy_id, series_code, request_no IS NOT NULL AS has_metadata, title, frequency, units,
    seasonal_adjustment, count(is_missing) AS row_count,
    count(*) FILTER (is_missing) AS missing_count,
    count(*) FILTER (NOT is_missing AND NOT is_number) AS unreadable_count,
    min(line_date) AS first_date, max(line_date) AS last_date
FROM answers FULL JOIN lines USING (economy_id, series_code)
GROUP BY ALL
"""

PROFILE_MARKET_PRICES = """
SELECT
    ticker, ticker_name, count(trade_date) AS bar_count,
    count(trade_date) - count(close) AS null_closes, min(trade_date) AS first_date,
    max(trade_date) AS last_date, CAST(max(next_date - trade_date) AS INT) AS longest_gap_days
FROM dim_tickers
FULL JOIN (
    SELECT *, lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_date
    FROM fact_market_prices
) USING (ticker)
GROUP BY ALL
"""

SERIES_HEAD_TAIL = """
SELECT
    economy_id, indicator_code, side,
    CAST(row_number() OVER (
        PARTITION BY economy_id, indicator_code, side ORDER BY direction * epoch(obs_date)
    ) AS INT) AS position,
    obs_date, value
FROM (
    SELECT *, unnest(['head', 'tail']) AS side, unnest([1, -1]) AS direction
    FROM fact_macro_observations
)
QUALIFY position <= 3
"""

SLICE_OBSERVATIONS = """
WITH obs AS (SELECT economy_id, indicator_code, obs_date, value FROM fact_macro_observations)
SELECT 'half_year' AS slice_name, * FROM obs
WHERE indicator_code = 'TRIGGER' AND obs_date BETWEEN '2020-01-01' AND '2020-06-30'
UNION ALL
SELECT 'ten_days', * FROM obs WHERE obs_date BETWEEN '2020-03-01' AND '2020-03-10'
UNION ALL
SELECT 'one_day', * FROM obs WHERE obs_date = '2019-09-30'
UNION ALL
SELECT 'recent', * FROM obs
WHERE year(obs_date) >= 2025 AND indicator_code NOT IN ('JOBLESS', 'TRIGGER', 'REGIME')
"""

_CORE = """
    TERM2Y TERM3M JOBLESS CLAIMS MOOD ACTIVITY OUTPUT PRICES REGIME TRIGGER HOMES APPROVALS
    CREDIT FINCOND PAYROLL INDUSTRY
""".split()
_CORE_VALUES = [
    f"max(value) FILTER (indicator_code = '{c}') AS {c.lower()}" for c in _CORE
]

PIVOT_WIDE = f"""
SELECT economy_id, obs_date, {", ".join(_CORE_VALUES)}
FROM fact_macro_observations WHERE indicator_code IN {tuple(_CORE)}
GROUP BY economy_id, obs_date
"""

_RESAMPLED = """
resampled AS (
    SELECT
        economy_id, indicator_code, month_end, max(obs_date) AS source_date,
        arg_max(value, obs_date) AS value
    FROM series JOIN calendar USING (economy_id)
    LEFT JOIN (SELECT *, last_day(obs_date) AS month_end FROM readings)
        USING (economy_id, indicator_code, month_end)
    GROUP BY ALL
)"""

RESAMPLE_MONTHLY = f"WITH {STORED_OBSERVATIONS_CTE}, {CALENDAR_CTE}, {_RESAMPLED} SELECT * FROM resampled"

SERIES_COVERAGE = f"""
WITH {STORED_OBSERVATIONS_CTE}, {CALENDAR_CTE}, {_RESAMPLED},
totals AS (
    SELECT
        economy_id, indicator_code, count(value) AS readings,
        min(obs_date) FILTER (value IS NOT NULL) AS first_reading
    FROM obs GROUP BY ALL
)
SELECT
    economy_id, indicator_code, readings, CAST(count(*) AS INT) AS calendar_months,
    CAST(count(value) AS INT) AS months_present,
    CAST(count(*) - count(value) AS INT) AS months_missing,
    CAST(count(*) FILTER (first_reading IS NULL OR month_end < first_reading) AS INT)
        AS missing_after_fill
FROM resampled JOIN totals USING (economy_id, indicator_code)
GROUP BY ALL
"""

COMPLETE_SPAN = f"""
WITH {STORED_OBSERVATIONS_CTE}, {PANEL_CTE}, {_RESAMPLED},
stages AS (SELECT DISTINCT economy_id, unnest(['resampled', 'filled_1990']) AS stage FROM series),
stage_months AS (
    SELECT economy_id, 'resampled' AS stage, month_end, bool_and(value IS NOT NULL) AS is_complete
    FROM resampled GROUP BY ALL
    UNION ALL
    SELECT economy_id, 'filled_1990', obs_date, bool_and(value IS NOT NULL) FROM panel GROUP BY ALL
)
SELECT
    economy_id, stage, CAST(count(month_end) AS INT) AS panel_months,
    min(month_end) AS panel_start, max(month_end) AS panel_end,
    CAST(count(*) FILTER (is_complete) AS INT) AS complete_months,
    min(month_end) FILTER (is_complete) AS first_complete,
    max(month_end) FILTER (is_complete) AS last_complete
FROM stages LEFT JOIN stage_months USING (economy_id, stage)
GROUP BY ALL
"""

POINT_IN_TIME_PANEL = """
WITH cells AS (
    SELECT DISTINCT
        economy_id, indicator_code,
        last_day(unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH)))
            AS month_end
    FROM dim_indicators
),
candidates AS (
    SELECT *, row_number() OVER (
        PARTITION BY economy_id, indicator_code
        ORDER BY obs_date, released_at NULLS FIRST, update_id
    ) AS precedence
    FROM (FROM fact_macro_observations UNION ALL BY NAME FROM observation_updates)
    WHERE value IS NOT NULL
),
eligible AS (
    SELECT
        cells.*, obs_date, value, precedence,
        released_at IS NULL OR epoch_us(released_at) < epoch_us(month_end + 1) AS is_known
    FROM cells LEFT JOIN candidates c
        ON c.economy_id = cells.economy_id AND c.indicator_code = cells.indicator_code
        AND obs_date <= month_end
)
SELECT
    economy_id, indicator_code, month_end,
    arg_max(obs_date, precedence) FILTER (is_known) AS known_date,
    arg_max(value, precedence) FILTER (is_known) AS known_value,
    arg_max(obs_date, precedence) AS final_date, arg_max(value, precedence) AS final_value
FROM eligible GROUP BY ALL
"""
