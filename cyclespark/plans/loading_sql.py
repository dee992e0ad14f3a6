"""DuckDB SQL equivalents of the plans in ``loading``."""

from cyclespark.plans.events_sql import INDICATOR_STUDY, MARKET_STUDY
from cyclespark.plans.shared_sql import (
    BARS_CTE,
    EPISODES_CTE,
    KNOWN_SERIES_CTE,
    MERGED_OBSERVATIONS_CTE,
    STORED_OBSERVATIONS_CTE,
    is_missing_sql,
    parse_decimal_sql,
    parse_date_sql,
)

_STORED_TABLES = (
    "dim_indicators",
    "fact_macro_observations",
    "dim_tickers",
    "fact_market_prices",
)

CREATE_WAREHOUSE = (
    "".join(f"""
SELECT
    '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count,
    (SELECT count(*) FROM {table}) - filled AS null_count
FROM (SELECT count(COLUMNS(*)) FROM {table}) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
UNION ALL""" for table in _STORED_TABLES)
    + """
SELECT 'fact_recession_probability', name, 0, 0
FROM unnest(['economy_id', 'obs_date', 'predicted_probability']) AS declared(name)
"""
)

_ANSWERS = f"""
answers AS (
    SELECT
        *, series_code AS indicator_code, {parse_date_sql("observation_start")} AS start_date,
        title IS NULL OR frequency IS NULL AS has_null,
        coalesce(
            length(series_code) > 20 OR length(title) > 200 OR length(frequency) > 30
            OR length(units) > 50 OR length(seasonal_adjustment) > 40, false
        ) AS is_too_long
    FROM raw_series_info
)"""

_ADDED_SERIES = f"""
{_ANSWERS},
added_series AS (
    SELECT
        (SELECT coalesce(max(indicator_id), 0) FROM dim_indicators)
            + row_number() OVER (ORDER BY request_no) AS indicator_id,
        economy_id, indicator_code, title AS indicator_name, 'FRED' AS source, frequency, units,
        seasonal_adjustment, start_date AS fred_start_date, notes
    FROM (
        SELECT DISTINCT ON (economy_id, indicator_code) *
        FROM answers ANTI JOIN dim_indicators USING (economy_id, indicator_code)
        WHERE NOT has_null AND NOT is_too_long
            AND (observation_start IS NULL OR start_date IS NOT NULL)
        ORDER BY request_no
    )
)"""

_LINES = f"""
lines AS (
    SELECT
        economy_id, series_code AS indicator_code, {is_missing_sql("value_text")} AS is_missing,
        {parse_date_sql("trim(date_text, ' ')")} AS obs_date, {parse_decimal_sql("value_text", 14)} AS value
    FROM raw_series_values
)"""

_SERIES_REPORT = f"""
{_ADDED_SERIES}, {KNOWN_SERIES_CTE}, {_LINES},
ids AS (
    SELECT economy_id, indicator_code, indicator_id FROM known_series
    UNION ALL SELECT economy_id, indicator_code, indicator_id FROM added_series
),
series_report AS (
    SELECT
        economy_id, indicator_code, ids.indicator_id, count(is_missing) AS rows_landed,
        count(*) FILTER (is_missing) AS rows_missing,
        CASE
            WHEN ids.indicator_id IS NULL THEN 'unknown_series'
            WHEN rows_landed = rows_missing THEN 'empty'
            WHEN bool_or(NOT is_missing AND (obs_date IS NULL OR l.value IS NULL)) THEN 'bad_row'
            WHEN count(DISTINCT obs_date) FILTER (NOT is_missing) < rows_landed - rows_missing
                THEN 'date_twice'
            WHEN bool_or(NOT is_missing AND o.indicator_id IS NOT NULL) THEN 'already_stored'
            ELSE 'loaded'
        END AS status
    FROM (
        SELECT economy_id, indicator_code FROM answers
        UNION SELECT economy_id, indicator_code FROM lines
    )
    LEFT JOIN ids USING (economy_id, indicator_code)
    LEFT JOIN lines l USING (economy_id, indicator_code)
    LEFT JOIN fact_macro_observations o USING (economy_id, indicator_code, obs_date)
    GROUP BY economy_id, indicator_code, ids.indicator_id
)"""

LOAD_INDICATOR_DIMENSION = f"WITH {_ADDED_SERIES} SELECT * FROM added_series"

LOAD_OBSERVATIONS = f"""
WITH {_SERIES_REPORT}
SELECT economy_id, indicator_id, indicator_code, obs_date, value
FROM lines JOIN series_report USING (economy_id, indicator_code)
WHERE status = 'loaded' AND NOT is_missing
"""

OBSERVATION_LOAD_REPORT = f"""
WITH {_SERIES_REPORT}
SELECT
    economy_id, indicator_code AS series_code, rows_landed, rows_missing,
    if(status = 'loaded', rows_landed - rows_missing, 0) AS rows_loaded, status
FROM series_report
"""

_TICKER_REPORT = f"""
{BARS_CTE},
ticker_report AS (
    SELECT
        ticker, count(*) AS rows_landed, count(*) FILTER (NOT counts) AS rows_skipped,
        CASE
            WHEN NOT is_known THEN 'unknown_ticker'
            WHEN rows_landed = rows_skipped THEN 'empty'
            WHEN bool_or(counts AND (trade_date IS NULL OR has_bad_number)) THEN 'bad_row'
            WHEN count(DISTINCT trade_date) FILTER (counts) < rows_landed - rows_skipped
                THEN 'date_twice'
            WHEN bool_or(counts AND is_stored) THEN 'already_stored'
            ELSE 'loaded'
        END AS status
    FROM (SELECT *, NOT is_header AND NOT is_early AS counts FROM bars)
    LEFT JOIN (SELECT ticker, trade_date, true AS is_stored FROM fact_market_prices)
        USING (ticker, trade_date)
    GROUP BY ticker, is_known
)"""

LOAD_MARKET_PRICES = f"""
WITH {_TICKER_REPORT}
SELECT ticker, trade_date, open, high, low, close, adj_close, volume
FROM bars JOIN ticker_report USING (ticker)
WHERE status = 'loaded' AND NOT is_header AND NOT is_early
"""

PRICE_LOAD_REPORT = f"""
WITH {_TICKER_REPORT}
SELECT
    ticker, rows_landed, rows_skipped,
    if(status = 'loaded', rows_landed - rows_skipped, 0) AS rows_loaded, status
FROM ticker_report
"""

LOAD_WAREHOUSE = f"""
WITH contents(table_name, is_added, row_date) AS (
    SELECT 'dim_indicators', false, CAST(NULL AS DATE) FROM dim_indicators
    UNION ALL SELECT 'dim_indicators', true, NULL FROM ({LOAD_INDICATOR_DIMENSION})
    UNION ALL SELECT 'fact_macro_observations', false, obs_date FROM fact_macro_observations
    UNION ALL SELECT 'fact_macro_observations', true, obs_date FROM ({LOAD_OBSERVATIONS})
    UNION ALL SELECT 'dim_tickers', false, NULL FROM dim_tickers
    UNION ALL SELECT 'fact_market_prices', false, trade_date FROM fact_market_prices
    UNION ALL SELECT 'fact_market_prices', true, trade_date FROM ({LOAD_MARKET_PRICES})
)
SELECT
    table_name, count(*) FILTER (NOT is_added) AS rows_before,
    count(*) FILTER (is_added) AS rows_added, count(is_added) AS rows_after,
    max(row_date) AS last_date
FROM (SELECT unnest({list(_STORED_TABLES)}) AS table_name) LEFT JOIN contents USING (table_name)
GROUP BY table_name
"""

REFRESH_SERIES_HISTORIES = f"""
WITH {_LINES},
pulled AS (
    FROM lines SEMI JOIN dim_indicators USING (economy_id, indicator_code) WHERE NOT is_missing
),
accepted AS (
    SELECT economy_id, indicator_code FROM pulled GROUP BY ALL
    HAVING count(*) = count(value) AND count(*) = count(DISTINCT obs_date)
),
dates AS (
    SELECT
        economy_id, indicator_code, p.value AS pulled_value, o.value AS stored_value,
        o.indicator_id IS NOT NULL AS is_stored
    FROM pulled p FULL JOIN fact_macro_observations o USING (economy_id, indicator_code, obs_date)
)
SELECT
    economy_id, indicator_code, count(*) FILTER (NOT is_stored) AS rows_added,
    count(*) FILTER (pulled_value IS NULL) AS rows_removed,
    count(pulled_value) FILTER (is_stored AND pulled_value IS DISTINCT FROM stored_value)
        AS rows_changed,
    count(*) FILTER (pulled_value = stored_value) AS rows_same
FROM dates JOIN accepted USING (economy_id, indicator_code)
GROUP BY ALL
"""

MERGE_OBSERVATION_UPDATES = (
    f"WITH {MERGED_OBSERVATIONS_CTE} SELECT * EXCLUDE (update_id) FROM obs"
)

MERGE_MARKET_PRICES = f"""
WITH {BARS_CTE},
winners AS (
    SELECT DISTINCT ON (ticker, trade_date)
        ticker, trade_date, open, high, low, close, adj_close, volume
    FROM bars WHERE is_known AND trade_date IS NOT NULL AND NOT is_early AND NOT has_bad_number
    ORDER BY fetched_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
        close DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST
),
differing AS (FROM winners EXCEPT FROM fact_market_prices)
SELECT *, 'kept' AS action FROM fact_market_prices ANTI JOIN differing USING (ticker, trade_date)
UNION ALL
SELECT *, 'updated' FROM differing SEMI JOIN fact_market_prices USING (ticker, trade_date)
UNION ALL
SELECT *, 'inserted' FROM differing ANTI JOIN fact_market_prices USING (ticker, trade_date)
"""

CHECK_CONSTRAINTS = f"""
WITH {_ANSWERS}, {_LINES}, {BARS_CTE},
checked(feed, broken) AS (
    SELECT 'raw_series_info', [
        has_null, is_too_long, count(*) OVER (PARTITION BY economy_id, indicator_code) > 1,
        (economy_id, indicator_code) IN (SELECT (economy_id, indicator_code) FROM dim_indicators)
    ]
    FROM answers
    UNION ALL
    SELECT 'raw_series_values', [
        obs_date IS NULL, value IS NULL,
        (economy_id, indicator_code)
            NOT IN (SELECT (economy_id, indicator_code) FROM dim_indicators),
        count(obs_date) OVER (PARTITION BY economy_id, indicator_code, obs_date) > 1,
        (economy_id, indicator_code, obs_date)
            IN (SELECT (economy_id, indicator_code, obs_date) FROM fact_macro_observations)
    ]
    FROM lines WHERE NOT is_missing
    UNION ALL
    SELECT 'raw_market_bars', [
        trade_date IS NULL, has_bad_number, NOT is_known,
        count(trade_date) OVER (PARTITION BY ticker, trade_date) > 1,
        (ticker, trade_date) IN (SELECT (ticker, trade_date) FROM fact_market_prices)
    ]
    FROM bars WHERE NOT is_header
),
feeds(feed, rules) AS (VALUES
    ('raw_series_info', ['not_null', 'length', 'duplicate_key', 'stored_key']),
    ('raw_series_values', ['date', 'number', 'foreign_key', 'duplicate_key', 'stored_key']),
    ('raw_market_bars', ['date', 'number', 'foreign_key', 'duplicate_key', 'stored_key'])
)
SELECT feed, rule, count(broken) AS rows_checked, count(*) FILTER (broken[place]) AS violations
FROM (SELECT feed, unnest(rules) AS rule, generate_subscripts(rules, 1) AS place FROM feeds)
LEFT JOIN checked USING (feed)
GROUP BY feed, rule
"""

DATABASE_ROUND_TRIP = """
SELECT
    indicator_id, indicator_name, count(obs_date) AS row_count,
    count(obs_date) - count(value) AS null_count, min(obs_date) AS first_date,
    max(obs_date) AS last_date, min(value) AS min_value, max(value) AS max_value
FROM dim_indicators LEFT JOIN fact_macro_observations USING (indicator_id)
GROUP BY ALL
"""

_VIEW_ROWS = f"""
{EPISODES_CTE}, {MARKET_STUDY}, {INDICATOR_STUDY}
SELECT unnest(['v_latest_indicator_values', 'v_indicator_change']) AS view_name, economy_id
FROM (
    SELECT economy_id, arg_max(indicator_id, obs_date) AS indicator_id
    FROM obs GROUP BY economy_id, indicator_code
) SEMI JOIN dim_indicators USING (indicator_id)
UNION ALL SELECT DISTINCT 'v_recession_flag_current', economy_id FROM flags WHERE value <> previous
UNION ALL SELECT 'v_economic_cycle_episodes', economy_id FROM episodes
UNION ALL SELECT 'v_market_event_study', economy_id FROM market_study
UNION ALL SELECT 'v_indicator_event_study', economy_id FROM indicator_study
"""

SERVE_SQL_VIEWS = f"""
SELECT
    view_name, economy_id, count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after
FROM (
    SELECT *, false AS is_after FROM (WITH {STORED_OBSERVATIONS_CTE}, {_VIEW_ROWS})
    UNION ALL
    SELECT *, true FROM (WITH {MERGED_OBSERVATIONS_CTE}, {_VIEW_ROWS})
)
GROUP BY ALL
"""

# The dim_tickers CTE shadows the snapshot table, so the nested load query sees the new tickers.
ONBOARD_TICKERS = f"""
WITH listed AS (
    SELECT *, CASE
        WHEN ticker IN (SELECT ticker FROM fact_market_prices) THEN 'already_listed'
        WHEN length(ticker) > 10 OR length(ticker_name) > 100 OR length(source) > 20 THEN 'too_long'
        ELSE 'added'
    END AS status
    FROM main.dim_tickers
),
dim_tickers AS (
    SELECT * EXCLUDE (status) REPLACE (
        if(status = 'added', coalesce(source, 'Yahoo Finance'), source) AS source
    )
    FROM listed WHERE status <> 'too_long'
),
after_load AS (
    SELECT ticker, count(*) FILTER (is_new) AS bars_added, max(trade_date) AS last_date
    FROM (
        SELECT ticker, trade_date, false AS is_new FROM fact_market_prices
        UNION ALL SELECT ticker, trade_date, true FROM ({LOAD_MARKET_PRICES})
    )
    GROUP BY ticker
)
SELECT ticker, status, d.* EXCLUDE (ticker), coalesce(bars_added, 0) AS bars_added, last_date
FROM listed LEFT JOIN dim_tickers d USING (ticker) LEFT JOIN after_load USING (ticker)
"""
