"""Common table expressions and snippets for the DuckDB queries in this package.

They favour readability over performance. Most read a relation named ``obs``, which is defined by
:data:`STORED_OBSERVATIONS_CTE` or :data:`MERGED_OBSERVATIONS_CTE`.
"""

AS_OF = "DATE '2025-07-15'"


def scaled_integer_sql(value: str) -> str:
    """Return SQL that scales a number with four decimal places to an exact integer."""
    return f"CAST(CAST({value} AS DECIMAL(30,4)) * 10000 AS HUGEINT)"


def rebase_sql(value: str, base_value: str) -> str:
    """Return SQL for ``100 * value / base_value``, rounded exactly to two decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    numerator = scaled_integer_sql(value)
    denominator = f"nullif({scaled_integer_sql(base_value)}, 0)"
    hundredths = (
        f"(abs({numerator}) * 20000 + abs({denominator})) // (2 * abs({denominator}))"
    )
    signed_hundredths = f"sign({numerator}) * sign({denominator}) * ({hundredths})"
    return f"CAST(CAST({signed_hundredths} AS DECIMAL(30,0)) * 0.01 AS DECIMAL(21,2))"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a string as a yyyy-MM-dd date, or null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' "
        f"THEN try_cast({expr} AS DATE) END"
    )


def is_missing_sql(expr: str) -> str:
    """Return a SQL predicate that checks whether a string is null or a missing-value marker."""
    return f"coalesce(trim({expr}, ' ') IN ('', '.', 'NaN'), true)"


def is_numeric_sql(expr: str) -> str:
    """Return a SQL predicate that checks whether a string is a decimal number."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"regexp_full_match(trim({expr}, ' '), '{pattern}')"


def parse_decimal_sql(expr: str, precision: int) -> str:
    """Return SQL that parses a string as ``DECIMAL(precision, 4)``, or null if invalid."""
    wide_decimal = f"try_cast(trim({expr}, ' ') AS DECIMAL(38,24))"
    return f"CASE WHEN {is_numeric_sql(expr)} THEN try_cast(round({wide_decimal}, 4) AS DECIMAL({precision},4)) END"


STORED_OBSERVATIONS_CTE = "obs AS (FROM fact_macro_observations)"

KNOWN_SERIES_CTE = """
known_series AS (
    FROM dim_indicators
    QUALIFY row_number() OVER (PARTITION BY economy_id, indicator_code ORDER BY indicator_id) = 1
)"""

MERGED_OBSERVATIONS_CTE = f"""
{KNOWN_SERIES_CTE},
winners AS (
    SELECT economy_id, indicator_id, indicator_code, obs_date, value, update_id
    FROM observation_updates JOIN known_series USING (economy_id, indicator_code)
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY economy_id, indicator_code, obs_date ORDER BY released_at DESC, update_id DESC
    ) = 1
),
obs AS (
    SELECT
        economy_id, coalesce(s.indicator_id, w.indicator_id) AS indicator_id, indicator_code,
        obs_date, coalesce(w.value, s.value) AS value, update_id,
        CASE
            WHEN s.indicator_id IS NULL THEN 'inserted'
            WHEN w.value IS NULL OR w.value = s.value THEN 'kept'
            ELSE 'updated'
        END AS action
    FROM fact_macro_observations s
    FULL JOIN winners w USING (economy_id, indicator_code, obs_date)
)"""

FLAGS_CTE = """
flags AS (
    SELECT
        economy_id, obs_date, value,
        lag(value) OVER (PARTITION BY economy_id ORDER BY obs_date) AS previous
    FROM obs WHERE indicator_code = 'REGIME'
)"""

EPISODES_CTE = f"""
{FLAGS_CTE},
episodes AS (
    SELECT
        economy_id, CAST(row_number() OVER in_time AS INT) AS episode_number,
        CAST(round(value) AS BIGINT) AS state, obs_date AS start_date,
        lead(obs_date) OVER in_time AS next_start
    FROM flags WHERE previous IS NULL OR previous <> value
    WINDOW in_time AS (PARTITION BY economy_id ORDER BY obs_date)
),
recessions AS (
    SELECT economy_id, episode_number, start_date AS event_date FROM episodes WHERE state = 1
)"""

CALENDAR_CTE = """
series AS (SELECT DISTINCT economy_id, indicator_code FROM obs),
readings AS (FROM obs WHERE value IS NOT NULL),
calendar AS (
    SELECT economy_id, last_day(unnest(generate_series(
        date_trunc('month', min(obs_date)), date_trunc('month', max(obs_date)), INTERVAL 1 MONTH
    ))) AS month_end
    FROM obs GROUP BY economy_id
)"""

PANEL_CTE = f"""
{CALENDAR_CTE},
panel AS (
    SELECT cell.economy_id, cell.indicator_code, month_end AS obs_date, value
    FROM (FROM series JOIN calendar USING (economy_id) WHERE year(month_end) >= 1990) cell
    ASOF LEFT JOIN readings r
        ON r.economy_id = cell.economy_id AND r.indicator_code = cell.indicator_code
        AND month_end >= r.obs_date
)"""

TARGETS_CTE = f"""
{PANEL_CTE},
warnings AS (
    SELECT
        economy_id, obs_date,
        CAST(count(*) FILTER (indicator_code = 'TRIGGER' AND value >= 0.5) AS INT) AS flag
    FROM panel GROUP BY ALL
),
ahead AS (
    SELECT *, coalesce(list(flag) OVER (
        PARTITION BY economy_id ORDER BY obs_date ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING
    ), []) AS coming
    FROM warnings
),
targets AS (
    SELECT
        economy_id, obs_date, flag,
        CASE WHEN len(coming) >= 3 THEN list_max(coming[1:3]) END AS target_h3,
        CASE WHEN len(coming) >= 6 THEN list_max(coming[1:6]) END AS target_h6,
        CASE WHEN len(coming) >= 12 THEN list_max(coming) END AS target_h12,
        list_max(coming[1:6]) AS partial_h6
    FROM ahead
)"""

_BAR_PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
_PARSE_FAILURE_CONDITIONS = [
    f"({column} IS NULL AND NOT {is_missing_sql(column + '_text')})"
    for column in (*_BAR_PRICE_COLUMNS, "volume")
]

BARS_CTE = f"""
typed_bars AS (
    SELECT
        *, coalesce(trim(date_text, ' ') = 'Ticker', false) AS is_header,
        {parse_date_sql("trim(date_text, ' ')")} AS trade_date,
        {", ".join(f"{parse_decimal_sql(price + '_text', 12)} AS {price}" for price in _BAR_PRICE_COLUMNS)},
        CASE WHEN regexp_full_match(trim(volume_text, ' '), '[0-9]+')
            THEN try_cast(trim(volume_text, ' ') AS BIGINT) END AS volume
    FROM raw_market_bars
),
bars AS (
    SELECT
        b.*, t.ticker IS NOT NULL AS is_known,
        coalesce(trade_date < history_start, false) AS is_early,
        {" OR ".join(_PARSE_FAILURE_CONDITIONS)} AS has_bad_number
    FROM typed_bars b LEFT JOIN dim_tickers t ON t.ticker = b.ticker
)"""
