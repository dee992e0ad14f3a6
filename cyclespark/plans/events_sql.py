"""DuckDB SQL equivalents of the plans in ``events``."""

from cyclespark.plans.shared_sql import (
    EPISODES_CTE,
    STORED_OBSERVATIONS_CTE,
    rebase_sql,
)

MARKET_STUDY = f"""
market_anchors AS (
    SELECT pair.*, p.close AS price_at_event
    FROM (SELECT r.*, ticker FROM recessions r JOIN dim_tickers USING (economy_id)) pair
    ASOF JOIN fact_market_prices p ON p.ticker = pair.ticker AND event_date >= trade_date
),
market_study AS (
    SELECT
        economy_id, episode_number, event_date, ticker, trade_date,
        CAST(trade_date - event_date AS INT) AS days_from_event, close AS price, price_at_event,
        {rebase_sql("close", "price_at_event")} AS normalized_price
    FROM market_anchors JOIN fact_market_prices USING (ticker)
    WHERE abs(trade_date - event_date) <= 365
)"""

_ANCHORS = """
anchors AS (
    SELECT pair.*, o.obs_date AS anchor_date, o.value AS anchor_value
    FROM (
        FROM recessions
        JOIN (SELECT DISTINCT economy_id, indicator_code FROM obs) USING (economy_id)
    ) pair
    ASOF LEFT JOIN obs o
        ON o.economy_id = pair.economy_id AND o.indicator_code = pair.indicator_code
        AND event_date >= o.obs_date
)"""

INDICATOR_STUDY = f"""
{_ANCHORS},
indicator_study AS (
    SELECT
        economy_id, episode_number, event_date, indicator_id, indicator_code, obs_date,
        CAST(date_diff('month', event_date, obs_date) AS INT) AS months_from_event, value,
        anchor_value AS value_at_event, {rebase_sql("value", "anchor_value")} AS normalized_price
    FROM anchors JOIN obs USING (economy_id, indicator_code)
    WHERE anchor_date IS NOT NULL AND abs(obs_date - event_date) <= 365
        AND indicator_code
            NOT IN ('ACTIVITY', 'OUTPUT', 'REGIME', 'TRIGGER', 'APPROVALS', 'PAYROLL')
)"""

MARKET_EVENT_STUDY = f"WITH {STORED_OBSERVATIONS_CTE}, {EPISODES_CTE}, {MARKET_STUDY} SELECT * FROM market_study"

EVENT_OVERLAY = f"""
SELECT
    economy_id, episode_number, event_date, days_from_event,
    max(normalized_price) FILTER (kind = 'equity') AS equity_rebased,
    max(normalized_price) FILTER (kind = 'volatility') AS volatility_rebased
FROM ({MARKET_EVENT_STUDY})
JOIN (SELECT kind, min(ticker) AS ticker FROM dim_tickers GROUP BY economy_id, kind) USING (ticker)
WHERE kind IN ('equity', 'volatility')
GROUP BY ALL
"""

EVENT_DRAWDOWNS = f"""
SELECT
    economy_id, ticker, episode_number, count(*) AS bars,
    first(days_from_event ORDER BY price, trade_date) AS low_day,
    first(normalized_price ORDER BY price, trade_date) AS low_rebased,
    first(days_from_event ORDER BY price DESC, trade_date) AS high_day,
    first(normalized_price ORDER BY price DESC, trade_date) AS high_rebased,
    max(1 - CAST(price AS DOUBLE) / CAST(peak AS DOUBLE)) AS max_drawdown
FROM (
    SELECT *, max(price) OVER (PARTITION BY ticker, episode_number ORDER BY trade_date) AS peak
    FROM ({MARKET_EVENT_STUDY}) WHERE price > 0
)
GROUP BY ALL
"""

ASOF_ANCHORS = f"""
WITH {STORED_OBSERVATIONS_CTE}, {EPISODES_CTE}, {_ANCHORS}
SELECT *, CAST(event_date - anchor_date AS INT) AS age_days FROM anchors
"""

INDICATOR_EVENT_STUDY = f"WITH {STORED_OBSERVATIONS_CTE}, {EPISODES_CTE}, {INDICATOR_STUDY} SELECT * FROM indicator_study"

INDICATOR_EVENT_DIFFERENCE = f"""
SELECT
    * EXCLUDE (indicator_id, normalized_price),
    CAST(value - value_at_event AS DECIMAL(15,4)) AS difference
FROM ({INDICATOR_EVENT_STUDY})
"""

TYPICAL_INDICATOR_PATH = f"""
SELECT
    economy_id, indicator_code, months_from_event, count(*) AS episodes,
    min(difference) AS min_difference, max(difference) AS max_difference,
    avg(difference) AS mean_difference, median(CAST(difference AS DOUBLE)) AS median_difference
FROM (
    SELECT DISTINCT ON (economy_id, episode_number, indicator_code, months_from_event) *
    FROM ({INDICATOR_EVENT_DIFFERENCE}) WHERE difference IS NOT NULL ORDER BY obs_date DESC
)
GROUP BY ALL
"""

EVENT_STUDY_BY_GROUP = f"""
SELECT
    group_name, economy_id, episode_number, indicator_code, obs_date, months_from_event, value,
    normalized_price
FROM ({INDICATOR_EVENT_STUDY}) JOIN indicator_groups USING (indicator_code)
"""
