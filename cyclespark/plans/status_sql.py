"""DuckDB SQL equivalents of the ``status`` queries."""

from cyclespark.plans.shared_sql import (
    AS_OF,
    EPISODES_CTE,
    FLAGS_CTE,
    PANEL_CTE,
    STORED_OBSERVATIONS_CTE,
)

LATEST_INDICATOR_VALUES = """
SELECT o.economy_id, o.indicator_code, indicator_name, obs_date, value
FROM fact_macro_observations o JOIN dim_indicators USING (indicator_id)
WHERE (o.economy_id, o.indicator_code, obs_date) IN (
    SELECT (economy_id, indicator_code, max(obs_date))
    FROM fact_macro_observations GROUP BY economy_id, indicator_code
)
"""

INDICATOR_CHANGE = """
WITH month_ends AS (
    SELECT DISTINCT ON (economy_id, indicator_code, last_day(obs_date)) *
    FROM fact_macro_observations ORDER BY obs_date DESC
),
histories AS (
    SELECT
        economy_id, indicator_code, arg_max(indicator_id, obs_date) AS indicator_id,
        max(obs_date) AS obs_date, list(value ORDER BY obs_date DESC) AS back,
        indicator_code = 'OUTPUT' AS quarterly
    FROM month_ends GROUP BY economy_id, indicator_code
)
SELECT
    h.economy_id, h.indicator_code, indicator_name, obs_date, back[1] AS current_value,
    back[1 + if(quarterly, NULL, 1)] AS previous_month_value,
    back[1 + if(quarterly, 1, 3)] AS previous_quarter_value,
    back[1 + if(quarterly, 4, 12)] AS previous_year_value,
    back[1 + if(quarterly, 12, 36)] AS previous_3years_value,
    back[1 + if(quarterly, 20, 60)] AS previous_5years_value,
    back[1 + if(quarterly, 40, 120)] AS previous_10years_value
FROM histories h JOIN dim_indicators USING (indicator_id)
"""

HORIZON_DELTAS = f"""
SELECT *, CAST(current_value - previous_value AS DECIMAL(15,4)) AS delta
FROM (
    SELECT
        economy_id, indicator_code, unnest([1, 3, 12, 36, 60, 120]) AS horizon_months, obs_date,
        current_value,
        unnest([
            previous_month_value, previous_quarter_value, previous_year_value,
            previous_3years_value, previous_5years_value, previous_10years_value
        ]) AS previous_value
    FROM ({INDICATOR_CHANGE})
)
"""

RECESSION_FLAG_CURRENT = f"""
WITH {STORED_OBSERVATIONS_CTE}, {FLAGS_CTE}
SELECT DISTINCT ON (economy_id)
    economy_id, obs_date AS transition_date, value AS current_status,
    CAST(
        date_diff('month', obs_date, {AS_OF})
        - CAST(obs_date < {AS_OF} AND day(obs_date) > day({AS_OF}) AS INT)
        + CAST(obs_date > {AS_OF} AND day(obs_date) < day({AS_OF}) AS INT)
    AS INT) AS months_since_transition
FROM flags WHERE value <> previous ORDER BY obs_date DESC
"""

CURRENT_STATUS_BOARD = f"""
SELECT board.*, current_status, months_since_transition
FROM (
    SELECT
        economy_id, max(obs_date) AS latest_date, count(*) AS series_count,
        count(*) FILTER (current_value > previous_year_value) AS series_up,
        count(*) FILTER (current_value < previous_year_value) AS series_down,
        count(*) FILTER (current_value = previous_year_value) AS series_flat,
        count(*) FILTER (indicator_code = 'TRIGGER' AND current_value >= 0.5) > 0 AS trigger_on,
        count(*) FILTER (indicator_code = 'TERM2Y' AND current_value < 0) > 0 AS curve_inverted
    FROM ({INDICATOR_CHANGE}) GROUP BY economy_id
) board
LEFT JOIN ({RECESSION_FLAG_CURRENT}) USING (economy_id)
"""

ECONOMIC_CYCLE_EPISODES = f"""
WITH {STORED_OBSERVATIONS_CTE}, {EPISODES_CTE}
SELECT
    economy_id, episode_number, state, start_date, coalesce(next_start, {AS_OF}) AS end_date,
    CAST(date_diff('month', start_date, end_date) AS INT) AS duration_months,
    next_start IS NULL AS is_ongoing
FROM episodes
"""

EPISODE_DURATION_STATS = f"""
WITH spans AS ({ECONOMIC_CYCLE_EPISODES}),
eras(era, since) AS (VALUES ('all', NULL), ('since_1945', 1945), ('since_1980', 1980))
SELECT
    e.economy_id, era, CAST(e.state AS INT) AS state,
    count(*) FILTER (NOT e.is_ongoing) AS completed_episodes,
    avg(e.duration_months) FILTER (NOT e.is_ongoing) AS mean_months,
    max(e.duration_months) FILTER (NOT e.is_ongoing) AS max_months,
    max(ongoing.duration_months) AS ongoing_months
FROM spans e
JOIN eras ON since IS NULL OR year(e.start_date) >= since
LEFT JOIN spans ongoing
    ON ongoing.economy_id = e.economy_id AND ongoing.state = e.state AND ongoing.is_ongoing
WHERE e.state IN (0, 1)
GROUP BY e.economy_id, era, e.state
"""

PRICES_WITH_REGIME = f"""
WITH {STORED_OBSERVATIONS_CTE}, {EPISODES_CTE}
SELECT ticker, trade_date, t.economy_id, close, episode_number, state
FROM fact_market_prices
LEFT JOIN dim_tickers t USING (ticker)
LEFT JOIN episodes e
    ON e.economy_id = t.economy_id AND trade_date >= start_date
    AND trade_date < coalesce(next_start, 'infinity')
"""

LATEST_VS_HISTORY = f"""
WITH {STORED_OBSERVATIONS_CTE}, {EPISODES_CTE},
latest AS (
    SELECT DISTINCT ON (economy_id, indicator_code) economy_id, indicator_code, obs_date, value
    FROM obs WHERE value IS NOT NULL ORDER BY obs_date DESC
)
SELECT
    l.economy_id, l.indicator_code, l.obs_date, l.value, count(*) AS readings,
    count(*) FILTER (o.value <= l.value) / count(*) AS percentile,
    avg(o.value) FILTER (state = 1) AS recession_mean,
    avg(o.value) FILTER (state = 0) AS expansion_mean
FROM obs o
JOIN latest l ON l.economy_id = o.economy_id AND l.indicator_code = o.indicator_code
LEFT JOIN episodes e
    ON e.economy_id = o.economy_id AND o.obs_date >= start_date
    AND o.obs_date < coalesce(next_start, 'infinity')
WHERE o.value IS NOT NULL
GROUP BY ALL
"""

INVERSION_LEAD_TIMES = f"""
WITH {STORED_OBSERVATIONS_CTE}, {EPISODES_CTE}, {PANEL_CTE},
curve AS (
    SELECT *, count(*) FILTER (value IS NULL OR value >= 0)
        OVER (PARTITION BY economy_id ORDER BY obs_date) AS normal_so_far
    FROM panel WHERE indicator_code = 'TERM2Y'
),
spells AS (
    SELECT
        economy_id, min(obs_date) AS spell_start, max(obs_date) AS spell_end,
        CAST(count(*) AS INT) AS spell_months
    FROM curve WHERE value < 0 GROUP BY economy_id, normal_so_far
)
SELECT
    s.*, min(event_date) AS next_recession_start,
    CAST(date_diff('month', spell_start, min(event_date)) AS INT) AS lead_months
FROM spells s LEFT JOIN recessions r ON r.economy_id = s.economy_id AND event_date > spell_start
GROUP BY s.economy_id, spell_start, spell_end, spell_months
"""
