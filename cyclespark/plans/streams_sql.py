"""DuckDB batch queries over the full feeds, equivalent to the final results of ``streams``."""

from cyclespark.plans.shared_sql import (
    BARS_CTE,
    EPISODES_CTE,
    KNOWN_SERIES_CTE,
    MERGED_OBSERVATIONS_CTE,
)

STREAM_MERGE_UPDATES = f"""
WITH {MERGED_OBSERVATIONS_CTE} SELECT economy_id, indicator_code, obs_date, value, update_id FROM obs
"""

STREAM_LATEST_VALUES = f"""
WITH {KNOWN_SERIES_CTE}
SELECT DISTINCT ON (economy_id, indicator_code)
    economy_id, indicator_code, indicator_name, obs_date, value, update_id
FROM observation_updates JOIN known_series USING (economy_id, indicator_code)
WHERE value IS NOT NULL
ORDER BY obs_date DESC, released_at DESC, update_id DESC
"""

STREAM_MONTHLY_RESAMPLE = """
SELECT
    economy_id, indicator_code, last_day(obs_date) AS month_end, max(obs_date) AS source_date,
    last(value ORDER BY obs_date, released_at, update_id) AS value,
    count(DISTINCT obs_date) AS dates_seen
FROM observation_updates WHERE value IS NOT NULL
GROUP BY ALL
"""

STREAM_CYCLE_EPISODES = f"""
WITH {MERGED_OBSERVATIONS_CTE}, {EPISODES_CTE}
SELECT * EXCLUDE (next_start), next_start AS end_date, next_start IS NULL AS is_ongoing
FROM episodes
"""

STREAM_THRESHOLD_ALERTS = f"""
WITH {KNOWN_SERIES_CTE}
SELECT DISTINCT
    update_id, economy_id, if(indicator_code = 'TRIGGER', 'trigger', 'inversion') AS alert,
    indicator_name, obs_date, value
FROM observation_updates LEFT JOIN known_series USING (economy_id, indicator_code)
WHERE (indicator_code = 'TRIGGER' AND value >= 0.5) OR (indicator_code = 'TERM2Y' AND value < 0)
"""

STREAM_FEED_REPORT = f"""
WITH {KNOWN_SERIES_CTE}
SELECT
    economy_id,
    CAST(date_trunc('week', make_timestamp(epoch_us(released_at))) AS DATE) AS week_start,
    count(*) AS messages, count(*) - count(value) AS null_values,
    count(*) - count(indicator_id) AS unknown_series,
    count(*) FILTER (epoch_us(received_at) - epoch_us(released_at) > 86400000000) AS late_messages
FROM (SELECT DISTINCT * FROM observation_updates)
LEFT JOIN known_series USING (economy_id, indicator_code)
GROUP BY ALL
"""

STREAM_LOAD_MARKET_BARS = f"""
WITH {BARS_CTE}
SELECT
    ticker,
    CASE
        WHEN is_header THEN 'header'
        WHEN NOT is_known THEN 'unknown_ticker'
        WHEN trade_date IS NULL THEN 'bad_date'
        WHEN is_early THEN 'before_start'
        WHEN has_bad_number THEN 'bad_number'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS line_count, count(DISTINCT trade_date) AS distinct_dates
FROM bars GROUP BY ALL
"""
