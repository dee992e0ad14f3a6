-- Observations around each recession start, rebased to 100 at the last row on or before it. That
-- row is in the window or precedes the window's first, so each row takes its predecessor along.
WITH studied AS (
  SELECT *
  FROM {warehouse}.fact_macro_observations
  WHERE NOT array_contains({not_studied}, indicator_code)
),
series AS (
  SELECT economy_id, indicator_code, min(obs_date) AS first_date
  FROM studied
  GROUP BY economy_id, indicator_code
),
series_events AS (
  -- Salted, as one economy may own a large share of all series. The null-safe match puts no filter
  -- on the episodes, so all views of one query share one scan of the regime.
  SELECT series.economy_id, indicator_code, episode_number, start_date AS event_date
  FROM series
  JOIN (
    SELECT *, explode(sequence(0, 15)) AS salt
    FROM {warehouse}.v_economic_cycle_episodes
    WHERE state = 1
  ) AS recessions
    ON recessions.economy_id <=> series.economy_id AND salt = pmod(hash(indicator_code), 16)
  WHERE series.economy_id IS NOT NULL AND first_date <= start_date
),
linked AS (
  SELECT *, lag(obs_date) OVER in_time AS prior_date, lag(value) OVER in_time AS prior_value
  FROM studied
  WINDOW in_time AS (PARTITION BY economy_id, indicator_code ORDER BY obs_date)
),
windows AS (
  -- A hash join, so that a query that asks for no anchor sorts nothing.
  SELECT /*+ SHUFFLE_HASH(series_events) */
    *,
    CASE
      WHEN obs_date <= event_date THEN obs_date
      WHEN prior_date <= event_date THEN prior_date
    END AS candidate_date,
    if(obs_date <= event_date, value, prior_value) AS candidate
  FROM linked
  JOIN series_events USING (economy_id, indicator_code)
  WHERE abs(datediff(obs_date, event_date)) <= {event_days}
),
anchored AS (
  SELECT *, max_by(candidate, candidate_date) OVER whole_window AS value_at_event
  FROM windows
  WINDOW whole_window AS (PARTITION BY economy_id, indicator_code, episode_number)
)
SELECT
  economy_id,
  episode_number,
  event_date,
  indicator_id,
  indicator_code,
  obs_date,
  int(months_between(last_day(obs_date), last_day(event_date))) AS months_from_event,
  value,
  value_at_event,
  CAST(try_divide(value * 100, value_at_event) AS DECIMAL(21, 2)) AS normalized_price
FROM anchored
