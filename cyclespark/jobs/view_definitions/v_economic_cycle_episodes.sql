-- Each economy's numbered runs of one state, each ending where the next begins.
WITH steps AS (
  SELECT
    economy_id,
    obs_date,
    value,
    lag(value) OVER (PARTITION BY economy_id ORDER BY obs_date) AS previous
  FROM {warehouse}.fact_macro_observations
  WHERE indicator_code = {regime}
),
openings AS (
  SELECT
    economy_id,
    row_number() OVER in_time AS episode_number,
    bigint(round(value)) AS state,
    obs_date AS start_date,
    lead(obs_date) OVER in_time AS next_start
  FROM steps
  WHERE previous IS NULL OR value <> previous
  WINDOW in_time AS (PARTITION BY economy_id ORDER BY obs_date)
)
SELECT
  * EXCEPT (next_start),
  coalesce(next_start, {as_of}) AS end_date,
  int(months_between(last_day(end_date), last_day(start_date))) AS duration_months,
  next_start IS NULL AS is_ongoing
FROM openings
