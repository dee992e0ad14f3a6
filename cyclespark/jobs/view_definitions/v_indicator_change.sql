-- Each series' newest reading beside its earlier levels. Distances count the months that have
-- rows, and each such month of a quarterly series counts as three.
WITH ranked AS (
  SELECT
    *,
    dense_rank() OVER (
      PARTITION BY economy_id, indicator_code ORDER BY trunc(obs_date, 'month') DESC
    ) AS recency
  FROM {warehouse}.fact_macro_observations
),
aged AS (
  SELECT *, (recency - 1) * if(array_contains({quarterly}, indicator_code), 3, 1) AS months_back
  FROM ranked
  WHERE recency <= 121
),
levels AS (
  SELECT
    struct(economy_id, indicator_code) AS series,
    max_by(value, obs_date) FILTER (WHERE months_back = 1) AS previous_month_value,
    max_by(value, obs_date) FILTER (WHERE months_back = 3) AS previous_quarter_value,
    max_by(value, obs_date) FILTER (WHERE months_back = 12) AS previous_year_value,
    max_by(value, obs_date) FILTER (WHERE months_back = 36) AS previous_3years_value,
    max_by(value, obs_date) FILTER (WHERE months_back = 60) AS previous_5years_value,
    max_by(value, obs_date) FILTER (WHERE months_back = 120) AS previous_10years_value
  FROM aged
  WHERE months_back IN (1, 3, 12, 36, 60, 120)
  GROUP BY series
)
SELECT
  economy_id,
  indicator_code,
  indicator_name,
  obs_date,
  value AS current_value,
  levels.* EXCEPT (series)
FROM {warehouse}.v_latest_indicator_values
-- An outer join on a unique key, so that a query that asks for no earlier level ranks nothing.
-- Inside a struct, null matches null.
LEFT JOIN levels ON series = struct(economy_id, indicator_code)
