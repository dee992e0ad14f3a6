-- The newest row of every series, with its name.
WITH newest AS (
  SELECT
    economy_id,
    indicator_code,
    max_by(indicator_id, obs_date) AS indicator_id,
    max(obs_date) AS obs_date,
    max_by(value, obs_date) AS value
  FROM {warehouse}.fact_macro_observations
  GROUP BY economy_id, indicator_code
)
SELECT newest.economy_id, newest.indicator_code, indicator_name, obs_date, value
FROM newest
JOIN {warehouse}.dim_indicators USING (indicator_id)
