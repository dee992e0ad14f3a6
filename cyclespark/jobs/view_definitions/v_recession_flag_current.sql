-- Each economy's latest change of regime, and the whole months since.
WITH steps AS (
  SELECT
    economy_id,
    obs_date,
    value,
    value <> lag(value) OVER (PARTITION BY economy_id ORDER BY obs_date) AS is_transition
  FROM {warehouse}.fact_macro_observations
  WHERE indicator_code = {regime}
)
SELECT
  economy_id,
  max(obs_date) AS transition_date,
  max_by(value, obs_date) AS current_status,
  int(timestampdiff(MONTH, to_timestamp_ntz(max(obs_date)), to_timestamp_ntz({as_of})))
    AS months_since_transition
FROM steps
WHERE is_transition
GROUP BY economy_id
