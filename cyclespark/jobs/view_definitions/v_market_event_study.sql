-- Daily closes around each recession start, rebased to 100 at the last bar on or before it. That
-- bar is in the window or precedes the window's first, so each bar takes its predecessor along.
WITH traded AS (
  SELECT ticker, min(trade_date) AS first_date
  FROM {warehouse}.fact_market_prices
  GROUP BY ticker
),
ticker_events AS (
  -- Salted, as one economy may own a large share of all tickers. The null-safe match puts no filter
  -- on the episodes, so all views of one query share one scan of the regime.
  SELECT dim_tickers.economy_id, episode_number, start_date AS event_date, ticker
  FROM {warehouse}.dim_tickers
  JOIN traded USING (ticker)
  JOIN (
    SELECT *, explode(sequence(0, 15)) AS salt
    FROM {warehouse}.v_economic_cycle_episodes
    WHERE state = 1
  ) AS recessions
    ON recessions.economy_id <=> dim_tickers.economy_id AND salt = pmod(hash(ticker), 16)
  WHERE dim_tickers.economy_id IS NOT NULL AND first_date <= start_date
),
linked AS (
  SELECT
    ticker,
    trade_date,
    close AS price,
    lag(trade_date) OVER in_time AS prior_date,
    lag(close) OVER in_time AS prior_price
  FROM {warehouse}.fact_market_prices
  WINDOW in_time AS (PARTITION BY ticker ORDER BY trade_date)
),
windows AS (
  -- A hash join, so that a query that asks for no anchor sorts nothing.
  SELECT /*+ SHUFFLE_HASH(ticker_events) */
    *,
    CASE
      WHEN trade_date <= event_date THEN trade_date
      WHEN prior_date <= event_date THEN prior_date
    END AS candidate_date,
    if(trade_date <= event_date, price, prior_price) AS candidate
  FROM linked
  JOIN ticker_events USING (ticker)
  WHERE abs(datediff(trade_date, event_date)) <= {event_days}
),
anchored AS (
  SELECT *, max_by(candidate, candidate_date) OVER whole_window AS price_at_event
  FROM windows
  WINDOW whole_window AS (PARTITION BY ticker, episode_number)
)
SELECT
  economy_id,
  episode_number,
  event_date,
  ticker,
  trade_date,
  datediff(trade_date, event_date) AS days_from_event,
  price,
  price_at_event,
  CAST(try_divide(price * 100, price_at_event) AS DECIMAL(21, 2)) AS normalized_price
FROM anchored
