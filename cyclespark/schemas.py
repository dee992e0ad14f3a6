"""Schemas and key columns of the warehouse tables and their source feeds."""

ECONOMY_KEY = ["economy_id"]
SERIES_KEY = ["economy_id", "indicator_code"]
OBSERVATION_KEY = ["economy_id", "indicator_code", "obs_date"]
MONTH_KEY = ["economy_id", "obs_date"]
BAR_KEY = ["ticker", "trade_date"]

VALUE_DECIMALS = 4
VALUE_TYPE = "decimal(14,4)"
PRICE_TYPE = "decimal(12,4)"
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
BAR_NUMERIC_COLUMNS = [*PRICE_COLUMNS, "volume"]

INDICATORS_SCHEMA = """
    indicator_id bigint, economy_id bigint, indicator_code string, indicator_name string,
    source string, frequency string, units string, seasonal_adjustment string,
    fred_start_date date, notes string
"""
OBSERVATIONS_SCHEMA = """
    economy_id bigint, indicator_id bigint, indicator_code string, obs_date date,
    value decimal(14,4)
"""
TICKERS_SCHEMA = """
    ticker string, economy_id bigint, kind string, ticker_name string, source string,
    history_start date
"""
PRICES_SCHEMA = """
    ticker string, trade_date date, open decimal(12,4), high decimal(12,4), low decimal(12,4),
    close decimal(12,4), adj_close decimal(12,4), volume bigint
"""
PROBABILITIES_SCHEMA = (
    "economy_id bigint, obs_date date, predicted_probability decimal(5,4)"
)
INDICATOR_GROUPS_SCHEMA = "indicator_code string, group_name string"

SERIES_INFO_SCHEMA = """
    request_no bigint, economy_id bigint, series_code string, title string, frequency string,
    units string, seasonal_adjustment string, observation_start string, observation_end string,
    notes string
"""
SERIES_VALUES_SCHEMA = (
    "economy_id bigint, series_code string, date_text string, value_text string"
)
MARKET_BARS_SCHEMA = """
    ticker string, fetched_at timestamp_ltz, date_text string, open_text string,
    high_text string, low_text string, close_text string, adj_close_text string,
    volume_text string
"""
UPDATES_SCHEMA = """
    update_id bigint, economy_id bigint, indicator_code string, obs_date date,
    value decimal(14,4), released_at timestamp_ltz, received_at timestamp_ltz
"""
