"""Schemas and fixed names of the bar data model."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Key of a daily bar and the eight fields of the typed bar schema.
KEY = ["date", "ticker"]
PRICE_COLS = ["open", "high", "low", "close", "adj_close"]
BAR_COLS = ["date", "ticker", "open", "high", "low", "close", "adj_close", "volume"]

# Default history floor and (exclusive) end of the load window.
DEFAULT_FLOOR = _dt.date(2020, 1, 1)
DEFAULT_END = _dt.date(2027, 1, 1)

# Benchmark ticker used by the relative-performance analytics.
DEFAULT_BENCHMARK = "XBM"

# Trading days per year, used to annualise returns and volatilities.
TRADING_DAYS = 252

BAR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

# Landed vendor download, long layout: one row per ticker and date of a download.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)
FEED_COLS = [f.name for f in FEED_SCHEMA.fields]

UNIVERSE_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("added_on", T.DateType()),
        T.StructField("notes", T.StringType()),
    ]
)

CORPORATE_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("action_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("ex_date", T.DateType()),
        T.StructField("record_date", T.DateType()),
        T.StructField("pay_date", T.DateType()),
        T.StructField("cash_amount", T.DoubleType()),
        T.StructField("split_from", T.IntegerType()),
        T.StructField("split_to", T.IntegerType()),
        T.StructField("announced_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

PORTFOLIOS_SCHEMA = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("benchmark_ticker", T.StringType()),
        T.StructField("inception_date", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("strategy", T.StringType()),
    ]
)

TRADES_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("executed_at", T.TimestampType()),
        T.StructField("booked_at", T.TimestampType()),
        T.StructField("side", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("fees", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("external_ref", T.StringType()),
    ]
)

ECON_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("vintage_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("units", T.StringType()),
        T.StructField("frequency", T.StringType()),
    ]
)

SECTORS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("valid_from", T.DateType()),
    ]
)

FX_SCHEMA = T.StructType(
    [
        T.StructField("rate_date", T.DateType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("quote_currency", T.StringType()),
        T.StructField("rate", T.DoubleType()),
    ]
)

# Fields of a wide quote panel column ``<field>__<suffix>``.
PANEL_FIELDS = ["adj_close", "close", "high", "low", "open", "volume"]

# The sixteen ordered bar-quality rules: (order, name).  The order is the
# evaluation order; only the lowest-numbered failing rule is raised.
RULES = [
    (1, "dq_null_ticker"),
    (2, "dq_null_date"),
    (3, "dq_null_close"),
    (4, "dq_null_adj_close"),
    (5, "dq_null_volume"),
    (6, "dq_duplicate_key"),
    (7, "dq_high_below_low"),
    (8, "dq_high_below_open"),
    (9, "dq_high_below_close"),
    (10, "dq_open_below_low"),
    (11, "dq_close_below_low"),
    (12, "dq_missing_tickers"),
    (13, "dq_negative_volume"),
    (14, "dq_nonpositive_open"),
    (15, "dq_nonpositive_low"),
    (16, "dq_nonpositive_adj_close"),
]
RULE_NAMES = dict(RULES)

# Message fragment raised for each rule, in the same order as RULES.
RULE_MESSAGES = {
    "dq_null_ticker": "a bar has no ticker",
    "dq_null_date": "a bar has no date",
    "dq_null_close": "a bar has no close",
    "dq_null_adj_close": "a bar has no adjusted close",
    "dq_null_volume": "a bar has no volume",
    "dq_duplicate_key": "two bars share one date and ticker",
    "dq_high_below_low": "a bar's high lies under its low",
    "dq_high_below_open": "a bar opens above its high",
    "dq_high_below_close": "a bar closes above its high",
    "dq_open_below_low": "a bar opens under its low",
    "dq_close_below_low": "a bar closes under its low",
    "dq_missing_tickers": "tickers without any bar:",
    "dq_negative_volume": "a bar's volume is below zero",
    "dq_nonpositive_open": "a bar opens at zero or less",
    "dq_nonpositive_low": "a bar's low is zero or less",
    "dq_nonpositive_adj_close": "a bar's adjusted close is zero or less",
}

# Pseudo-rule reported when a kept row's volume is not a whole number.
VOLUME_NOT_WHOLE = "volume_not_whole"
