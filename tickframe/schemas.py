"""Declared schemas of the landing tables and of every stored output table.

Nothing in the library infers a schema: each read names its columns and types
up front so that a vendor file with an extra or renamed column fails loudly
instead of silently changing a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_DATE = T.DateType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- landing tables

BAR_FEED = _struct(
    ("fetch_id", _L), ("ticker", _S), ("date", _DATE),
    ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("volume", _D),
    ("fetched_at", _TS),
)

PROFILE_RESPONSES = _struct(
    ("response_id", _L), ("ticker", _S), ("fetched_at", _TS), ("status", _S), ("body", _S),
)

WATCHLIST = _struct(
    ("request_id", _L), ("ticker", _S), ("start_date", _DATE), ("end_date", _DATE),
    ("requested_at", _TS),
)

STORED_PRICES = _struct(
    ("ticker", _S), ("date", _DATE),
    ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("volume", _D),
    ("stored_at", _TS),
)

MACRO_OBSERVATIONS = _struct(
    ("series_id", _S), ("obs_date", _S), ("value", _S), ("loaded_at", _TS),
)

BENCHMARK_DIM = _struct(
    ("kind", _S), ("line_no", _I), ("label", _S), ("symbol", _S),
)

LANDING_SCHEMAS = {
    "bar_feed": BAR_FEED,
    "profile_responses": PROFILE_RESPONSES,
    "watchlist": WATCHLIST,
    "stored_prices": STORED_PRICES,
    "macro_observations": MACRO_OBSERVATIONS,
    "benchmark_dim": BENCHMARK_DIM,
}

# ---------------------------------------------------------------- stored tables

OHLCV = ["open", "high", "low", "close", "volume"]

INDICATORS = [
    "ma20", "ma50", "bb_upper", "bb_lower", "bb_position", "ma20_diff",
    "momentum_5", "return", "volatility", "rsi_14", "close_lag_1", "close_lag_2",
]

PRICES = _struct(("ticker", _S), ("date", _DATE), *[(c, _D) for c in OHLCV])

FEATURES = _struct(("ticker", _S), ("date", _DATE), *[(c, _D) for c in INDICATORS])

TARGETS = _struct(
    ("ticker", _S), ("date", _DATE),
    ("future_return_5d", _D), ("future_return_20d", _D),
    ("target_5d", _I), ("target_20d", _I),
)

FUNDAMENTALS = _struct(("ticker", _S), ("date", _DATE), ("market_cap", _D), ("pe_ratio", _D))

MACRO = _struct(("date", _DATE), ("inflation", _D), ("interest_rate", _D), ("vix", _D))

BENCHMARK_PRICES = _struct(("ticker", _S), ("date", _DATE), ("close", _D), ("volume", _D))

# Profile columns in table order: (output column, vendor key, type).
PROFILE_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("company_name", "longName", _S),
    ("market_sector", "sector", _S),
    ("industry", "industry", _S),
    ("market_country", "country", _S),
    ("exchange", "exchange", _S),
    ("exchange_timezone", "exchangeTimezoneName", _S),
    ("region", "region", _S),
    ("financial_currency", "financialCurrency", _S),
    ("asset_type", "quoteType", _S),
    ("recommendation_key", "recommendationKey", _S),
    ("recommendation_mean", "recommendationMean", _D),
    ("current_price", "currentPrice", _D),
    ("target_high_price", "targetHighPrice", _D),
    ("target_low_price", "targetLowPrice", _D),
    ("target_mean_price", "targetMeanPrice", _D),
    ("target_median_price", "targetMedianPrice", _D),
    ("market_cap", "marketCap", _L),
    ("pe_ratio", "trailingPE", _D),
    ("audit_risk", "auditRisk", _I),
    ("board_risk", "boardRisk", _I),
    ("compensation_risk", "compensationRisk", _I),
    ("shareholder_rights_risk", "shareHolderRightsRisk", _I),
    ("overall_risk", "overallRisk", _I),
]

PROFILE_COLUMNS = [name for name, _, _ in PROFILE_FIELDS]

ASSETS = _struct(
    ("ticker", _S),
    *[(name, dtype) for name, _, dtype in PROFILE_FIELDS],
    ("sector_etf", _S), ("industry_etf", _S), ("market_index", _S), ("updated_at", _DATE),
)

BENCHMARK_KINDS = ("sector", "industry", "market")

# Which asset column holds the benchmark of each kind, and which profile value
# is looked up to find it.
BENCHMARK_COLUMN = {"sector": "sector_etf", "industry": "industry_etf", "market": "market_index"}
BENCHMARK_LABEL = {"sector": "market_sector", "industry": "industry", "market": "market_country"}


def versioned(schema: T.StructType) -> T.StructType:
    """The schema with a trailing ``version`` column, as kept by change logs."""
    return T.StructType(list(schema.fields) + [T.StructField("version", _L, True)])
