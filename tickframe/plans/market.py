"""Batch jobs over a landing folder: each takes ``(spark, landing_root)``.

These are the entry points a scheduler calls. Each one reads the landing
tables it needs with declared schemas and returns a lazy DataFrame; nothing is
collected to the driver. Parameters (date range, ``as_of``, kinds) default to
the values of the daily refresh and can be passed by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import bars as B
from tickframe.operators import benchmarks as BM
from tickframe.operators import datasets as DS
from tickframe.operators import indicators as I
from tickframe.operators import macro as M
from tickframe.operators import models as ML
from tickframe.operators import profiles as P
from tickframe.operators import quality as Q
from tickframe.operators import stats as ST
from tickframe.functions.joins import broadcast_if_small
from tickframe.schemas import BENCHMARK_KINDS, INDICATORS
from tickframe.session import materialize
from tickframe.sources.landing import Landing

# ---------------------------------------------------------------- bars and indicators


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """The prices table: one current bar per symbol and trading day."""
    return B.clean_bars(Landing(spark, root).bar_feed)


def scan_watchlist_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars of every watchlist request within its own requested range."""
    land = Landing(spark, root)
    return B.scan_requested_bars(land.bar_feed, land.watchlist)


def watchlist_bars(
    spark: SparkSession, root: str, start: dt.date = B.DEFAULT_START, end: dt.date = B.DEFAULT_END
) -> DataFrame:
    land = Landing(spark, root)
    return B.watchlist_bars(land.bar_feed, land.watchlist, start, end)


def price_features(spark: SparkSession, root: str, **range_) -> DataFrame:
    """Twelve indicators per watchlist stock and trading day, complete rows only."""
    return I.price_features(watchlist_bars(spark, root, **range_))


def stock_analysis(spark: SparkSession, root: str, **range_) -> DataFrame:
    """The feature rows with each bar's prices and volume beside them."""
    return I.stock_analysis(watchlist_bars(spark, root, **range_))


def forward_targets(spark: SparkSession, root: str, **range_) -> DataFrame:
    """Forward 5- and 20-bar returns and up/down labels per watchlist stock."""
    return I.forward_targets(watchlist_bars(spark, root, **range_))


def latest_analysis_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten most recent analysed rows of every stock."""
    return ST.latest_rows(stock_analysis(spark, root), n)


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Share of up labels per stock and horizon."""
    return ST.label_balance(forward_targets(spark, root))


def approx_distinct_tickers_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of symbols with a close on each trading day."""
    return ST.approx_distinct_tickers_by_date(clean_prices(spark, root))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate cross-sectional return percentiles per trading day."""
    return ST.approx_return_quantiles(price_features(spark, root))


# ---------------------------------------------------------------- profiles and benchmarks


def parse_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Typed company profile fields, one row per usable response."""
    return P.parse_profiles(Landing(spark, root).profile_responses)


def fundamentals_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Market cap and trailing P/E per ticker and snapshot day."""
    return P.fundamentals_snapshot(parse_profiles(spark, root))


def latest_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """The most recent market cap and P/E of each ticker."""
    return P.latest_fundamentals(fundamentals_snapshot(spark, root))


def benchmark_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Label-to-symbol lookup per kind, first line winning."""
    return BM.benchmark_lookup(Landing(spark, root).benchmark_dim)


def asset_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per company with its sector ETF, industry ETF and market index."""
    land = Landing(spark, root)
    latest = P.latest_profiles(P.parse_profiles(land.profile_responses))
    return BM.attach_benchmarks(latest, BM.benchmark_lookup(land.benchmark_dim)).select(
        "ticker", *[c for c in latest.columns if c not in ("ticker", "updated_at")],
        "sector_etf", "industry_etf", "market_index", "updated_at",
    )


def benchmark_lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    """Assets whose sector, industry or country did not resolve to a symbol."""
    return BM.lookup_misses(asset_profiles(spark, root), benchmark_lookup(spark, root))


def distinct_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (kind, symbol) benchmarks used by at least one asset."""
    return BM.distinct_benchmarks(asset_profiles(spark, root))


def benchmark_prices(spark: SparkSession, root: str, kind: str, as_of: dt.date = BM.DEFAULT_AS_OF) -> DataFrame:
    BM.check_kinds([kind])
    return BM.benchmark_prices(
        Landing(spark, root).bar_feed, asset_profiles(spark, root), benchmark_lookup(spark, root), kind, as_of
    )


def sector_prices(spark: SparkSession, root: str, as_of: dt.date = BM.DEFAULT_AS_OF) -> DataFrame:
    """Three trailing years of close and volume of the sector benchmarks in use."""
    return benchmark_prices(spark, root, "sector", as_of)


def industry_prices(spark: SparkSession, root: str, as_of: dt.date = BM.DEFAULT_AS_OF) -> DataFrame:
    """Three trailing years of close and volume of the industry benchmarks in use."""
    return benchmark_prices(spark, root, "industry", as_of)


def market_prices(spark: SparkSession, root: str, as_of: dt.date = BM.DEFAULT_AS_OF) -> DataFrame:
    """Three trailing years of close and volume of the market indices in use."""
    return benchmark_prices(spark, root, "market", as_of)


def etf_features(
    spark: SparkSession, root: str, kinds=BENCHMARK_KINDS, as_of: dt.date = BM.DEFAULT_AS_OF
) -> DataFrame:
    """The twelve indicators on three trailing years of every benchmark in use."""
    kinds = BM.check_kinds(kinds)
    # The asset table is read twice (symbols in use, kinds per symbol); checkpoint it once.
    assets = materialize(asset_profiles(spark, root))
    return BM.etf_features(Landing(spark, root).bar_feed, assets, benchmark_lookup(spark, root), kinds, as_of)


def stock_and_benchmark_bars(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Watchlist bars, bars of the benchmarks' trailing window, and the asset table.

    Both sets of bars are cut from one feed pass, checkpointed once.
    """
    land = Landing(spark, root)
    # The asset table feeds both the links and the benchmarks in use; checkpoint it once.
    assets, lookup = materialize(asset_profiles(spark, root)), benchmark_lookup(spark, root)
    symbols = B.requested_symbols(land.watchlist)
    bench_start = B.trailing_start(BM.DEFAULT_AS_OF, BM.TRAILING_MONTHS) - dt.timedelta(days=3)
    after = BM.DEFAULT_AS_OF + dt.timedelta(days=1)
    requests = B.range_request(symbols, B.DEFAULT_START, B.DEFAULT_END).unionByName(
        B.range_request(BM.lookup_symbols(lookup), bench_start, after)
    )
    bars = materialize(B.requested_bars(land.bar_feed, requests, min(B.DEFAULT_START, bench_start), after))
    stock = B.in_date_range(bars.join(broadcast_if_small(symbols), "ticker", "left_semi"), B.DEFAULT_START, B.DEFAULT_END)
    return stock, bars, assets


def asset_benchmark_panel(spark: SparkSession, root: str) -> DataFrame:
    """Each stock's daily return beside its benchmarks' same-day returns."""
    stock, bars, assets = stock_and_benchmark_bars(spark, root)
    used = BM.distinct_benchmarks(assets)
    returns = I.price_features(BM.used_bars(bars, used)).select("ticker", "date", "return")
    return BM.asset_benchmark_panel(I.price_features(stock), assets, returns)


# ---------------------------------------------------------------- macro


def parse_macro_series(spark: SparkSession, root: str) -> DataFrame:
    """Typed monthly observations of every series and vintage."""
    return M.parse_macro_series(Landing(spark, root).macro_observations)


def interest_rate(spark: SparkSession, root: str) -> DataFrame:
    """The policy rate as (date, interest_rate)."""
    return M.interest_rate(parse_macro_series(spark, root))


def inflation_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year inflation in percent."""
    return M.inflation_yoy(parse_macro_series(spark, root))


def vix_series(spark: SparkSession, root: str, as_of: dt.date = M.DEFAULT_AS_OF) -> DataFrame:
    """Five trailing years of the volatility index close."""
    return M.vix_series(Landing(spark, root).bar_feed, as_of)


def macro_outer_join(spark: SparkSession, root: str) -> DataFrame:
    """Inflation, policy rate and index close on every date of any of them."""
    parsed = parse_macro_series(spark, root)
    return M.macro_outer_join(M.inflation_yoy(parsed), M.interest_rate(parsed), vix_series(spark, root))


def macro_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which inflation, policy rate and index close all have a value."""
    parsed = parse_macro_series(spark, root)
    return M.macro_dataset(M.inflation_yoy(parsed), M.interest_rate(parsed), vix_series(spark, root))


def macro_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Monthly values that a later vintage revised."""
    return M.macro_revisions(parse_macro_series(spark, root))


# ---------------------------------------------------------------- data quality


def invalid_bars(spark: SparkSession, root: str) -> DataFrame:
    """Delivered bars that break a basic price-bar rule."""
    return Q.invalid_bars(Landing(spark, root).bar_feed)


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars delivered in more than one version."""
    return Q.bar_revisions(Landing(spark, root).bar_feed)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows that landed more than once as exact copies."""
    return Q.duplicate_deliveries(Landing(spark, root).bar_feed)


def late_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars that first arrived after later days of the same symbol."""
    return Q.late_bars(Landing(spark, root).bar_feed)


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing weekdays between consecutive clean bars."""
    return Q.bar_gaps(clean_prices(spark, root))


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Requested symbols whose bars or profile could not be obtained."""
    land = Landing(spark, root)
    return Q.ingest_rejects(
        land.watchlist, land.bar_feed, land.profile_responses, P.parse_profiles(land.profile_responses)
    )


# ---------------------------------------------------------------- datasets


def stock_and_index_bars(
    spark: SparkSession,
    root: str,
    start: dt.date = B.DEFAULT_START,
    end: dt.date = B.DEFAULT_END,
    as_of: dt.date = M.DEFAULT_AS_OF,
) -> tuple[DataFrame, DataFrame]:
    """Watchlist bars in ``[start, end)`` and the volatility-index closes, from one feed pass.

    Both are cut from one requested-bars result, checkpointed once, so the
    feed is read and shuffled once.
    """
    land = Landing(spark, root)
    symbols = B.requested_symbols(land.watchlist)
    index = spark.createDataFrame([(M.VOLATILITY_INDEX,)], "ticker string")
    # The request is a superset of the index window; the exact window is applied after.
    index_start = B.trailing_start(as_of, M.VIX_MONTHS) - dt.timedelta(days=3)
    index_end = as_of + dt.timedelta(days=1)
    requests = B.range_request(symbols, start, end).unionByName(B.range_request(index, index_start, index_end))
    bars = materialize(B.requested_bars(land.bar_feed, requests, min(start, index_start), max(end, index_end)))
    stock = B.in_date_range(bars.join(broadcast_if_small(symbols), "ticker", "left_semi"), start, end)
    return stock, M.vix_from_bars(bars, as_of)


def training_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Indicators, fundamentals, macro values and forward labels, one row per feature row."""
    stock, vix = stock_and_index_bars(spark, root)
    parsed = parse_macro_series(spark, root)
    macro = M.macro_dataset(M.inflation_yoy(parsed), M.interest_rate(parsed), vix)
    return DS.training_dataset(stock, fundamentals_snapshot(spark, root), macro)


def model_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Price, volume, fundamentals and the 5-bar label."""
    return DS.model_dataset(watchlist_bars(spark, root), fundamentals_snapshot(spark, root))


def dataset_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first rows of the training dataset in its sort order."""
    return DS.preview(training_dataset(spark, root), n)


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the main outputs.

    The clean bars are checkpointed once and every bar-based output is cut
    from them, so the report reads the feed a single time.
    """
    land = Landing(spark, root)
    clean = materialize(B.clean_bars(land.bar_feed))
    symbols = broadcast_if_small(B.requested_symbols(land.watchlist))
    stock = B.in_date_range(clean.join(symbols, "ticker", "left_semi"), B.DEFAULT_START, B.DEFAULT_END)
    fundamentals = fundamentals_snapshot(spark, root)
    parsed = parse_macro_series(spark, root)
    macro = M.macro_dataset(M.inflation_yoy(parsed), M.interest_rate(parsed), M.vix_from_bars(clean))
    return ST.table_shapes(
        {
            "clean_prices": clean,
            "price_features": I.price_features(stock),
            "forward_targets": I.forward_targets(stock),
            "fundamentals_snapshot": fundamentals,
            "asset_profiles": asset_profiles(spark, root),
            "macro_dataset": macro,
            "training_dataset": DS.training_dataset(stock, fundamentals, macro),
            "model_dataset": DS.model_dataset(stock, fundamentals),
        }
    )


# ---------------------------------------------------------------- models


def direction_model_5d(spark: SparkSession, root: str, split_date: dt.date = ML.DEFAULT_SPLIT) -> DataFrame:
    """Logistic-regression scores of the 5-bar direction on the model table's later rows."""
    return ML.direction_model(model_dataset(spark, root), split_date)


def walk_forward_direction_model(spark: SparkSession, root: str, months: int = 6) -> DataFrame:
    """Half-yearly refits on earlier training rows, each scoring the following period."""
    first = dt.date(B.DEFAULT_START.year + 1, 1, 1)
    last = B.DEFAULT_END - dt.timedelta(days=1)
    return ML.walk_forward(training_dataset(spark, root), ML.periods(first, last, months))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_FEATURE_LIST = ", ".join(f'"{c}"' if c == "return" else c for c in INDICATORS)
_BARS = f"bars AS ({B.WATCHLIST_BARS_SQL})"

PRICE_FEATURES_SQL = f"WITH {_BARS}, {I.INDICATOR_CTES} SELECT ticker, date, {_FEATURE_LIST} FROM indicator_rows"
STOCK_ANALYSIS_SQL = f"WITH {_BARS}, {I.INDICATOR_CTES} SELECT * FROM indicator_rows"
FORWARD_TARGETS_SQL = f"WITH {_BARS}, {I.FORWARD_TARGET_CTES} SELECT * FROM target_rows"
LATEST_ANALYSIS_ROWS_SQL = (
    f"WITH {_BARS}, {I.INDICATOR_CTES} SELECT * EXCLUDE (pick) FROM ("
    "SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS pick FROM indicator_rows) "
    "WHERE pick <= 10"
)
LABEL_BALANCE_SQL = ST.LABEL_BALANCE_SQL_TEMPLATE.format(targets=FORWARD_TARGETS_SQL)

ASSET_PROFILES_SQL = BM.assets_sql(P.LATEST_PROFILES_SQL)
BENCHMARK_LOOKUP_MISSES_SQL = f"""
WITH a AS ({ASSET_PROFILES_SQL}), lk AS ({BM.BENCHMARK_LOOKUP_SQL}),
v AS (SELECT ticker, 'sector' AS kind, market_sector AS value, sector_etf AS symbol FROM a
      UNION ALL SELECT ticker, 'industry', industry, industry_etf FROM a
      UNION ALL SELECT ticker, 'market', market_country, market_index FROM a)
SELECT v.ticker, v.kind, v.value,
       CASE WHEN EXISTS (SELECT 1 FROM lk WHERE lk.kind = v.kind AND lk.label = v.value)
            THEN 'no_symbol' ELSE 'no_label' END AS reason
FROM v WHERE v.value IS NOT NULL AND v.symbol IS NULL
"""
DISTINCT_BENCHMARKS_SQL = f"""
WITH a AS ({ASSET_PROFILES_SQL})
SELECT DISTINCT kind, symbol FROM (
  SELECT 'sector' AS kind, sector_etf AS symbol FROM a
  UNION ALL SELECT 'industry', industry_etf FROM a
  UNION ALL SELECT 'market', market_index FROM a)
WHERE symbol IS NOT NULL
"""


def _benchmark_bars_sql(kind: str) -> str:
    return f"""
SELECT c.ticker, c.date, c.open, c.high, c.low, c.close, c.volume FROM ({B.CLEAN_BARS_SQL}) c
WHERE c.ticker IN (SELECT symbol FROM ({DISTINCT_BENCHMARKS_SQL}) WHERE kind = '{kind}')
  AND c.date >= DATE '2022-01-02' AND c.date <= DATE '2025-01-02'
"""


SECTOR_PRICES_SQL = f"SELECT ticker, date, close, volume FROM ({_benchmark_bars_sql('sector')})"
INDUSTRY_PRICES_SQL = f"SELECT ticker, date, close, volume FROM ({_benchmark_bars_sql('industry')})"
MARKET_PRICES_SQL = f"SELECT ticker, date, close, volume FROM ({_benchmark_bars_sql('market')})"
ETF_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT * FROM (WITH bars AS ({_benchmark_bars_sql(k)}), {I.INDICATOR_CTES} "
    f"SELECT '{k}' AS kind, ticker, date, {_FEATURE_LIST} FROM indicator_rows)"
    for k in BENCHMARK_KINDS
)
ASSET_BENCHMARK_PANEL_SQL = f"""
WITH f AS ({PRICE_FEATURES_SQL}), a AS ({ASSET_PROFILES_SQL}), e AS ({ETF_FEATURES_SQL})
SELECT f.ticker, f.date, f."return", a.sector_etf, s."return" AS sector_return,
       a.industry_etf, i."return" AS industry_return, a.market_index, m."return" AS market_return,
       f."return" - s."return" AS excess_return_sector
FROM f LEFT JOIN a ON f.ticker = a.ticker
LEFT JOIN (SELECT * FROM e WHERE kind = 'sector') s ON s.ticker = a.sector_etf AND s.date = f.date
LEFT JOIN (SELECT * FROM e WHERE kind = 'industry') i ON i.ticker = a.industry_etf AND i.date = f.date
LEFT JOIN (SELECT * FROM e WHERE kind = 'market') m ON m.ticker = a.market_index AND m.date = f.date
"""

VIX_SERIES_SQL = M.vix_series_sql(B.CLEAN_BARS_SQL)
MACRO_OUTER_JOIN_SQL = M.macro_outer_join_sql(B.CLEAN_BARS_SQL)
MACRO_DATASET_SQL = M.macro_dataset_sql(B.CLEAN_BARS_SQL)
BAR_GAPS_SQL = Q.bar_gaps_sql(B.CLEAN_BARS_SQL)
INGEST_REJECTS_SQL = Q.ingest_rejects_sql(B.CLEAN_BARS_SQL, P.PARSE_PROFILES_SQL)
