"""Research jobs over a landing folder: each takes ``(spark, landing_root)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import bars as B
from tickframe.operators import benchmarks as BM
from tickframe.operators import datasets as DS
from tickframe.operators import forecast
from tickframe.operators import indicators as I
from tickframe.operators import macro as M
from tickframe.operators import point_in_time as PT
from tickframe.operators import portfolio as PF
from tickframe.operators import profiles as P
from tickframe.operators import replay as RP
from tickframe.operators import research as R
from tickframe.operators import risk
from tickframe.plans import market
from tickframe.plans.refresh import write_dataset_csv
from tickframe.schemas import INDICATORS
from tickframe.session import fresh_dir, materialize
from tickframe.sources.landing import Landing


def rolling_beta(spark: SparkSession, root: str) -> DataFrame:
    """60-bar beta and correlation of each stock with its market index."""
    stock, benchmarks, assets = market.stock_and_benchmark_bars(spark, root)
    return risk.rolling_beta(stock, assets, BM.benchmark_prices_from(benchmarks, assets, "market"))


def benchmark_relative_strength(spark: SparkSession, root: str) -> DataFrame:
    """Each stock's 20-bar return minus that of its sector benchmark."""
    stock, benchmarks, assets = market.stock_and_benchmark_bars(spark, root)
    return risk.relative_strength(stock, assets, BM.benchmark_prices_from(benchmarks, assets, "sector"))


def peer_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Each company's price-to-earnings ratio against its industry peers."""
    return R.peer_valuation(market.asset_profiles(spark, root))


def indicator_predictive_power(spark: SparkSession, root: str) -> DataFrame:
    """How well each indicator orders the stocks of a day by their later return."""
    return R.indicator_predictive_power(market.watchlist_bars(spark, root))


def stale_stored_prices(spark: SparkSession, root: str) -> DataFrame:
    """Stored symbols whose prices no longer agree with the vendor's current bars."""
    land = Landing(spark, root)
    return R.stale_stored_prices(land.stored_prices, land.bar_feed)


def growth_forecast(spark: SparkSession, root: str, end: dt.date = B.DEFAULT_END) -> DataFrame:
    """Current stocks ranked by their forecast return over the two bars from ``end`` on."""
    return forecast.growth_forecast(market.watchlist_bars(spark, root, end=end), end)


def point_in_time_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Training table of what was known on each bar's day, also written as CSV with a header.

    The CSV goes to a new version folder under ``out``, or under the checkpoint folder.
    """
    stock, benchmarks, assets = market.stock_and_benchmark_bars(spark, root)
    beta = risk.rolling_beta(stock, assets, BM.benchmark_prices_from(benchmarks, assets, "market"))
    strength = risk.relative_strength(stock, assets, BM.benchmark_prices_from(benchmarks, assets, "sector"))
    rows = (
        DS.features_with_labels(stock)
        .join(beta.select("ticker", "date", "beta_60", "correlation_60"), ["ticker", "date"], "left")
        .join(strength.select("ticker", "date", "relative_strength_20"), ["ticker", "date"], "left")
    )
    parsed = market.parse_macro_series(spark, root)
    days = PT.calendar(spark, B.DEFAULT_START, B.DEFAULT_END)
    macro = PT.macro_by_day(days, M.inflation_yoy(parsed), M.interest_rate(parsed), market.vix_series(spark, root))
    dataset = materialize(PT.point_in_time_dataset(rows, market.fundamentals_snapshot(spark, root), macro))
    write_dataset_csv(dataset, out or fresh_dir(spark, "point-in-time-dataset"))
    return dataset


def rsi_window_search(
    spark: SparkSession, root: str, windows: tuple[int, ...] = RP.RSI_WINDOWS, buy_below: float = RP.BUY_BELOW, sell_above: float = RP.SELL_ABOVE
) -> DataFrame:
    """The buy-low, sell-high rule replayed with every RSI window, to choose one."""
    return RP.rsi_window_results(market.watchlist_bars(spark, root), windows, buy_below, sell_above)


def portfolio_backtest(
    spark: SparkSession, root: str, money: float = 1500.0, allocation: PF.Allocation = PF.Allocation(),
    start: dt.date = B.DEFAULT_START, end: dt.date = B.DEFAULT_END, out: str | None = None,
) -> DataFrame:
    """Value, orders and losses per day of a portfolio that is invested anew every month.

    The list of orders is written as Parquet to ``<out>/orders``, or under the checkpoint folder.
    """
    bars = materialize(market.watchlist_bars(spark, root, start, end))
    rows = materialize(PF.analysed_closes(bars))
    calendar = materialize(PF.trading_calendar(rows))
    picks = materialize(PF.monthly_picks(rows, calendar, market.fundamentals_snapshot(spark, root), allocation))
    held = materialize(PF.held_prices(picks, calendar, bars))
    worth = PF.worth_per_unit(held)
    invested = materialize(PF.period_money(calendar, worth, money))
    orders = f"{out or fresh_dir(spark, 'portfolio')}/orders"
    PF.orders(held, invested).write.parquet(orders)
    return PF.daily_report(calendar, worth, invested, spark.read.parquet(orders))


# Reference SQL (DuckDB dialect) over the landing tables.
_STOCKS = f"""
bars AS ({B.WATCHLIST_BARS_SQL}), {I.INDICATOR_CTES},
a AS ({market.ASSET_PROFILES_SQL})"""

ROLLING_BETA_SQL = f"""
WITH {_STOCKS},
m AS (SELECT ticker, date, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS m
      FROM ({market.MARKET_PRICES_SQL})),
p AS (SELECT f.ticker, f.date, a.market_index, f."return" AS r, m.m
      FROM first f LEFT JOIN a ON a.ticker = f.ticker LEFT JOIN m ON m.ticker = a.market_index AND m.date = f.date),
b AS (SELECT ticker, date, market_index, count(r + m) OVER w AS n, covar_samp(r, m) OVER w AS rm,
             var_samp(m) OVER w AS mm, stddev_samp(r) OVER w * stddev_samp(m) OVER w AS s
      FROM p WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW))
SELECT b.ticker, b.date, market_index, CASE WHEN n = 60 THEN rm / nullif(mm, 0) END AS beta_60,
       CASE WHEN n = 60 THEN rm / nullif(s, 0) END AS correlation_60
FROM b SEMI JOIN indicator_rows i ON i.ticker = b.ticker AND i.date = b.date
"""

BENCHMARK_RELATIVE_STRENGTH_SQL = f"""
WITH {_STOCKS},
o AS (SELECT ticker, date, close / nullif(lag(close, 20) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS r FROM bars),
s AS (SELECT ticker, date, close / nullif(lag(close, 20) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS r
      FROM ({market.SECTOR_PRICES_SQL}))
SELECT i.ticker, i.date, a.sector_etf, o.r AS stock_return_20, s.r AS sector_return_20, o.r - s.r AS relative_strength_20
FROM indicator_rows i JOIN o ON o.ticker = i.ticker AND o.date = i.date
LEFT JOIN a ON a.ticker = i.ticker LEFT JOIN s ON s.ticker = a.sector_etf AND s.date = i.date
"""

PEER_VALUATION_SQL = f"""
WITH a AS ({market.ASSET_PROFILES_SQL})
SELECT a.ticker, a.company_name, a.industry, a.pe_ratio, count(p.pe_ratio) AS peers, avg(p.pe_ratio) AS peer_mean_pe,
       a.pe_ratio / nullif(avg(p.pe_ratio), 0) - 1 AS pe_vs_peers
FROM a LEFT JOIN a p ON p.industry = a.industry AND p.ticker <> a.ticker
GROUP BY a.ticker, a.company_name, a.industry, a.pe_ratio
"""

_NAMES = ", ".join(f'"{c}"' for c in INDICATORS)
INDICATOR_PREDICTIVE_POWER_SQL = f"""
WITH bars AS ({B.WATCHLIST_BARS_SQL}), {I.INDICATOR_CTES}, {I.FORWARD_TARGET_CTES},
j AS (SELECT date, future_return_5d AS y5, future_return_20d AS y20, {_NAMES}
      FROM indicator_rows JOIN target_rows USING (ticker, date)),
v AS (SELECT * FROM j UNPIVOT (x FOR indicator IN ({_NAMES}))),
h AS (SELECT indicator, 5 AS horizon, date, x, y5 AS y FROM v UNION ALL SELECT indicator, 20, date, x, y20 FROM v),
r AS (SELECT indicator, horizon, date,
        rank() OVER (PARTITION BY indicator, horizon, date ORDER BY x)
          + count(*) OVER (PARTITION BY indicator, horizon, date, x) / 2.0 AS rx,
        rank() OVER (PARTITION BY indicator, horizon, date ORDER BY y)
          + count(*) OVER (PARTITION BY indicator, horizon, date, y) / 2.0 AS ry FROM h),
d AS (SELECT indicator, horizon, date, corr(rx, ry) AS c FROM r GROUP BY indicator, horizon, date
      HAVING min(rx) < max(rx) AND min(ry) < max(ry))
SELECT indicator, horizon, count(*) AS days, avg(c) AS mean_correlation, stddev_samp(c) AS sd_correlation
FROM d GROUP BY indicator, horizon
"""

POINT_IN_TIME_DATASET_SQL = f"""
WITH f AS ({market.PRICE_FEATURES_SQL}), b AS ({ROLLING_BETA_SQL}), s AS ({BENCHMARK_RELATIVE_STRENGTH_SQL}),
t AS ({market.FORWARD_TARGETS_SQL}), q AS ({P.FUNDAMENTALS_SNAPSHOT_SQL}),
i AS (SELECT * FROM ({M.INFLATION_YOY_SQL}) WHERE inflation IS NOT NULL),
r AS (SELECT * FROM ({M.INTEREST_RATE_SQL}) WHERE interest_rate IS NOT NULL),
v AS (SELECT * FROM ({market.VIX_SERIES_SQL}) WHERE vix IS NOT NULL)
SELECT f.*, beta_60, correlation_60, relative_strength_20, q.date AS snapshot_date, market_cap, pe_ratio,
       inflation, interest_rate, vix, future_return_5d, future_return_20d, target_5d, target_20d
FROM f LEFT JOIN b ON b.ticker = f.ticker AND b.date = f.date
LEFT JOIN s ON s.ticker = f.ticker AND s.date = f.date
LEFT JOIN t ON t.ticker = f.ticker AND t.date = f.date
ASOF LEFT JOIN q ON q.ticker = f.ticker AND f.date > q.date
ASOF LEFT JOIN i ON date_trunc('month', f.date) - INTERVAL 2 MONTH >= i.date
ASOF LEFT JOIN r ON date_trunc('month', f.date) - INTERVAL 2 MONTH >= r.date
ASOF LEFT JOIN v ON f.date >= v.date
ORDER BY f.ticker, f.date
"""
