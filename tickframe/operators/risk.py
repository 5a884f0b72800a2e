"""Stocks measured against their benchmarks: beta, correlation and relative strength.

Each result has one row per row of the features table. Returns and windows run over every
bar of the range, complete or not, so a bar that gives no feature row still counts.

Scale: stock bars are partitioned by ticker once for the indicators and joined to the
benchmark returns, one row per benchmark and day. That side gets no broadcast hint;
adaptive execution broadcasts it while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import all_present, ratio_change, series_window, trailing
from tickframe.operators.indicators import with_indicators
from tickframe.schemas import INDICATORS, OHLCV

BETA_BARS = 60
STRENGTH_BARS = 20


def _beside_benchmark(bars: DataFrame, assets: DataFrame, prices: DataFrame, link: str, n: int) -> DataFrame:
    """Every bar with its benchmark (asset column ``link``) and the ``n``-bar return of both."""
    change = ratio_change(F.col("close"), F.lag("close", n).over(series_window("ticker")))
    own = with_indicators(bars).select(
        "ticker", "date", all_present(*OHLCV, *INDICATORS).alias("complete"), change.alias("own_return")
    )
    other = prices.select(
        F.col("ticker").alias("_symbol"), F.col("date").alias("_day"), change.alias("benchmark_return")
    )
    same_day = (F.col(link) == F.col("_symbol")) & (F.col("date") == F.col("_day"))
    return own.join(assets.select("ticker", link), "ticker", "left").join(other, same_day, "left").drop("_symbol", "_day")


def rolling_beta(bars: DataFrame, assets: DataFrame, prices: DataFrame, window: int = BETA_BARS) -> DataFrame:
    """Beta and correlation of daily returns with the market index over the last ``window`` bars.

    Both are null unless every bar of the window has both returns, and where a series they
    divide by is constant.
    """
    paired = _beside_benchmark(bars, assets, prices, "market_index", 1)
    w = trailing(series_window("ticker"), window)
    own, market = F.col("own_return"), F.col("benchmark_return")
    full = F.count(own + market).over(w) == window
    together = F.covar_samp(own, market).over(w)
    spread = F.stddev_samp(own).over(w) * F.stddev_samp(market).over(w)
    return (
        paired.withColumns({
            f"beta_{window}": F.when(full, F.try_divide(together, F.var_samp(market).over(w))),
            f"correlation_{window}": F.when(full, F.try_divide(together, spread)),
        })
        .where("complete")
        .select("ticker", "date", "market_index", f"beta_{window}", f"correlation_{window}")
    )


def relative_strength(bars: DataFrame, assets: DataFrame, prices: DataFrame, window: int = STRENGTH_BARS) -> DataFrame:
    """Return over ``window`` bars minus that of the sector benchmark, each over its own bars."""
    own, sector = F.col("own_return"), F.col("benchmark_return")
    return _beside_benchmark(bars, assets, prices, "sector_etf", window).where("complete").select(
        "ticker", "date", "sector_etf",
        own.alias(f"stock_return_{window}"), sector.alias(f"sector_return_{window}"),
        (own - sector).alias(f"relative_strength_{window}"),
    )
