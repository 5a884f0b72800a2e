"""Replay of a buy-low, sell-high rule over clean bars, for many RSI windows at once."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import series_window
from tickframe.operators.indicators import rsi

RSI_WINDOWS = tuple(range(2, 31))
BUY_BELOW, SELL_ABOVE = 30.0, 70.0


def rsi_trades(bars: DataFrame, windows: Iterable[int] = RSI_WINDOWS, buy_below: float = BUY_BELOW, sell_above: float = SELL_ABOVE) -> DataFrame:
    """Finished trades as (rsi_window, ticker, bought_at, bought_on, sold_at, bars).

    A symbol is bought at the first bar with its RSI below ``buy_below`` and sold at the first
    later one above ``sell_above``, then bought again. Only bars that call for either are kept
    after the first window; where the call changes, a trade begins or ends.
    """
    if buy_below > sell_above:
        raise ValueError("buy_below must not exceed sell_above")
    w = series_window("ticker")
    numbered = bars.select("ticker", "date", "close", F.row_number().over(w).alias("bar"), (F.col("close") - F.lag("close", 1).over(w)).alias("_change"))
    every = numbered.select("ticker", "date", "close", "bar", *[F.round(rsi(F.col("_change"), w, n), 2).alias(f"_{n}") for n in windows])
    by_window = every.where(F.col("close") > 0).select("ticker", "date", "close", "bar", F.explode(F.array(
        *[F.struct(F.lit(n).alias("rsi_window"), F.col(f"_{n}").alias("rsi")) for n in windows])).alias("r")).select("*", "r.*")
    calls = by_window.withColumn("buy", F.when(F.col("rsi") < buy_below, True).when(F.col("rsi") > sell_above, False)).where("buy is not null")
    turn = Window.partitionBy("ticker", "rsi_window").orderBy("bar")
    turns = calls.withColumn("before", F.lag("buy").over(turn)).where(~F.col("buy").eqNullSafe(F.col("before")))
    sale = F.lead(F.struct("close", "bar")).over(turn)
    return turns.withColumn("sale", sale).where(F.col("buy") & F.col("sale").isNotNull()).select(
        "rsi_window", "ticker", F.col("close").alias("bought_at"), F.col("date").alias("bought_on"),
        F.col("sale.close").alias("sold_at"), (F.col("sale.bar") - F.col("bar")).alias("bars"))


def rsi_window_results(bars: DataFrame, windows: Iterable[int] = RSI_WINDOWS, buy_below: float = BUY_BELOW, sell_above: float = SELL_ABOVE) -> DataFrame:
    """One row per RSI window with its trades, winning trades, mean return and mean number of bars held."""
    windows = tuple(windows)
    found = rsi_trades(bars, windows, buy_below, sell_above).groupBy("rsi_window").agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(F.col("sold_at") > F.col("bought_at")).alias("winning_trades"),
        F.avg(F.col("sold_at") / F.col("bought_at") - 1).alias("mean_return"), F.avg("bars").alias("mean_bars"))
    every = bars.sparkSession.createDataFrame([(n,) for n in windows], "rsi_window int")
    return every.join(found, "rsi_window", "left").select(
        "rsi_window", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("trades", "winning_trades")], "mean_return", "mean_bars")
