"""Monthly portfolio of growth stocks and small companies, replayed on daily bars.

On the first trading day of a month everything is sold and the value is invested anew. What is
held until the next such day, and in which shares, follows from the market alone, not from the
money at hand. So every period is valued on its own, per unit of money, and the periods are
chained by one running product, a row per month. Later bars never change an earlier day.

Scale: stocks are ranked within one day, and a period holds a fixed number of them, so what is
left after the ranking grows with the calendar and not with the number of stocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import all_present, ratio_change, series_window
from tickframe.operators.indicators import with_indicators
from tickframe.operators.point_in_time import with_fundamentals
from tickframe.schemas import INDICATORS, OHLCV

GROWTH_BARS = 20


@dataclass(frozen=True)
class Allocation:
    """How many stocks of each kind are bought, and the share of the value that each gets."""

    growth_stocks: int = 10
    growth_share: float = 0.03
    small_companies: int = 5
    small_share: float = 0.02
    small_below: float = 3e9


def analysed_closes(bars: DataFrame) -> DataFrame:
    """Close and 20-bar return of every bar that has all its indicators."""
    growth = ratio_change(F.col("close"), F.lag("close", GROWTH_BARS).over(series_window("ticker")))
    return with_indicators(bars).select("*", growth.alias("growth")).where(all_present(*OHLCV, *INDICATORS)).select(
        "ticker", "date", "close", "growth"
    )


def trading_calendar(rows: DataFrame) -> DataFrame:
    """Weekdays of ``rows`` with the day that opens their period and the one that opened the period before.

    The windows hold one row per day or month of the calendar.
    """
    days = rows.select("date").where(F.weekday("date") < 5).distinct()
    opened = days.withColumn("period", F.min("date").over(Window.partitionBy(F.trunc("date", "month"))))
    earlier = opened.select("period").distinct().withColumn("previous", F.lag("period").over(Window.orderBy("period")))
    return opened.join(earlier, "period").select("date", "period", "previous")


def monthly_picks(rows: DataFrame, calendar: DataFrame, snapshots: DataFrame, allocation: Allocation) -> DataFrame:
    """Stocks bought on each period's first day, with their share of the value and price.

    The strongest growth comes first, equal growth by ticker. Small companies are taken from the
    stocks left over, by the market value of their latest snapshot of an earlier day.
    """
    opening = calendar.where(F.col("date") == F.col("period")).select("date")
    strongest = Window.partitionBy("date").orderBy(F.desc("growth"), "ticker")
    ranked = (
        rows.join(opening, "date").where((F.col("close") > 0) & F.col("growth").isNotNull())
        .withColumn("place", F.row_number().over(strongest))
    )
    grown = ranked.where(F.col("place") <= allocation.growth_stocks).withColumn("share", F.lit(allocation.growth_share))
    others = with_fundamentals(ranked.where(F.col("place") > allocation.growth_stocks), snapshots)
    small = (
        others.where(F.col("market_cap") < allocation.small_below)
        .withColumn("place", F.row_number().over(strongest))
        .where(F.col("place") <= allocation.small_companies)
        .withColumn("share", F.lit(allocation.small_share))
    )
    columns = [F.col("date").alias("period"), "ticker", "share", F.col("close").alias("bought_at")]
    return grown.select(*columns).unionByName(small.select(*columns))


def held_prices(picks: DataFrame, calendar: DataFrame, bars: DataFrame) -> DataFrame:
    """Price of every holding on each day of its period and on the day it is sold.

    It is the latest close above 0 up to that day, also one of a day outside the calendar.
    """
    own = calendar.select("period", "date")
    sold = calendar.where((F.col("date") == F.col("period")) & F.col("previous").isNotNull()).select(
        F.col("previous").alias("period"), "date"
    )
    days = own.unionByName(sold)
    spans = days.groupBy("period").agg(F.max("date").alias("until"))
    wanted = picks.join(days, "period").withColumn("close", F.lit(None).cast("double")).withColumn("listed", F.lit(True))
    closes = (
        bars.where(F.col("close") > 0).select("ticker", "date", "close")
        .join(picks.join(spans, "period"), "ticker")
        .where(F.col("date").between(F.col("period"), F.col("until")))
        .drop("until").withColumn("listed", F.lit(False))
    )
    # False sorts before true: a day's own close comes before the row that asks for it.
    so_far = Window.partitionBy("period", "ticker").orderBy("date", "listed")
    known = wanted.unionByName(closes).withColumn("price", F.last("close", ignorenulls=True).over(so_far))
    return known.where("listed").select("period", "date", "ticker", "share", "bought_at", "price")


def period_money(calendar: DataFrame, worth: DataFrame, money: float) -> DataFrame:
    """Money invested at the start of each period: the start money times the growth of all earlier periods."""
    opening = calendar.where(F.col("date") == F.col("period")).select("date", "previous")
    sold = worth.select(F.col("period").alias("previous"), "date", "worth")
    growth = opening.join(sold, ["previous", "date"], "left").select(
        F.col("date").alias("period"), F.coalesce("worth", F.lit(1.0)).alias("growth")
    )
    return growth.select("period", (F.lit(money) * F.product("growth").over(Window.orderBy("period"))).alias("money"))


def orders(held: DataFrame, money: DataFrame) -> DataFrame:
    """One order per ticker held before or after a trading day: bought (above 0) or sold shares, and the price.

    A ticker that stays in the portfolio has one order for the difference, which may be 0.
    """
    sized = held.join(money, "period").withColumn("shares", F.col("money") * F.col("share") / F.col("bought_at"))
    bought = sized.where(F.col("date") == F.col("period"))
    # A holding is priced after its own period only on the day it is sold.
    sold = sized.join(money.select(F.col("period").alias("date")), "date", "left_semi").where(F.col("date") > F.col("period"))
    both = bought.unionByName(sold.withColumn("shares", -F.col("shares")))
    return both.groupBy("date", "ticker").agg(F.sum("shares").alias("amount"), F.max("price").alias("price"))


def daily_report(calendar: DataFrame, worth: DataFrame, money: DataFrame, placed: DataFrame) -> DataFrame:
    """Value, cash, number of holdings and orders, and loss since the highest value, per day."""
    value = F.col("money") * F.coalesce("worth", F.lit(1.0))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(money, "period").join(worth, ["period", "date"], "left")
        .join(placed.groupBy("date").agg(F.count(F.lit(1)).cast("int").alias("orders")), "date", "left")
        .select(
            "date", value.alias("value"), (F.col("money") * F.coalesce("uninvested", F.lit(1.0))).alias("cash"),
            F.coalesce("positions", F.lit(0)).alias("positions"), F.coalesce("orders", F.lit(0)).alias("orders"),
        )
        .withColumn("drawdown", ratio_change(F.col("value"), F.max("value").over(so_far)))
    )


def worth_per_unit(held: DataFrame) -> DataFrame:
    """Value on each day of one unit of money invested at the start of the period, cash included."""
    uninvested = 1 - F.sum("share")
    return held.groupBy("period", "date").agg(
        (uninvested + F.sum(F.col("share") * F.col("price") / F.col("bought_at"))).alias("worth"),
        uninvested.alias("uninvested"), F.count(F.lit(1)).cast("int").alias("positions"),
    )
