"""Comparisons across companies, indicators and stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import nan_to_null, ratio_change
from tickframe.functions.joins import broadcast_if_small
from tickframe.operators.bars import symbol_bars
from tickframe.operators.datasets import features_with_labels
from tickframe.schemas import INDICATORS, OHLCV

HORIZONS = {5: "future_return_5d", 20: "future_return_20d"}


def peer_valuation(assets: DataFrame) -> DataFrame:
    """Each company's price-to-earnings ratio against the mean of the others in its industry.

    The mean adds up the companies before and after this one. Taking its own ratio off the
    industry's total would lose the digits of small ratios beside a very large one.
    """
    frames = [
        Window.partitionBy("industry").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("ticker"), F.desc("ticker"))
    ]
    peers = sum(F.count("pe_ratio").over(w) for w in frames)
    total = sum(F.coalesce(F.sum("pe_ratio").over(w), F.lit(0.0)) for w in frames)
    known = F.col("industry").isNotNull()
    return (
        assets.select("ticker", "company_name", "industry", "pe_ratio")
        .withColumns({"peers": F.when(known, peers).otherwise(0).cast("long"), "_total": total})
        .withColumn("peer_mean_pe", F.try_divide("_total", "peers"))
        .withColumn("pe_vs_peers", ratio_change(F.col("pe_ratio"), F.col("peer_mean_pe")))
        .drop("_total")
    )


def _mean_rank(value: str, *groups: str) -> Column:
    """Rank of ``value`` within its group; equal values share the mean of their ranks."""
    w = Window.partitionBy(*groups).orderBy(value)
    equal = w.rangeBetween(Window.currentRow, Window.currentRow)
    return F.rank().over(w) + (F.count(F.lit(1)).over(equal) - 1) / 2


def indicator_predictive_power(bars: DataFrame) -> DataFrame:
    """Mean daily rank correlation of every indicator with the later returns.

    A day counts where both sides have at least two different values. Each window holds one
    day of one indicator, so its size follows the number of stocks, not the history.
    """
    labelled = features_with_labels(bars).where(F.col("future_return_5d").isNotNull())
    values = F.array(*[F.struct(F.lit(i).alias("indicator"), F.col(i).alias("value")) for i in INDICATORS])
    ranked = (
        labelled.withColumns({f"_rank_{h}": _mean_rank(column, "date") for h, column in HORIZONS.items()})
        .select("date", *[f"_rank_{h}" for h in HORIZONS], F.inline(values))
        .withColumn("_rank", _mean_rank("value", "indicator", "date"))
    )

    def correlation(other: str) -> Column:
        return F.try_divide(F.covar_pop("_rank", other), F.stddev_pop("_rank") * F.stddev_pop(other))

    daily = ranked.groupBy("indicator", "date").agg(*[correlation(f"_rank_{h}").alias(f"_{h}") for h in HORIZONS])
    by_horizon = daily.select(
        "indicator", F.inline(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"_{h}").alias("c")) for h in HORIZONS]))
    )
    found = by_horizon.groupBy("indicator", "horizon").agg(
        F.count("c").alias("days"), F.avg("c").alias("mean_correlation"), F.stddev_samp("c").alias("sd_correlation")
    )
    grid = bars.sparkSession.createDataFrame([(i, h) for i in INDICATORS for h in HORIZONS], "indicator string, horizon int")
    return grid.join(found, ["indicator", "horizon"], "left").fillna(0, ["days"])


def stale_stored_prices(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored symbols that differ from their clean bars between their first and last stored day.

    Of rows stored twice for a day the one stored last is compared.
    """
    held = stored.select("ticker", "date", "stored_at", *[nan_to_null(c).alias(c) for c in OHLCV])
    spans = held.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.min("date").alias("_first"), F.max("date").alias("_last")
    )
    old = held.groupBy("ticker", "date").agg(F.max(F.struct("stored_at", *OHLCV)).alias("old"))
    new = symbol_bars(feed, broadcast_if_small(spans.select("ticker"))).select("ticker", "date", F.struct(*OHLCV).alias("new"))
    same = F.lit(True)
    for c in OHLCV:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    difference = (
        F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "unknown").when(~same, "changed")
    )
    compared = (
        old.join(new, ["ticker", "date"], "full").join(spans, "ticker")
        .where(F.col("date").between(F.col("_first"), F.col("_last")))
        .withColumn("_difference", difference)
    )
    return compared.groupBy("ticker").agg(
        F.first("stored_rows").alias("stored_rows"),
        *[F.count(F.when(F.col("_difference") == d, 1)).alias(f"{d}_rows") for d in ("changed", "missing", "unknown")],
        F.min(F.when(F.col("_difference").isNotNull(), F.col("date"))).alias("first_difference"),
        F.max(F.abs(ratio_change(F.col("new.close"), F.col("old.close")))).alias("max_close_change"),
    ).where(F.col("first_difference").isNotNull())
