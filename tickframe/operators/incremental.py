"""Incremental indicators and labels: new bars on top of a stored price history.

A stored ticker's series is its stored rows followed by the clean bars dated
after its last stored day. Only as much stored history as a window can reach
is read back: 49 rows for the indicators (the 50-bar average is the longest
frame) and 20 rows for the labels (the 20-bar look-ahead), so the work grows
with the new bars, not with the stored history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import all_present, ratio_change, series_window, up_label
from tickframe.operators.bars import landed_bars, latest_bars
from tickframe.operators.indicators import price_features
from tickframe.schemas import OHLCV

FEATURE_HISTORY = 49
LABEL_HISTORY = 20


def _last_stored(stored: DataFrame) -> DataFrame:
    return stored.groupBy("ticker").agg(F.max("date").alias("last_stored"))


def _tail(stored: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return stored.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n).drop("_k")


def new_bars(last: DataFrame, feed: DataFrame) -> DataFrame:
    """Clean bars of stored tickers dated after each ticker's last stored day ``last``."""
    landed = landed_bars(feed).join(last, "ticker").where(F.col("date") > F.col("last_stored"))
    return latest_bars(landed.drop("last_stored"))


def _series(stored: DataFrame, feed: DataFrame, history: int) -> tuple[DataFrame, DataFrame]:
    """New bars preceded by the last ``history`` stored rows, and each ticker's last stored day.

    The feed is read once, by the new-bars branch. Tickers without new bars
    keep only their short stored tail, and nothing of them passes the final
    date filter.
    """
    stored = stored.select("ticker", "date", *OHLCV)
    last = _last_stored(stored)
    series = _tail(stored, history).unionByName(new_bars(last, feed))
    return series, last


def incremental_features(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Feature rows of the bars that arrived after the store's last day."""
    series, last = _series(stored, feed, FEATURE_HISTORY)
    features = price_features(series)
    return features.join(last, "ticker").where(F.col("date") > F.col("last_stored")).drop("last_stored")


def incremental_targets(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Label rows that new bars complete: those whose bar 20 ahead is new."""
    series, last = _series(stored, feed, LABEL_HISTORY)
    series = series.join(last, "ticker")
    w = series_window("ticker")
    close = F.col("close")
    rows = series.select(
        "ticker",
        "date",
        "last_stored",
        F.lead("date", 20).over(w).alias("_ahead"),
        ratio_change(F.lead(close, 5).over(w), close).alias("future_return_5d"),
        ratio_change(F.lead(close, 20).over(w), close).alias("future_return_20d"),
    )
    done = rows.where(all_present("future_return_5d", "future_return_20d") & (F.col("_ahead") > F.col("last_stored")))
    return done.select(
        "ticker",
        "date",
        "future_return_5d",
        "future_return_20d",
        up_label(F.col("future_return_5d")).alias("target_5d"),
        up_label(F.col("future_return_20d")).alias("target_20d"),
    )
