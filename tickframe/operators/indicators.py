"""Technical indicators and forward-return labels over clean daily bars.

Every window counts bars, not days, and is evaluated per series in date order:
``Window.partitionBy(ticker).orderBy(date)``. A rolling value is defined only
on a full frame of non-missing inputs; a row is kept only when its bar and all
twelve indicators are present.

Scale: all indicators share one window specification, so Spark plans one
exchange by ticker, one sort and two window nodes (the volatility and RSI
frames read values computed by the first node). A series partition holds one
clean bar per date, so its size is bounded by the calendar span, not by the
volume of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickframe.functions.columns import (
    all_present,
    clip_positive,
    full_frame,
    ratio_change,
    series_window,
    up_label,
)
from tickframe.schemas import INDICATORS, OHLCV

RSI_BARS = 14


def rsi(change: Column, w: WindowSpec, bars: int) -> Column:
    """Share of gains in the movement of the last ``bars`` one-bar changes, in percent, from simple means.

    Null without a full frame of changes, and where the price did not move at all.
    """
    gain, loss = (full_frame(F.avg, clip_positive(side), w, bars) for side in (change, -change))
    return F.lit(100.0) * F.try_divide(gain, gain + loss)


def with_indicators(bars: DataFrame, keys: tuple[str, ...] = ("ticker",), rsi_bars: int = RSI_BARS) -> DataFrame:
    """Adds the twelve indicators to bars; keeps every bar, complete or not.

    ``rsi_bars`` is the number of changes behind ``rsi_14``, which keeps its name.
    """
    w = series_window(*keys)
    close = F.col("close")
    prev_close = F.lag(close, 1).over(w)
    first = bars.select(
        "*",
        full_frame(F.avg, close, w, 20).alias("ma20"),
        full_frame(F.avg, close, w, 50).alias("ma50"),
        full_frame(F.stddev_samp, close, w, 20).alias("_sd20"),
        (close - F.lag(close, 5).over(w)).alias("momentum_5"),
        ratio_change(close, prev_close).alias("return"),
        (close - prev_close).alias("_change"),
        prev_close.alias("close_lag_1"),
        F.lag(close, 2).over(w).alias("close_lag_2"),
    )
    second = first.select(
        "*",
        full_frame(F.stddev_samp, F.col("return"), w, 10).alias("volatility"),
        rsi(F.col("_change"), w, rsi_bars).alias("rsi_14"),
    )
    ma20, sd20 = F.col("ma20"), F.col("_sd20")
    bands = second.withColumns(
        {
            "bb_upper": ma20 + F.lit(2.0) * sd20,
            "bb_lower": ma20 - F.lit(2.0) * sd20,
        }
    )
    done = bands.withColumns(
        {
            "bb_position": F.try_divide(close - F.col("bb_lower"), F.col("bb_upper") - F.col("bb_lower")),
            "ma20_diff": close - ma20,
        }
    )
    return done.drop("_sd20", "_change")


def complete_indicator_rows(bars: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Bars with their indicators, only where the bar and all twelve values are present."""
    return with_indicators(bars, keys).where(all_present(*OHLCV, *INDICATORS))


def price_features(bars: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """The features table: key plus the twelve indicators, complete rows only."""
    return complete_indicator_rows(bars, keys).select(*keys, "date", *INDICATORS)


def stock_analysis(bars: DataFrame) -> DataFrame:
    """The feature rows with the bar's prices and volume beside the indicators."""
    return complete_indicator_rows(bars).select("ticker", "date", *OHLCV, *INDICATORS)


def forward_targets(bars: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Forward 5- and 20-bar returns and their up/down labels.

    A row is kept only when both returns are known, so the last 20 bars of a
    series never appear. Opening prices and volume play no part.
    """
    w = series_window(*keys)
    close = F.col("close")
    labelled = bars.select(
        *keys,
        "date",
        ratio_change(F.lead(close, 5).over(w), close).alias("future_return_5d"),
        ratio_change(F.lead(close, 20).over(w), close).alias("future_return_20d"),
    ).where(all_present("future_return_5d", "future_return_20d"))
    return labelled.withColumns(
        {
            "target_5d": up_label(F.col("future_return_5d")),
            "target_20d": up_label(F.col("future_return_20d")),
        }
    )


# Reference SQL (DuckDB dialect). ``INDICATOR_CTES`` are common table expressions
# that turn a ``bars`` relation (ticker, date, open, high, low, close, volume)
# into ``indicator_rows``: the complete rows with bar values and indicators.
INDICATOR_CTES = """
first AS (
  SELECT *,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma50,
    CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS sd20,
    close - lag(close, 5) OVER w AS momentum_5,
    close / nullif(lag(close, 1) OVER w, 0) - 1 AS "return",
    close - lag(close, 1) OVER w AS change,
    lag(close, 1) OVER w AS close_lag_1,
    lag(close, 2) OVER w AS close_lag_2
  FROM bars
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
         w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), second AS (
  SELECT *,
    CASE WHEN count("return") OVER w10 = 10 THEN stddev_samp("return") OVER w10 END AS volatility,
    CASE WHEN count(change) OVER w14 = 14 THEN avg(CASE WHEN change > 0 THEN change ELSE 0 END) OVER w14 END AS gain,
    CASE WHEN count(change) OVER w14 = 14 THEN avg(CASE WHEN change < 0 THEN -change ELSE 0 END) OVER w14 END AS loss
  FROM first
  WINDOW w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
), third AS (
  SELECT *, ma20 + 2 * sd20 AS bb_upper, ma20 - 2 * sd20 AS bb_lower FROM second
), indicator_rows AS (
SELECT ticker, date, open, high, low, close, volume, ma20, ma50, bb_upper, bb_lower,
       (close - bb_lower) / nullif(bb_upper - bb_lower, 0) AS bb_position,
       close - ma20 AS ma20_diff, momentum_5, "return", volatility,
       100 * (gain / nullif(gain + loss, 0)) AS rsi_14, close_lag_1, close_lag_2
FROM third
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL AND ma20 IS NOT NULL AND ma50 IS NOT NULL AND bb_upper IS NOT NULL
  AND bb_lower IS NOT NULL AND (close - bb_lower) / nullif(bb_upper - bb_lower, 0) IS NOT NULL
  AND momentum_5 IS NOT NULL AND "return" IS NOT NULL AND volatility IS NOT NULL
  AND gain / nullif(gain + loss, 0) IS NOT NULL AND close_lag_1 IS NOT NULL AND close_lag_2 IS NOT NULL)
"""

# Reference SQL (DuckDB dialect): ``target_rows``, forward returns and labels over ``bars``.
FORWARD_TARGET_CTES = """
target_rows AS (
SELECT ticker, date, future_return_5d, future_return_20d,
       CAST(CASE WHEN future_return_5d > 0 THEN 1 ELSE 0 END AS INTEGER) AS target_5d,
       CAST(CASE WHEN future_return_20d > 0 THEN 1 ELSE 0 END AS INTEGER) AS target_20d
FROM (
  SELECT ticker, date,
    lead(close, 5) OVER w / nullif(close, 0) - 1 AS future_return_5d,
    lead(close, 20) OVER w / nullif(close, 0) - 1 AS future_return_20d
  FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date))
WHERE future_return_5d IS NOT NULL AND future_return_20d IS NOT NULL)
"""
