"""From the bar landing feed to clean bars: one current bar per symbol and day.

The vendor delivers a symbol many times, a later delivery may re-adjust old
prices, some deliveries land twice, and the volatility index is polled over
and over. The clean bar of a (ticker, date) is the row of its latest delivery
(latest ``fetched_at``, then larger ``fetch_id``) with NaN read as null.

Scale: the reduction is a ``groupBy(ticker, date)`` of a ``max`` over a struct
ordered by delivery, so copies collapse map-side before the shuffle and a
heavily polled symbol is spread over reducers by date rather than landing on
one task. Filters on date and ticker are applied to the raw feed first, so the
date range reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import nan_to_null, trim_space
from tickframe.functions.joins import broadcast_if_small
from tickframe.schemas import OHLCV

DEFAULT_START = dt.date(2020, 1, 1)
DEFAULT_END = dt.date(2024, 1, 1)


def landed_bars(feed: DataFrame) -> DataFrame:
    """Feed rows with the ticker trimmed and NaN prices read as null."""
    return feed.select(
        trim_space("ticker").alias("ticker"),
        "date",
        *[nan_to_null(c).alias(c) for c in OHLCV],
        "fetched_at",
        "fetch_id",
    )


def _latest_delivery() -> Column:
    # Struct order is the delivery order; equal keys are exact copies.
    return F.max(F.struct("fetched_at", "fetch_id", *OHLCV))


def latest_bars(landed: DataFrame) -> DataFrame:
    """One row per (ticker, date): the values of its latest delivery."""
    return (
        landed.groupBy("ticker", "date")
        .agg(_latest_delivery().alias("bar"))
        .select("ticker", "date", *[F.col(f"bar.{c}").alias(c) for c in OHLCV])
    )


def clean_bars(feed: DataFrame) -> DataFrame:
    """The prices table: the current bar of every (ticker, date) in the feed."""
    return latest_bars(landed_bars(feed))


def in_date_range(df: DataFrame, start, end, column: str = "date") -> DataFrame:
    """Rows with ``start <= date < end``; either bound may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end))
    return df.where(cond)


def requested_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct symbols of the watchlist, exactly as typed."""
    return watchlist.select("ticker").where(F.col("ticker").isNotNull()).distinct()


def symbol_bars(feed: DataFrame, symbols: DataFrame, start=None, end=None) -> DataFrame:
    """Clean bars of ``symbols`` (exact match on the trimmed feed ticker) in ``[start, end)``.

    The range and the symbol filter apply before the latest-delivery reduction,
    which is per key, so the result equals filtering the clean bars afterwards.
    """
    landed = landed_bars(in_date_range(feed, start, end))
    wanted = landed.join(symbols.select("ticker"), "ticker", "left_semi")
    return latest_bars(wanted)


def watchlist_bars(feed: DataFrame, watchlist: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Clean bars of every watchlist symbol within one shared date range.

    The watchlist's distinct symbols are counted (a scan of the small request
    table) and broadcast when under the limit, so the feed is filtered
    map-side and keeps its partial aggregation; past the limit Spark joins by
    shuffle.
    """
    return symbol_bars(feed, broadcast_if_small(requested_symbols(watchlist)), start, end)


def scan_requested_bars(feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Clean bars of each watchlist request within that request's own range.

    A symbol requested twice yields its bars under both requests. The feed is
    narrowed to the requested symbols and to the span of all requests before
    the reduction; the per-request range is an equi-join on ticker plus a
    range condition.
    """
    requests = broadcast_if_small(watchlist.select("request_id", "ticker", "start_date", "end_date"))
    spans = watchlist.groupBy("ticker").agg(F.min("start_date").alias("start"), F.max("end_date").alias("end"))
    first, last = spans.agg(F.min("start"), F.max("end")).first()
    bars = requested_bars(feed, spans, first, last)
    joined = bars.join(requests, "ticker").where(
        (F.col("date") >= F.col("start_date")) & (F.col("date") < F.col("end_date"))
    )
    return joined.select("request_id", "ticker", "date", *OHLCV)


def range_request(symbols: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """A bar request: every symbol of ``symbols`` over ``[start, end)``."""
    return symbols.select("ticker").withColumns({"start": F.lit(start), "end": F.lit(end)})


def requested_bars(feed: DataFrame, requests: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Clean bars for many (ticker, [start, end)) requests in one scan and one reduction.

    ``lo`` and ``hi`` bound every request, so the scan reads only that date span.
    Requests are few (symbol lists), counted and broadcast; a symbol may carry
    several ranges, and a bar matching two of them is reduced once. Jobs that
    need bars of several symbol sets derive them from this one DataFrame, so
    the feed is read and shuffled once.
    """
    landed = landed_bars(in_date_range(feed, lo, hi))
    wanted = broadcast_if_small(requests.select("ticker", "start", "end"))
    matched = landed.join(wanted, "ticker").where((F.col("date") >= F.col("start")) & (F.col("date") < F.col("end")))
    return latest_bars(matched.drop("start", "end"))


def trailing_start(as_of: dt.date, months: int) -> dt.date:
    """``as_of`` moved back by whole months, clamped to the month's last day."""
    month = as_of.month - 1 - months
    year, month = as_of.year + month // 12, month % 12 + 1
    for day in (as_of.day, 30, 29, 28):
        try:
            return dt.date(year, month, day)
        except ValueError:
            continue
    raise ValueError(as_of)


def trailing_bars(feed: DataFrame, symbols: DataFrame, as_of: dt.date, months: int) -> DataFrame:
    """Clean bars of ``symbols`` with ``as_of - months <= date <= as_of``."""
    start = F.add_months(F.lit(as_of), -months)
    narrowed = feed.where((F.col("date") >= start) & (F.col("date") <= F.lit(as_of)))
    return symbol_bars(narrowed, symbols)


# Reference SQL (DuckDB dialect) over the landing tables registered as views.
# ``CLEAN_BARS_SQL`` is the clean bars of the whole feed; other queries build on it.
# NaN is recognised by its text form, which DuckDB cannot fold away from file statistics.
CLEAN_BARS_SQL = r"""
SELECT ticker, date, open, high, low, close, volume FROM (
  SELECT regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS ticker, date,
         CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE close END AS close,
         CASE WHEN lower(CAST(volume AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE volume END AS volume,
         row_number() OVER (PARTITION BY regexp_replace(ticker, '^\s+|\s+$', '', 'g'), date
                            ORDER BY fetched_at DESC, fetch_id DESC) AS pick
  FROM bar_feed)
WHERE pick = 1
"""

CLEAN_PRICES_SQL = CLEAN_BARS_SQL

WATCHLIST_BARS_SQL = f"""
SELECT * FROM ({CLEAN_BARS_SQL}) AS clean
WHERE ticker IN (SELECT ticker FROM watchlist)
  AND date >= DATE '2020-01-01' AND date < DATE '2024-01-01'
"""

SCAN_WATCHLIST_BARS_SQL = f"""
SELECT w.request_id, c.ticker, c.date, c.open, c.high, c.low, c.close, c.volume
FROM ({CLEAN_BARS_SQL}) AS c
JOIN watchlist AS w ON c.ticker = w.ticker AND c.date >= w.start_date AND c.date < w.end_date
"""
