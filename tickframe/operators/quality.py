"""Data-quality reports over the bar feed and the requested symbols.

None of these removes anything from the clean bars; they report what the
vendor delivered so that a data team can see bad bars, re-adjustments,
duplicates, late arrivals, gaps and symbols that could not be obtained.

Scale: each report is one or two keyed aggregations (partial aggregation
collapses copies before the shuffle) and, where order matters, a window per
symbol over its distinct dates, which the calendar bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import nan_to_null, trim_space, utc_date
from tickframe.operators.bars import landed_bars
from tickframe.schemas import OHLCV

# Weekday counting starts from a Monday.
_MONDAY = dt.date(1970, 1, 5)


def _rule(name: str, cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))


def invalid_bars(feed: DataFrame) -> DataFrame:
    """One row per distinct delivered bar and broken rule; comparisons with null or NaN never breach."""
    o, h, lo, c = (nan_to_null(x) for x in ("open", "high", "low", "close"))
    missing = F.lit(False)
    for x in OHLCV:
        missing = missing | F.col(x).isNull() | F.isnan(F.col(x))
    rules = F.array(
        _rule("weekend", F.dayofweek("date").isin(1, 7)),
        _rule("missing_value", missing),
        _rule("nonpositive_price", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)),
        _rule("high_below_low", h < lo),
        _rule("close_outside_range", (c < lo) | (c > h)),
    )
    # Rules are tested in the scan, so only the few broken ones are shuffled to drop repeated deliveries.
    broken = feed.select("fetch_id", "ticker", "date", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
    return broken.distinct().withColumn("ticker", trim_space("ticker"))


def bar_revisions(feed: DataFrame) -> DataFrame:
    """(ticker, date) keys delivered with more than one set of values."""
    landed = landed_bars(feed)
    grouped = landed.groupBy("ticker", "date").agg(
        F.count_distinct(F.struct(*OHLCV)).cast("int").alias("versions"),
        F.min(F.struct("fetched_at", "fetch_id", "close")).alias("first"),
        F.max(F.struct("fetched_at", "fetch_id", "close")).alias("last"),
    )
    return grouped.where(F.col("versions") > 1).select(
        "ticker",
        "date",
        "versions",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("first.close").alias("first_close"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last.close").alias("last_close"),
    )


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Delivered rows that landed more than once with identical values (NaN equal to NaN)."""
    counted = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select("fetch_id", "ticker", "date", "copies")


def late_bars(feed: DataFrame) -> DataFrame:
    """Keys whose first arrival came after a later day of the same symbol had arrived."""
    first = (
        feed.select(trim_space("ticker").alias("ticker"), "date", "fetched_at")
        .groupBy("ticker", "date")
        .agg(F.min("fetched_at").alias("first_arrival"))
    )
    # Earliest arrival among later dates, as a running minimum in descending date
    # order: an incremental frame, linear in the dates of a symbol.
    later = Window.partitionBy("ticker").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    flagged = first.withColumn("_later_first", F.min("first_arrival").over(later))
    return flagged.where(F.col("_later_first") < F.col("first_arrival")).select(
        "ticker",
        "date",
        "first_arrival",
        F.datediff(utc_date("first_arrival"), F.col("date")).alias("delay_days"),
    )


def _weekdays_before(d: Column) -> Column:
    """Number of Monday-to-Friday days from a fixed Monday up to, not including, ``d``."""
    days = F.datediff(d, F.lit(_MONDAY))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def bar_gaps(clean: DataFrame) -> DataFrame:
    """Runs of missing weekdays between consecutive bars of each symbol."""
    w = Window.partitionBy("ticker").orderBy("date")
    pairs = clean.select("ticker", F.col("date").alias("gap_start"), F.lead("date").over(w).alias("gap_end"))
    missing = _weekdays_before(F.col("gap_end")) - _weekdays_before(F.date_add(F.col("gap_start"), 1))
    return (
        pairs.where(F.col("gap_end").isNotNull())
        .select("ticker", "gap_start", "gap_end", missing.cast("int").alias("missing_weekdays"))
        .where(F.col("missing_weekdays") > 0)
    )


def ingest_rejects(watchlist: DataFrame, feed: DataFrame, responses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Requested symbols that failed a stage, with the reason; the other symbols go on.

    Stage ``bars``: no clean bar carries exactly the requested ticker.
    Stage ``profile``: no usable profile; ``bad_json`` when an ok response had a
    broken body, else the status of the latest response, else ``no_response``.
    """
    from tickframe.operators.profiles import is_json_object

    requested = watchlist.select("ticker").distinct()
    delivered = feed.select(trim_space("ticker").alias("ticker")).distinct()
    no_bars = requested.join(delivered, "ticker", "left_anti").select(
        "ticker", F.lit("bars").alias("stage"), F.lit("no_bars").alias("reason")
    )

    per_ticker = responses.groupBy("ticker").agg(
        F.max((F.col("status") == "ok") & ~is_json_object(F.col("body"))).alias("bad_json"),
        F.max(F.struct("fetched_at", "response_id", "status")).alias("latest"),
    )
    no_profile = requested.join(profiles.select("ticker").distinct(), "ticker", "left_anti")
    reasons = no_profile.join(per_ticker, "ticker", "left").select(
        "ticker",
        F.lit("profile").alias("stage"),
        F.when(F.col("bad_json"), F.lit("bad_json"))
        .when(F.col("latest").isNotNull(), F.col("latest.status"))
        .otherwise(F.lit("no_response"))
        .alias("reason"),
    )
    return no_bars.unionByName(reasons)


# Reference SQL (DuckDB dialect) over the landing tables.
_TRIM = r"regexp_replace(ticker, '^\s+|\s+$', '', 'g')"
_NAN = "lower(CAST({c} AS VARCHAR)) LIKE '%nan%'"


def _clean(c: str) -> str:
    return f"CASE WHEN {_NAN.format(c=c)} THEN NULL ELSE {c} END"


INVALID_BARS_SQL = f"""
WITH rows AS (
  SELECT DISTINCT ON (fetch_id, ticker, date) fetch_id, {_TRIM} AS ticker, date,
         {_clean('open')} AS o, {_clean('high')} AS h, {_clean('low')} AS l, {_clean('close')} AS c,
         {_clean('volume')} AS v
  FROM bar_feed)
SELECT fetch_id, ticker, date, 'weekend' AS rule FROM rows WHERE dayofweek(date) IN (0, 6)
UNION ALL SELECT fetch_id, ticker, date, 'missing_value' FROM rows
  WHERE o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR v IS NULL
UNION ALL SELECT fetch_id, ticker, date, 'nonpositive_price' FROM rows WHERE o <= 0 OR h <= 0 OR l <= 0 OR c <= 0
UNION ALL SELECT fetch_id, ticker, date, 'high_below_low' FROM rows WHERE h < l
UNION ALL SELECT fetch_id, ticker, date, 'close_outside_range' FROM rows WHERE c < l OR c > h
"""

BAR_REVISIONS_SQL = f"""
WITH rows AS (
  SELECT {_TRIM} AS ticker, date, fetched_at, fetch_id,
         {_clean('open')} AS o, {_clean('high')} AS h, {_clean('low')} AS l, {_clean('close')} AS c,
         {_clean('volume')} AS v
  FROM bar_feed)
SELECT ticker, date, CAST(count(DISTINCT (o, h, l, c, v)) AS INTEGER) AS versions,
       min(fetched_at) AS first_fetched_at,
       first(c ORDER BY fetched_at, fetch_id) AS first_close,
       max(fetched_at) AS last_fetched_at,
       last(c ORDER BY fetched_at, fetch_id) AS last_close
FROM rows GROUP BY ticker, date HAVING count(DISTINCT (o, h, l, c, v)) > 1
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT fetch_id, ticker, date, count(*) AS copies
FROM bar_feed GROUP BY ALL HAVING count(*) > 1
"""

LATE_BARS_SQL = f"""
WITH firsts AS (SELECT {_TRIM} AS ticker, date, min(fetched_at) AS first_arrival FROM bar_feed GROUP BY 1, 2)
SELECT ticker, date, first_arrival,
       CAST(CAST(first_arrival AT TIME ZONE 'UTC' AS DATE) - date AS INTEGER) AS delay_days
FROM (SELECT *, min(first_arrival) OVER (PARTITION BY ticker ORDER BY date
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_first FROM firsts)
WHERE later_first < first_arrival
"""


def bar_gaps_sql(clean_bars_sql: str) -> str:
    return f"""
WITH pairs AS (
  SELECT ticker, date AS gap_start, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS gap_end
  FROM ({clean_bars_sql}))
SELECT ticker, gap_start, gap_end, CAST(count(*) AS INTEGER) AS missing_weekdays
FROM pairs, generate_series(gap_start + 1, gap_end - 1, INTERVAL 1 DAY) AS g(day)
WHERE gap_end IS NOT NULL AND dayofweek(day) BETWEEN 1 AND 5
GROUP BY ticker, gap_start, gap_end
"""


def ingest_rejects_sql(clean_bars_sql: str, parse_profiles_sql: str) -> str:
    return f"""
WITH req AS (SELECT DISTINCT ticker FROM watchlist),
resp AS (SELECT DISTINCT ON (response_id) * FROM profile_responses ORDER BY response_id),
per AS (
  SELECT ticker,
         bool_or(status = 'ok' AND NOT (coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT')) AS bad_json,
         arg_max(status, (fetched_at, response_id)) AS latest_status
  FROM resp GROUP BY ticker)
SELECT ticker, 'bars' AS stage, 'no_bars' AS reason FROM req
WHERE ticker NOT IN (SELECT ticker FROM ({clean_bars_sql}))
UNION ALL
SELECT r.ticker, 'profile', CASE WHEN p.bad_json THEN 'bad_json' WHEN p.ticker IS NOT NULL THEN p.latest_status
                                 ELSE 'no_response' END
FROM req r LEFT JOIN per p ON r.ticker = p.ticker
WHERE r.ticker NOT IN (SELECT ticker FROM ({parse_profiles_sql}))
"""
