"""Macroeconomic series: landed text to typed monthly values, and the macro table.

Observations land as text with a vintage (``loaded_at``). A later vintage may
revise earlier months; the latest vintage of a (series, date) decides. The
macro table joins year-over-year inflation, the policy rate and the
volatility-index close on exact dates, with no forward fill, and keeps only
dates where all three are present.

Scale: monthly series and daily index closes are bounded by the calendar, so
the macro joins are small; the per-series window has one partition per series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import finite_number, ratio_change, trim_space
from tickframe.operators.bars import landed_bars, latest_bars

CPI_SERIES = "CPIAUCSL"
POLICY_RATE_SERIES = "FEDFUNDS"
VOLATILITY_INDEX = "^VLTX"
DEFAULT_AS_OF = dt.date(2025, 1, 2)
VIX_MONTHS = 60

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def readable_date():
    text = F.col("obs_date")
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_macro_series(observations: DataFrame) -> DataFrame:
    """Typed observations; a missing or non-numeric value is kept as null."""
    return (
        observations.select(
            "series_id",
            readable_date().alias("date"),
            trim_space("value").alias("value_text"),
            "loaded_at",
        )
        .where(F.col("date").isNotNull())
        .select(
            "series_id",
            "date",
            finite_number(F.col("value_text")).alias("value"),
            "loaded_at",
        )
    )


def macro_date_rejects(observations: DataFrame) -> DataFrame:
    """Observations whose date is not a real ``YYYY-MM-DD`` date: the quarantine."""
    return observations.where(readable_date().isNull())


def latest_vintage(parsed: DataFrame, series_id: str) -> DataFrame:
    """One (date, value) per date of a series: the value of its latest vintage."""
    latest = F.max(F.struct("loaded_at", "value"))
    return (
        parsed.where(F.col("series_id") == series_id)
        .groupBy("date")
        .agg(latest.alias("v"))
        .select("date", F.col("v.value").alias("value"))
    )


def interest_rate(parsed: DataFrame) -> DataFrame:
    return latest_vintage(parsed, POLICY_RATE_SERIES).withColumnRenamed("value", "interest_rate")


def inflation_yoy(parsed: DataFrame) -> DataFrame:
    """Change of the price index over 12 rows (not months), in percent."""
    series = latest_vintage(parsed, CPI_SERIES).withColumn("series_id", F.lit(CPI_SERIES))
    w = Window.partitionBy("series_id").orderBy("date")
    change = ratio_change(F.col("value"), F.lag("value", 12).over(w)) * F.lit(100.0)
    return series.select("date", change.alias("inflation"))


def vix_series(feed: DataFrame, as_of=DEFAULT_AS_OF, months: int = VIX_MONTHS) -> DataFrame:
    """Clean closes of the volatility index over the trailing five years."""
    narrowed = feed.where(
        (F.col("date") >= F.add_months(F.lit(as_of), -months)) & (F.col("date") <= F.lit(as_of))
    )
    # The containment test is a cheap superset of the trimmed match that Parquet can use.
    candidates = narrowed.where(F.col("ticker").contains(VOLATILITY_INDEX))
    index_rows = landed_bars(candidates).where(F.col("ticker") == VOLATILITY_INDEX)
    return latest_bars(index_rows).select("date", F.col("close").alias("vix"))


def vix_from_bars(clean: DataFrame, as_of=DEFAULT_AS_OF, months: int = VIX_MONTHS) -> DataFrame:
    """The index closes from clean bars that cover the trailing window."""
    window = (F.col("date") >= F.add_months(F.lit(as_of), -months)) & (F.col("date") <= F.lit(as_of))
    return clean.where((F.col("ticker") == VOLATILITY_INDEX) & window).select("date", F.col("close").alias("vix"))


def macro_outer_join(inflation: DataFrame, rate: DataFrame, vix: DataFrame) -> DataFrame:
    """All dates of the three inputs side by side, nothing filled or dropped."""
    return (
        inflation.join(rate, "date", "full")
        .join(vix, "date", "full")
        .select("date", "inflation", "interest_rate", "vix")
        .orderBy("date")
    )


def macro_dataset(inflation: DataFrame, rate: DataFrame, vix: DataFrame) -> DataFrame:
    """Dates on which inflation, the policy rate and the index close are all present."""
    joined = macro_outer_join(inflation, rate, vix)
    return joined.where(
        F.col("inflation").isNotNull() & F.col("interest_rate").isNotNull() & F.col("vix").isNotNull()
    ).orderBy("date")


def macro_revisions(parsed: DataFrame) -> DataFrame:
    """(series, date) values that more than one vintage delivered, first against last."""
    grouped = parsed.groupBy("series_id", "date").agg(
        F.count_distinct("loaded_at").cast("int").alias("vintages"),
        F.min(F.struct("loaded_at", "value")).alias("first"),
        F.max(F.struct("loaded_at", "value")).alias("last"),
    )
    return grouped.where(F.col("vintages") > 1).select(
        "series_id",
        "date",
        "vintages",
        F.col("first.value").alias("first_value"),
        F.col("last.value").alias("last_value"),
        (~F.col("first.value").eqNullSafe(F.col("last.value"))).alias("changed"),
    )


# Reference SQL (DuckDB dialect) over the landing tables.
PARSE_MACRO_SERIES_SQL = r"""
SELECT series_id, date,
       CASE WHEN isfinite(TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value,
       loaded_at
FROM (SELECT *, CASE WHEN regexp_matches(obs_date, '^\d{4}-\d{2}-\d{2}$')
                     THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS date
      FROM macro_observations)
WHERE date IS NOT NULL
"""


def _latest_sql(series: str, name: str) -> str:
    return f"""
SELECT date, value AS {name} FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY loaded_at DESC) AS pick
  FROM ({PARSE_MACRO_SERIES_SQL}) WHERE series_id = '{series}')
WHERE pick = 1
"""


INTEREST_RATE_SQL = _latest_sql(POLICY_RATE_SERIES, "interest_rate")

INFLATION_YOY_SQL = f"""
SELECT date, (value / nullif(lag(value, 12) OVER (ORDER BY date), 0) - 1) * 100 AS inflation
FROM ({_latest_sql(CPI_SERIES, "value")})
"""


def vix_series_sql(clean_bars_sql: str) -> str:
    return f"""
SELECT date, close AS vix FROM ({clean_bars_sql})
WHERE ticker = '{VOLATILITY_INDEX}' AND date >= DATE '2020-01-02' AND date <= DATE '2025-01-02'
"""


def macro_outer_join_sql(clean_bars_sql: str) -> str:
    return f"""
SELECT coalesce(i.date, r.date, v.date) AS date, i.inflation, r.interest_rate, v.vix
FROM ({INFLATION_YOY_SQL}) i
FULL JOIN ({INTEREST_RATE_SQL}) r ON i.date = r.date
FULL JOIN ({vix_series_sql(clean_bars_sql)}) v ON coalesce(i.date, r.date) = v.date
ORDER BY date
"""


def macro_dataset_sql(clean_bars_sql: str) -> str:
    return f"""
SELECT * FROM ({macro_outer_join_sql(clean_bars_sql)})
WHERE inflation IS NOT NULL AND interest_rate IS NOT NULL AND vix IS NOT NULL
ORDER BY date
"""


MACRO_REVISIONS_SQL = f"""
SELECT series_id, date, CAST(count(DISTINCT loaded_at) AS INTEGER) AS vintages,
       first(value ORDER BY loaded_at) AS first_value, last(value ORDER BY loaded_at) AS last_value,
       first(value ORDER BY loaded_at) IS DISTINCT FROM last(value ORDER BY loaded_at) AS changed
FROM ({PARSE_MACRO_SERIES_SQL})
GROUP BY series_id, date
HAVING count(DISTINCT loaded_at) > 1
"""
