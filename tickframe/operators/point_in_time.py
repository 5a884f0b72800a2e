"""What was already published on a given day: fundamentals and macro values without look-ahead.

A fact counts from the day it became known, not from the day it describes. Rows and facts
are put into one ordered series and each row takes the latest fact before it, so a row is
neither repeated nor compared with every fact.

Scale: company facts are matched within a ticker, whose rows are bounded by the calendar.
Macro values are matched once per calendar day and joined to the rows by date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators.datasets import TARGET_COLUMNS
from tickframe.schemas import INDICATORS

# A month's figure appears during the next month, so it counts from the month after that.
PUBLICATION_MONTHS = 2

POINT_IN_TIME_COLUMNS = [
    "ticker", "date", *INDICATORS, "beta_60", "correlation_60", "relative_strength_20",
    "snapshot_date", "market_cap", "pe_ratio", "inflation", "interest_rate", "vix", *TARGET_COLUMNS,
]


def latest_known(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Adds to each row the latest non-null value of every fact column known on its ``date``.

    ``facts`` has the keys, ``known_from`` (the first day a fact counts), ``dated`` (the later
    one wins among facts known from the same day) and the value columns.
    """
    values = [c for c in facts.columns if c not in (*keys, "known_from", "dated")]
    both = rows.withColumns({"known_from": F.col("date"), "_is_row": F.lit(True)}).unionByName(
        facts.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
    )
    so_far = Window.partitionBy(*keys).orderBy("known_from", "_is_row", "dated").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumns({v: F.last(v, ignorenulls=True).over(so_far) for v in values})
    return found.where("_is_row").select(*rows.columns, *values)


def with_fundamentals(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Adds date and values of the ticker's latest snapshot dated before the row, its nulls included."""
    facts = snapshots.where(F.col("date").isNotNull()).select(
        "ticker", F.date_add("date", 1).alias("known_from"), F.col("date").alias("dated"),
        F.struct(F.col("date").alias("snapshot_date"), "market_cap", "pe_ratio").alias("_snapshot"),
    )
    return latest_known(rows, facts, ["ticker"]).select(*rows.columns, "_snapshot.*")


def _publication_day(month: Column) -> Column:
    """First day of the first month that starts at least PUBLICATION_MONTHS months after ``month``."""
    month_start = F.trunc(F.add_months(F.date_sub(month, 1), 1), "month")
    return F.add_months(month_start, PUBLICATION_MONTHS)


def macro_by_day(days: DataFrame, inflation: DataFrame, rate: DataFrame, vix: DataFrame) -> DataFrame:
    """Latest published inflation and policy rate and latest index close on each of ``days``."""
    facts = None
    for series, name, known_from in (
        (inflation, "inflation", _publication_day(F.col("date"))),
        (rate, "interest_rate", _publication_day(F.col("date"))),
        (vix, "vix", F.col("date")),
    ):
        part = series.where(F.col(name).isNotNull()).select(known_from.alias("known_from"), F.col("date").alias("dated"), name)
        facts = part if facts is None else facts.unionByName(part, allowMissingColumns=True)
    return latest_known(days, facts, [])


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every day from ``start`` to before ``end``."""
    last = end - dt.timedelta(days=1)
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(last))).alias("date"))


def point_in_time_dataset(rows: DataFrame, snapshots: DataFrame, macro: DataFrame) -> DataFrame:
    """Feature rows with what was known on their day, sorted; ``macro`` has one row per day."""
    known = with_fundamentals(rows, snapshots).join(F.broadcast(macro), "date", "left")
    return known.select(*POINT_IN_TIME_COLUMNS).orderBy("ticker", "date")
