"""Reads of the raw landing tables, each with its declared schema.

A landing folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). Every read names its schema, so column
pruning and predicate pushdown reach the Parquet scan and nothing is inferred.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.schemas import LANDING_SCHEMAS


def landing_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One landing table of the folder ``root``."""
    schema = LANDING_SCHEMAS[table]
    return spark.read.schema(schema).parquet(landing_path(root, table))


class Landing:
    """The landing tables of one refresh folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.root, name)

    @property
    def bar_feed(self) -> DataFrame:
        return self.table("bar_feed")

    @property
    def profile_responses(self) -> DataFrame:
        return self.table("profile_responses")

    @property
    def watchlist(self) -> DataFrame:
        return self.table("watchlist")

    @property
    def stored_prices(self) -> DataFrame:
        return self.table("stored_prices")

    @property
    def macro_observations(self) -> DataFrame:
        return self.table("macro_observations")

    @property
    def benchmark_dim(self) -> DataFrame:
        return self.table("benchmark_dim")


# When each row of a table landed; tables without an entry are kept by hand.
ARRIVAL = {"bar_feed": "fetched_at", "profile_responses": "fetched_at", "macro_observations": "loaded_at"}


def _end_of(day: dt.date) -> Column:
    next_day = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(next_day.timestamp())))


class LandingOn(Landing):
    """The landing tables as they stood at the end of a day (UTC); ``after`` leaves out what an earlier day ended with."""

    def __init__(self, spark: SparkSession, root: str, day: dt.date, after: dt.date | None = None):
        super().__init__(spark, root)
        self.day, self.after = day, after

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        if name not in ARRIVAL:
            return rows
        arrival = F.col(ARRIVAL[name])
        rows = rows.where(arrival < _end_of(self.day))
        return rows if self.after is None else rows.where(arrival >= _end_of(self.after))
