"""The daily refresh repeated on one lasting store, with a report of what each run added."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.bars import DEFAULT_END, DEFAULT_START
from tickframe.plans.refresh import refresh, stored_shapes
from tickframe.session import fresh_dir
from tickframe.sources.landing import LandingOn
from tickframe.sources.lookup_files import read_lookup_files
from tickframe.sources.tables import TableStore

RUN_DAYS = (
    dt.date(2023, 1, 3), dt.date(2023, 7, 3), dt.date(2024, 1, 2),
    dt.date(2024, 6, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 9),
)


def _stored_rows(store: TableStore) -> dict[str, int]:
    return {r.table_name: r.row_count for r in stored_shapes(store).collect()}


def recurring_refresh(
    spark: SparkSession,
    root: str,
    store_folder: str | None = None,
    run_days: tuple[dt.date, ...] = RUN_DAYS,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    symbols: DataFrame | None = None,
    lookup_files: dict[str, str] | None = None,
) -> DataFrame:
    """One refresh per run day, in date order; one row per run and table with the rows it added.

    Each run sees only what had landed by its day. Rows already stored never change, so
    repeating a run adds nothing. The tables stay in ``store_folder`` for later runs; without
    one they go to a new folder under the checkpoint folder. ``symbols`` (column ``ticker``)
    takes the place of the landed watchlist and ``lookup_files`` (kind to path) that of the
    landed benchmark table.
    """
    store = TableStore(spark, store_folder or fresh_dir(spark, "recurring"))
    lookup = read_lookup_files(spark, lookup_files) if lookup_files else None
    report, before = [], _stored_rows(store)
    for day in sorted(run_days):
        refresh(store, LandingOn(spark, root, day), start, end, day, lookup, symbols, reports=False)
        after = _stored_rows(store)
        report += [(day, name, n - before[name], n) for name, n in after.items()]
        before = after
    return spark.createDataFrame(report, "run_date date, table_name string, rows_added bigint, rows_stored bigint")
