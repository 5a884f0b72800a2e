"""Correcting runs against runs from nothing and against each table's own job."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from tickframe.plans import market, revisions
from tickframe.plans.refresh import KEY, TABLES
from tickframe.sources.tables import MAX_CHANGES, TableStore, changes

DAYS = dt.date(2024, 6, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 9)  # all deliveries have landed by the last one


def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def same(a, b) -> bool:
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(a.columns).collect()))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("revised"))
    report = revisions.apply_revisions(spark, small_tables(), folder, DAYS).collect()
    return TableStore(spark, folder), {(r.run_date, r.table_name): r for r in report}


def test_tables_equal_those_of_one_run_from_nothing(spark, store, tmp_path):
    revisions.apply_revisions(spark, small_tables(), str(tmp_path), DAYS[-1:])
    once = TableStore(spark, str(tmp_path))
    for name, (schema, _, _) in TABLES.items():
        assert same(store[0].read(name, schema), once.read(name, schema)), name


@pytest.mark.parametrize("name, job", [
    ("features", market.price_features), ("targets", market.forward_targets), ("assets", market.asset_profiles),
    ("sector_prices", partial(market.sector_prices, as_of=DAYS[-1])), ("fundamentals", market.fundamentals_snapshot)])
def test_tables_hold_what_their_jobs_give(spark, store, name, job):
    assert same(store[0].read(name, TABLES[name][0]), job(spark, small_tables()))


def test_report_adds_up_and_a_repeated_run_changes_nothing(spark, store):
    tables, report = store
    for name, (schema, _, _) in TABLES.items():
        runs = [report[day, name] for day in DAYS]
        assert sum(r.rows_added - r.rows_removed for r in runs) == runs[-1].rows_stored == tables.read(name, schema).count()
    assert sum(r.rows_changed for r in report.values()) > 0 and sum(r.rows_removed for r in report.values()) > 0
    again = revisions.apply_revisions(spark, small_tables(), tables.root, DAYS[-1:]).collect()
    assert len(again) == len(TABLES) and all(r.rows_added == r.rows_changed == r.rows_removed == 0 for r in again)


def test_only_bars_that_windows_reach_are_worked_out_again(spark, tmp_path):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(200)]
    bars = spark.createDataFrame([(t, d, float(i)) for t in "AB" for i, d in enumerate(days)], "ticker string, date date, close double")
    touched = spark.createDataFrame([("A", days[150])], "ticker string, since date")
    reached = revisions.reached_bars(bars, touched).collect()
    assert {r.ticker for r in reached} == {"A"} and min(r.date for r in reached) == days[150 - 69] and len(reached) == 119


def test_a_late_bar_reaches_only_its_neighbours(spark):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(400)]
    bars = spark.createDataFrame([(t, d, t == "A" and i in (200, 390)) for t in "AB" for i, d in enumerate(days)], "ticker string, date date, changed boolean")
    near = revisions.bars_near_changes(bars.withColumn("since", F.lit(days[200]))).cache()
    assert {(r.ticker, r.date) for r in near.collect()} == {("A", days[i]) for i in [*range(151, 250), *range(341, 400)]}
    touched = spark.createDataFrame([("A", days[200]), ("C", revisions.ALWAYS)], "ticker string, since date")
    spans = {run: {tuple(r) for r in revisions.spans_of(near, run, touched).collect()} for run in ("features", "labels")}
    whole = ("C", revisions.ALWAYS, revisions.FOREVER)
    assert spans == {"features": {("A", days[200], days[249]), ("A", days[390], days[399]), whole},
                     "labels": {("A", days[180], days[200]), ("A", days[370], days[390]), whole}}
    assert revisions.in_spans(bars, revisions.spans_of(near, "labels", touched)).count() == 42


def test_changes_of_a_table(spark, tmp_path):
    schema = "ticker string, date date, close double"
    day, store = dt.date(2024, 1, 2), TableStore(spark, str(tmp_path))
    rows = lambda *r: spark.createDataFrame([(t, day, c) for t, c in r], schema)
    assert store.revise("t", changes(rows(("A", 1.0), ("B", 2.0), ("C", None)), store.read("t", schema), KEY), KEY) == {"added": 3, "changed": 0, "removed": 0}
    new = rows(("A", 1.0 + 1e-9), ("C", 3.0), ("D", 4.0))
    assert store.revise("t", changes(new, store.read("t", schema), KEY), KEY) == {"added": 1, "changed": 1, "removed": 1}
    assert same(store.read("t", schema), new)
    for k in range(MAX_CHANGES):
        store.revise("t", changes(rows(("A", 5.0 + k)), store.read("t", schema), KEY, removing=False), KEY)
    assert {r.ticker: r.close for r in TableStore(spark, str(tmp_path)).read("t", schema).collect()} == {"A": 4.0 + MAX_CHANGES, "C": 3.0, "D": 4.0}
