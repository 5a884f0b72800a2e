"""Point-in-time dataset, growth forecast and the repeated refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sql_rows import assert_same_rows, duck
from tickframe.operators import point_in_time as PT
from tickframe.plans import market, recurring, research


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_point_in_time_dataset_matches_reference_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got, want = research.point_in_time_dataset(spark, folder), duck(folder).execute(research.POINT_IN_TIME_DATASET_SQL)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows(got, want.fetchall(), rel=1e-6, abs_=2e-6)


def test_facts_count_from_the_day_they_were_known(spark):
    d = dt.date
    rows = spark.createDataFrame([("A", d(2023, 3, 1)), ("A", d(2023, 3, 2)), ("A", d(2023, 3, 9)), ("B", d(2023, 3, 2))], "ticker string, date date")
    snapshots = spark.createDataFrame(
        [("A", d(2023, 3, 1), 5.0, 1.0), ("A", d(2023, 3, 8), None, 2.0)], "ticker string, date date, market_cap double, pe_ratio double")
    got = sorted(tuple(r) for r in PT.with_fundamentals(rows, snapshots).collect())
    assert got == [
        ("A", d(2023, 3, 1), None, None, None), ("A", d(2023, 3, 2), d(2023, 3, 1), 5.0, 1.0),
        ("A", d(2023, 3, 9), d(2023, 3, 8), None, 2.0), ("B", d(2023, 3, 2), None, None, None),
    ]
    monthly = spark.createDataFrame([(d(2023, 1, 1), 1.0), (d(2023, 1, 15), 2.0), (d(2023, 2, 1), None)], "date date, inflation double")
    vix = spark.createDataFrame([(d(2023, 3, 1), 20.0)], "date date, vix double")
    days = spark.createDataFrame([(d(2023, 2, 28),), (d(2023, 3, 1),), (d(2023, 4, 1),)], "date date")
    found = PT.macro_by_day(days, monthly, monthly.withColumnRenamed("inflation", "interest_rate"), vix)
    assert sorted(tuple(r) for r in found.collect()) == [
        (d(2023, 2, 28), None, None, None), (d(2023, 3, 1), 1.0, 1.0, 20.0), (d(2023, 4, 1), 2.0, 2.0, 20.0)]


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_forecast_ranks_every_current_stock(spark, request, folder_name):
    folder, end = request.getfixturevalue(folder_name), dt.date(2024, 1, 1)
    got = research.growth_forecast(spark, folder).collect()
    latest = market.price_features(spark, folder).groupBy("ticker").agg(F.max("date").alias("date"))
    assert {(r.ticker, r.date) for r in got} == {tuple(r) for r in latest.where(F.col("date") >= end - dt.timedelta(days=7)).collect()}
    assert [(r.growth_rank, r.ticker) for r in got] == [
        (i, r.ticker) for i, r in enumerate(sorted(got, key=lambda r: (-r.forecast_return, r.ticker)), 1)]
    assert all(r.forecast_close == pytest.approx(r.close * (1 + r.forecast_return)) for r in got)


def test_repeated_runs_add_only_new_rows(spark, sf01, tmp_path):
    days = (dt.date(2023, 7, 3), dt.date(2025, 1, 9))
    first = recurring.recurring_refresh(spark, sf01, str(tmp_path / "store"), days).collect()
    assert len(first) == 24 and all(r.rows_added >= 0 for r in first)
    final = {r.table_name: r.rows_stored for r in first if r.run_date == days[1]}
    assert final["prices"] == market.watchlist_bars(spark, sf01).count()
    again = recurring.recurring_refresh(spark, sf01, str(tmp_path / "store"), days[1:]).collect()
    assert {r.table_name: (r.rows_added, r.rows_stored) for r in again} == {name: (0, n) for name, n in final.items()}
