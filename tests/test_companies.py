"""Company scores and sector growth, against reference SQL and values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from sql_rows import assert_same_rows, duck
from tickframe.operators import companies as C
from tickframe.plans import companies


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_reports_match_reference_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    con = duck(folder)
    for job, sql in ((companies.company_scores, companies.COMPANY_SCORES_SQL), (companies.sector_growth, companies.SECTOR_GROWTH_SQL)):
        got, want = job(spark, folder), con.execute(sql)
        assert got.columns == [d[0] for d in want.description]
        assert_same_rows(got, want.fetchall())


def test_some_tickers_keep_their_scores(spark, odd):
    every = {r.ticker: r for r in companies.company_scores(spark, odd).collect()}
    some = sorted(every)[:3]
    assert {r.ticker: r for r in companies.company_scores(spark, odd, some).collect()} == {t: every[t] for t in some}


def test_scores_by_hand(spark):
    # Made-up companies: sector S has four, one of them without any value; T has one; U has no sector.
    assets = spark.createDataFrame(
        [("A", "S", 1, 30.0, 10.0, "I"), ("B", "S", 5, 20.0, 10.0, "I"), ("C", "S", 5, 20.0, 0.0, "J"),
         ("D", "S", None, None, None, None), ("E", "T", 1, 1.0, 1.0, "I"), ("U", None, 1, 1.0, 1.0, "I")],
        "ticker string, market_sector string, overall_risk int, target_mean_price double, current_price double, market_index string",
    ).selectExpr("*", "ticker AS company_name")
    valuation = spark.createDataFrame([("A", 0.1), ("B", 0.10000001), ("C", -0.2)], "ticker string, pe_vs_peers double")
    d = dt.date
    prices = spark.createDataFrame(
        [("I", d(2024, 1, 1), 0.0), ("I", d(2024, 1, 2), 2.0), ("I", d(2024, 1, 3), 3.0), ("I", d(2024, 1, 4), None),
         ("J", d(2024, 1, 2), 4.0)], "ticker string, date date, close double")
    got = {r.ticker: tuple(r)[3:] for r in C.company_scores(assets, valuation, C.market_climate(prices)).collect()}
    nothing = (None,) * 5
    assert got == {
        "A": (100.0, 25.0, 100.0, 75.0, 75.0),
        "B": (25.0, 25.0, 0.0, 75.0, 31.25),
        "C": (25.0, 100.0, None, 0.0, pytest.approx(125 / 3)),
        "D": nothing, "E": nothing, "U": nothing,
    }


def test_growth_never_bridges_a_year(spark):
    assets = spark.createDataFrame([("A", "S"), ("B", "S"), ("N", None)], "ticker string, market_sector string")
    d = dt.date
    snapshots = spark.createDataFrame(
        [("A", d(2020, 1, 5), 1.0, 1.0), ("A", d(2020, 9, 1), 100.0, 10.0), ("A", d(2021, 3, 1), 300.0, 20.0),
         ("B", d(2020, 3, 1), 100.0, -5.0), ("B", d(2021, 3, 1), 100.0, 5.0), ("N", d(2020, 3, 1), 1.0, 1.0), ("N", d(2021, 3, 1), 1.0, 1.0)],
        "ticker string, date date, market_cap double, pe_ratio double")
    prices = spark.createDataFrame(
        [("A", 2021, 10.0), ("A", 2022, 15.0), ("B", 2021, 10.0), ("B", 2022, 11.0), ("B", 2024, 20.0)], "ticker string, year int, price double")
    got = sorted(tuple(r) for r in C.sector_growth(assets, C.yearly_earnings(snapshots), prices).collect())
    assert got == [("S", 2021, 1, 0.5, 0, None), ("S", 2022, 0, None, 2, pytest.approx(0.3))]
