"""Risk measures, peer comparison, predictive power and stale prices."""

from __future__ import annotations

import datetime as dt

import pytest

from sql_rows import assert_same_rows, duck
from tickframe.operators import research as R
from tickframe.plans import market, research
from tickframe.schemas import BAR_FEED, STORED_PRICES


@pytest.mark.parametrize("job,sql", [
    (research.rolling_beta, research.ROLLING_BETA_SQL),
    (research.benchmark_relative_strength, research.BENCHMARK_RELATIVE_STRENGTH_SQL),
    (research.peer_valuation, research.PEER_VALUATION_SQL),
    (research.indicator_predictive_power, research.INDICATOR_PREDICTIVE_POWER_SQL),
    (market.asset_benchmark_panel, market.ASSET_BENCHMARK_PANEL_SQL),
])
def test_jobs_match_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01).execute(sql).fetchall(), rel=1e-6, abs_=2e-6)


def test_peers_leave_the_company_itself_out(spark):
    rows = [("A", "a", "Oil", 10.0), ("B", "b", "Oil", 1e18), ("C", "c", "Oil", None), ("D", "d", None, 5.0), ("E", "e", "oil", 5.0)]
    assets = spark.createDataFrame(rows, "ticker string, company_name string, industry string, pe_ratio double")
    got = {r.ticker: (r.peers, r.peer_mean_pe, r.pe_vs_peers) for r in R.peer_valuation(assets).collect()}
    assert got == {
        "A": (1, 1e18, -1.0), "B": (1, 10.0, 1e17 - 1), "C": (2, (1e18 + 10) / 2, None), "D": (0, None, None), "E": (0, None, None),
    }


def test_stale_prices_by_hand(spark):
    at = dt.datetime(2024, 1, 1)

    def day(d):
        return dt.date(2023, 5, d)

    def bars(ticker, closes):
        return [(ticker, day(d), 1.0, 1.0, 1.0, c, 1.0) for d, c in closes.items()]

    stored = bars("A", {1: 10.0, 2: 10.0, 4: 10.0, 5: float("nan")}) + bars("B", {1: 3.0})
    vendor = bars("A", {1: 10.0, 2: 12.0, 3: 9.0, 5: None, 8: 1.0}) + bars("B", {1: 3.0}) + bars("C", {1: 3.0})
    got = R.stale_stored_prices(
        spark.createDataFrame([(*r, at) for r in stored], STORED_PRICES),
        spark.createDataFrame([(i, *r, at) for i, r in enumerate(vendor)], BAR_FEED),
    ).collect()
    assert [tuple(r)[:6] for r in got] == [("A", 4, 1, 1, 1, day(2))]
    assert got[0].max_close_change == pytest.approx(0.2)
