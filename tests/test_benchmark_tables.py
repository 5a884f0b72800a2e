"""Benchmark tables, latest rows and table shapes on a small landing folder with known results."""

from __future__ import annotations

import datetime as dt

import pytest

from tickframe.operators.stats import latest_rows
from tickframe.plans import market
from tickframe.schemas import LANDING_SCHEMAS

T0 = dt.datetime(2024, 12, 1)
FIRST = dt.date(2024, 9, 1)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Made-up companies A, B and C; SEC serves a sector and an industry, UNUSED serves nobody."""
    root = str(tmp_path_factory.mktemp("landing"))
    bar = lambda ticker, day, close, fetch=1: (
        fetch, ticker, day, close, close, close, close, 10.0, T0 + dt.timedelta(hours=fetch))
    ramp = [bar("SEC", FIRST + dt.timedelta(days=i), float(i + 1)) for i in range(52)]
    edges = [bar("IDX", dt.date(2022, 1, 1), 1.0), bar("IDX", dt.date(2022, 1, 2), 2.0),
             bar("IDX", dt.date(2025, 1, 2), 3.0), bar("IDX", dt.date(2025, 1, 3), 4.0),
             bar(" IDX ", dt.date(2025, 1, 2), 5.0, fetch=2), bar("IDX", dt.date(2024, 1, 2), float("nan"))]
    body = '{{"longName": "{0}", "sector": "{1}", "industry": "{2}", "country": "{3}"}}'
    tables = {
        "bar_feed": ramp + edges + [bar("UNUSED", FIRST, 1.0), bar("A", FIRST, 1.0)],
        "profile_responses": [
            (1, "A", T0, "ok", body.format("A", "Tech", "Chips", "Land")),
            (2, "B", T0, "ok", body.format("B", "Tech", "chips", "Land")),
            (3, "C", T0, "ok", body.format("C", "Other", "None", "Nowhere")),
        ],
        "benchmark_dim": [
            ("sector", 1, "Tech", "SEC"), ("industry", 1, "Chips", "SEC"), ("industry", 2, "Banks", "UNUSED"),
            ("market", 1, "Land", "IDX"),
        ],
        "watchlist": [(1, "A", dt.date(2020, 1, 1), dt.date(2025, 1, 1), T0)],
        "macro_observations": [("FEDFUNDS", "2024-01-01", "5.0", T0)],
    }
    for name, rows in tables.items():
        named = LANDING_SCHEMAS[name]
        spark.createDataFrame(rows, named).write.parquet(f"{root}/{name}.parquet")
    return root


def test_benchmarks_in_use(spark, landing):
    got = {tuple(r) for r in market.distinct_benchmarks(spark, landing).collect()}
    assert got == {("sector", "SEC"), ("industry", "SEC"), ("market", "IDX")}


def test_benchmark_prices_cover_three_years_to_the_day(spark, landing):
    ramp = [("SEC", FIRST + dt.timedelta(days=i), i + 1.0, 10.0) for i in range(52)]
    for job in (market.sector_prices, market.industry_prices):
        assert sorted(tuple(r) for r in job(spark, landing).collect()) == ramp
    assert sorted(tuple(r) for r in market.market_prices(spark, landing).collect()) == [
        ("IDX", dt.date(2022, 1, 2), 2.0, 10.0), ("IDX", dt.date(2024, 1, 2), None, 10.0), ("IDX", dt.date(2025, 1, 2), 5.0, 10.0)]
    earlier = market.market_prices(spark, landing, as_of=dt.date(2025, 1, 1)).collect()
    assert {r.date for r in earlier} == {dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2024, 1, 2)}


def test_benchmark_features_once_per_kind(spark, landing):
    got = sorted(market.etf_features(spark, landing).collect(), key=lambda r: (r.kind, r.date))
    assert [(r.kind, r.ticker, (r.date - FIRST).days) for r in got] == [
        (k, "SEC", i) for k in ("industry", "sector") for i in (49, 50, 51)]
    first = got[0]
    assert (first.ma20, first.ma50, first.ma20_diff, first.momentum_5) == (40.5, 25.5, 9.5, 5.0)
    assert (first.rsi_14, first.close_lag_1, first.close_lag_2) == (100.0, 49.0, 48.0)
    assert first["return"] == pytest.approx(1 / 49)


def test_latest_rows_per_key(spark):
    rows = [("A", FIRST + dt.timedelta(days=i)) for i in (3, 1, 2)] + [("B", FIRST)]
    got = latest_rows(spark.createDataFrame(rows, "ticker string, date date"), 2).collect()
    assert {tuple(r) for r in got} == {("A", FIRST + dt.timedelta(days=3)), ("A", FIRST + dt.timedelta(days=2)), ("B", FIRST)}


def test_table_shapes(spark, landing):
    got = {r.table_name: (r.row_count, r.column_count) for r in market.table_shapes(spark, landing).collect()}
    assert got == {
        "clean_prices": (59, 7), "price_features": (0, 14), "forward_targets": (0, 6), "fundamentals_snapshot": (3, 4),
        "asset_profiles": (3, 28), "macro_dataset": (0, 4), "training_dataset": (0, 23), "model_dataset": (0, 7),
    }
