"""Clean bars, indicators and labels against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from sql_rows import assert_same_rows, duck
from tickframe.operators.bars import CLEAN_PRICES_SQL, SCAN_WATCHLIST_BARS_SQL
from tickframe.plans import market
from tickframe.schemas import INDICATORS, OHLCV


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_clean_prices(spark, folder):
    got = market.clean_prices(spark, folder)
    assert got.columns == ["ticker", "date", *OHLCV]
    assert_same_rows(got, duck(folder).execute(CLEAN_PRICES_SQL).fetchall())


def test_scan_watchlist_bars(spark, folder):
    got = market.scan_watchlist_bars(spark, folder)
    assert_same_rows(got, duck(folder).execute(SCAN_WATCHLIST_BARS_SQL).fetchall())


def test_price_features(spark, folder):
    sql = market.PRICE_FEATURES_SQL
    got = market.price_features(spark, folder)
    assert got.columns == ["ticker", "date", *INDICATORS]
    assert_same_rows(got, duck(folder).execute(sql).fetchall())


def test_stock_analysis(spark, folder):
    sql = market.STOCK_ANALYSIS_SQL
    assert_same_rows(market.stock_analysis(spark, folder), duck(folder).execute(sql).fetchall())


def test_forward_targets(spark, folder):
    sql = market.FORWARD_TARGETS_SQL
    assert_same_rows(market.forward_targets(spark, folder), duck(folder).execute(sql).fetchall())
