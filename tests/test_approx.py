"""Approximate statistics stay within their stated error against exact counts and ranks."""

from __future__ import annotations

import math

from sql_rows import duck
from tickframe.operators.bars import CLEAN_BARS_SQL
from tickframe.plans import market


def test_distinct_tickers_within_five_percent(spark, sf01):
    got = {r.date: r.tickers for r in market.approx_distinct_tickers_by_date(spark, sf01).collect()}
    exact = dict(
        duck(sf01).execute(
            f"SELECT date, count(DISTINCT CASE WHEN close IS NOT NULL THEN ticker END) FROM ({CLEAN_BARS_SQL}) GROUP BY date"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_return_quantiles_within_rank_tolerance(spark, sf01):
    got = {r.date: r for r in market.approx_return_quantiles(spark, sf01).collect()}
    returns = {}
    for day, ret in duck(sf01).execute(f'SELECT date, "return" FROM ({market.PRICE_FEATURES_SQL})').fetchall():
        returns.setdefault(day, []).append(ret)
    assert set(got) == set(returns)
    for day, values in returns.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row.n == n
        for q, est in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, f"{day}: estimate {est} is not one of the returns"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
