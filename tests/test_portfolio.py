"""The portfolio replay against a plain simulation that trades share by share."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from sql_rows import duck
from tickframe.operators.bars import WATCHLIST_BARS_SQL
from tickframe.operators.profiles import FUNDAMENTALS_SNAPSHOT_SQL
from tickframe.plans import market, research


def simulate(con, money):
    """Day by day: sell everything on a month's first day, buy anew, value at the latest close above 0."""
    bars = con.execute(
        f"""SELECT ticker, date, close, close / nullif(lag(close, 20) OVER (PARTITION BY ticker ORDER BY date), 0) - 1
            FROM ({WATCHLIST_BARS_SQL}) ORDER BY date""").fetchall()
    growth = {(t, d): g for t, d, _, g in bars}
    caps = sorted(con.execute(f"SELECT date, ticker, market_cap FROM ({FUNDAMENTALS_SNAPSHOT_SQL})").fetchall(), key=lambda r: r[0])
    analysed = {}
    for t, d, c in con.execute(f"SELECT ticker, date, close FROM ({market.STOCK_ANALYSIS_SQL})").fetchall():
        analysed.setdefault(d, []).append((t, c))
    cash, shares, prices, best, month, i = money, {}, {}, 0.0, None, 0
    report, orders = [], []
    for day in sorted(d for d in analysed if d.weekday() < 5):
        while i < len(bars) and bars[i][1] <= day:
            if bars[i][2] is not None and bars[i][2] > 0:
                prices[bars[i][0]] = bars[i][2]
            i += 1
        placed = 0
        if month != (day.year, day.month):
            month, before = (day.year, day.month), shares
            value = cash + sum(n * prices[t] for t, n in shares.items())
            ranked = sorted((-growth[t, day], t) for t, c in analysed[day] if c > 0 and growth[t, day] is not None)
            first, others = [t for _, t in ranked[:10]], [t for _, t in ranked[10:]]
            known = {t: cap for d, t, cap in caps if d < day}
            small = [t for t in others if known.get(t) is not None and known[t] < 3e9][:5]
            shares = {t: 0.03 * value / prices[t] for t in first} | {t: 0.02 * value / prices[t] for t in small}
            cash = value - sum(n * prices[t] for t, n in shares.items())
            traded = sorted(before.keys() | shares.keys())
            orders += [(day, t, shares.get(t, 0) - before.get(t, 0), prices[t]) for t in traded]
            placed = len(traded)
        value = cash + sum(n * prices[t] for t, n in shares.items())
        best = max(best, value)
        report.append((day, value, cash, len(shares), placed, value / best - 1))
    return report, orders


def close_to(rows):
    return [tuple(pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v for v in r) for r in rows]


# The second folder has too few stocks to leave any for the small companies.
@pytest.mark.parametrize("folder_name,most_held", [("sf01", 11), ("odd", 10)])
def test_replay_equals_simulation(spark, request, folder_name, most_held, tmp_path):
    folder = request.getfixturevalue(folder_name)
    report, orders = simulate(duck(folder), 1500.0)
    got = research.portfolio_backtest(spark, folder, out=str(tmp_path))
    assert got.columns == ["date", "value", "cash", "positions", "orders", "drawdown"]
    assert sorted(tuple(r) for r in got.collect()) == close_to(report)
    assert glob.glob(f"{tmp_path}/orders/*.parquet")
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/orders").collect()) == close_to(orders)
    assert len(report) > 200 and max(r[3] for r in report) >= most_held


def test_later_bars_never_change_a_day(spark, odd):
    whole = {r.date: tuple(r) for r in research.portfolio_backtest(spark, odd, money=10.0).collect()}
    cut = research.portfolio_backtest(spark, odd, money=10.0, end=dt.date(2022, 6, 10)).collect()
    assert cut and close_to([whole[r.date] for r in sorted(cut)]) == sorted(tuple(r) for r in cut)
