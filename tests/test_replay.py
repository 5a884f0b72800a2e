"""The replayed trading rule against a bar-by-bar version."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tickframe.operators.replay import rsi_window_results


def test_every_window_trades_as_bar_by_bar(spark):
    rng, rows = random.Random(3), []
    for ticker in "ABC":
        price = 50.0
        for i in range(400):
            price = round(max(1.0, price + rng.choice([-2, -1, -0.5, 0, 0, 0.5, 1, 2])), 2)
            close = None if i % 97 == 5 else 0.0 if i % 131 == 7 else price
            rows.append((ticker, dt.date(2020, 1, 1) + dt.timedelta(days=i), close))
    trades = defaultdict(list)
    for n in range(2, 31):
        for ticker in "ABC":
            closes, held = [c for t, _, c in rows if t == ticker], None
            for i in range(n, len(closes)):
                frame = closes[i - n: i + 1]
                if None in frame or not closes[i] > 0:
                    continue
                moves = [b - a for a, b in zip(frame, frame[1:])]
                gain, loss = sum(m for m in moves if m > 0), -sum(m for m in moves if m < 0)
                rsi = round(100 * gain / (gain + loss), 2) if gain + loss else None
                if rsi is not None and held is None and rsi < 30:
                    held = i
                elif rsi is not None and held is not None and rsi > 70:
                    trades[n].append((closes[i] / closes[held] - 1, i - held))
                    held = None
    found = {r.rsi_window: r for r in rsi_window_results(spark.createDataFrame(rows, "ticker string, date date, close double")).collect()}
    assert sorted(found) == list(range(2, 31)) and sum(map(len, trades.values())) > 100
    for n, r in found.items():
        own = trades[n]
        assert (r.trades, r.winning_trades) == (len(own), sum(gain > 0 for gain, _ in own))
        if own:
            assert r.mean_return == pytest.approx(sum(g for g, _ in own) / len(own)) and r.mean_bars == pytest.approx(sum(b for _, b in own) / len(own))
        else:
            assert r.mean_return is None and r.mean_bars is None
