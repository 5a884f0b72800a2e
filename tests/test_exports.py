"""Datasets as CSV, and their rows against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tickframe.operators import datasets as DS
from tickframe.plans import exports
from tickframe.plans.refresh import read_dataset_csv


def test_model_dataset_is_written_as_csv(spark, tmp_path):
    found = exports.model_dataset_csv(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path))
    written = read_dataset_csv(spark, str(tmp_path), found.schema)
    assert sorted(map(str, written.collect())) == sorted(map(str, found.collect())) and found.count() > 0


def test_datasets_by_hand(spark):
    # Made-up bars: the close is 100 and rises by 1 a bar, so all values follow from the number of the bar.
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(75)]
    bars = spark.createDataFrame([("A", d, 1.0, 1.0, 1.0, 100.0 + i, 7.0) for i, d in enumerate(days)],
                                 "ticker string, date date, open double, high double, low double, close double, volume double")
    snapshots = spark.createDataFrame([("A", days[50], 5e9, None), ("A", days[2], 4e9, 12.0)], "ticker string, date date, market_cap double, pe_ratio double")
    macro = spark.createDataFrame([(days[51], 2.0, 5.0, 15.0)], "date date, inflation double, interest_rate double, vix double")
    rows = DS.training_dataset(bars, snapshots, macro).collect()
    assert [r.date for r in rows] == days[49:]
    first, second, third = rows[:3]
    assert (first.ma20, first.ma50, first.momentum_5, first.rsi_14) == pytest.approx((139.5, 124.5, 5.0, 100.0))
    assert (first.future_return_5d, first.future_return_20d, first.target_5d) == pytest.approx((5 / 149, 20 / 149, 1))
    assert (first.market_cap, second.market_cap, second.pe_ratio, second.vix, third.vix, third.inflation) == (None, 5e9, None, None, 15.0, 2.0)
    assert rows[5].future_return_20d == pytest.approx(20 / 154) and rows[6].future_return_5d is None and rows[6].target_20d is None
    model = DS.model_dataset(bars, snapshots).collect()
    assert len(model) == 2 * 55 and {(r.market_cap, r.pe_ratio, r.close, r.volume, r.target_5d) for r in model if r.date == days[0]} == {
        (5e9, None, 100.0, 7.0, 1), (4e9, 12.0, 100.0, 7.0, 1)}
