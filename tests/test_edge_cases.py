"""Edge cases of the indicator, label, macro and lookup rules on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tickframe.operators import benchmarks as BM
from tickframe.operators import datasets as DS
from tickframe.operators import indicators as I
from tickframe.operators import macro as M
from tickframe.schemas import BENCHMARK_DIM, PRICES

BASE = dt.date(2021, 1, 4)


def bars(spark, closes, ticker="T", step=1, volumes=None, shuffle=False):
    rows = []
    for i, c in enumerate(closes):
        v = 1000.0 if volumes is None else volumes[i]
        rows.append((ticker, BASE + dt.timedelta(days=i * step), c, c, c, c, v))
    if shuffle:
        random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, PRICES)


def row_numbers(df, start=BASE, step=1):
    return sorted((r.date - start).days // step + 1 for r in df.select("date").collect())


def ramp(n):
    return [float(i) for i in range(1, n + 1)]


def test_ramp_values(spark):
    f = I.price_features(bars(spark, ramp(60)))
    assert f.count() == 11
    r = f.where(F.col("date") == BASE + dt.timedelta(days=49)).first()
    assert r.ma20 == pytest.approx(40.5)
    assert r.ma50 == pytest.approx(25.5)
    assert r.bb_upper == pytest.approx(52.332160, abs=1e-6)
    assert r.bb_lower == pytest.approx(28.667840, abs=1e-6)
    assert r.bb_position == pytest.approx(0.901448, abs=1e-6)
    assert r.ma20_diff == pytest.approx(9.5)
    assert r.momentum_5 == pytest.approx(5)
    assert r["return"] == pytest.approx(0.020408, abs=1e-6)
    assert r.rsi_14 == pytest.approx(100)
    assert (r.close_lag_1, r.close_lag_2) == (49.0, 48.0)
    t = I.forward_targets(bars(spark, ramp(60)))
    assert t.count() == 40
    first = t.where(F.col("date") == BASE).first()
    assert (first.future_return_5d, first.future_return_20d, first.target_5d, first.target_20d) == (5.0, 20.0, 1, 1)


def test_falling_and_flat_series(spark):
    down = I.price_features(bars(spark, list(reversed(ramp(60)))))
    assert down.count() == 11
    assert {r.rsi_14 for r in down.collect()} == {0.0}
    assert {r.target_5d for r in I.forward_targets(bars(spark, list(reversed(ramp(60))))).collect()} == {0}
    flat = bars(spark, [7.0] * 60)
    assert I.price_features(flat).count() == 0
    labels = I.forward_targets(flat).collect()
    assert len(labels) == 40 and {(r.target_5d, r.target_20d) for r in labels} == {(0, 0)}


def test_short_series_per_ticker(spark):
    df = bars(spark, ramp(20), "A").unionByName(bars(spark, ramp(21), "B")).unionByName(
        bars(spark, ramp(49), "C")).unionByName(bars(spark, ramp(50), "D"))
    feats = {r.ticker: r["count"] for r in I.price_features(df).groupBy("ticker").count().collect()}
    labels = {r.ticker: r["count"] for r in I.forward_targets(df).groupBy("ticker").count().collect()}
    assert [feats.get(t, 0) for t in "ABCD"] == [0, 0, 0, 1]
    assert [labels.get(t, 0) for t in "ABCD"] == [0, 1, 29, 30]


def test_interior_null_close(spark):
    closes = ramp(120)
    closes[59] = None
    df = bars(spark, closes)
    assert row_numbers(I.price_features(df)) == list(range(50, 60)) + list(range(110, 121))
    assert I.forward_targets(df).count() == 97


def test_null_volume_drops_only_its_feature_row(spark):
    volumes = [1000.0] * 60
    volumes[54] = None
    df = bars(spark, ramp(60), volumes=volumes)
    assert row_numbers(I.price_features(df)) == [50, 51, 52, 53, 54, 56, 57, 58, 59, 60]
    assert I.forward_targets(df).count() == 40


def test_zero_close_gives_null_not_infinity(spark):
    closes = ramp(90)
    closes[54] = 0.0
    df = bars(spark, closes)
    assert row_numbers(I.price_features(df)) == list(range(50, 56)) + list(range(66, 91))
    assert I.forward_targets(df).count() == 69


def test_order_and_calendar_gaps_do_not_matter(spark):
    weekly = I.price_features(bars(spark, ramp(60), step=7, shuffle=True))
    daily = I.price_features(bars(spark, ramp(60)))
    strip = lambda df: sorted(tuple(round(x, 9) for x in r[2:]) for r in df.collect())
    assert strip(weekly) == strip(daily)


def test_range_applies_before_windows(spark):
    from tickframe.operators.bars import in_date_range

    df = in_date_range(bars(spark, ramp(120)), BASE + dt.timedelta(days=60), None)
    assert row_numbers(I.price_features(df)) == list(range(110, 121))


def test_tickers_do_not_affect_each_other_and_rsi_is_bounded(spark):
    rng = random.Random(11)
    a = [100 + rng.gauss(0, 3) for _ in range(200)]
    b = [50 + rng.gauss(0, 1) for _ in range(200)]
    both = bars(spark, a, "A").unionByName(bars(spark, b, "B"))
    alone = I.price_features(bars(spark, a, "A")).collect()
    together = I.price_features(both).where(F.col("ticker") == "A").collect()
    assert sorted(alone) == sorted(together)
    rsi = [r.rsi_14 for r in I.price_features(both).collect()]
    assert all(0 <= x <= 100 for x in rsi)


def test_later_bar_never_changes_earlier_features(spark):
    closes = [10.0 + (i % 7) for i in range(80)]
    base = I.price_features(bars(spark, closes)).collect()
    extended = I.price_features(bars(spark, closes + [999.0])).collect()
    assert sorted(base) == sorted(r for r in extended if r.date < BASE + dt.timedelta(days=80))


def test_partition_count_does_not_matter(spark):
    rng = random.Random(2)
    df = bars(spark, [50 + rng.random() for _ in range(150)])
    one = sorted(I.price_features(df.coalesce(1)).collect())
    many = sorted(I.price_features(df.repartition(7)).collect())
    assert one == many


def _observations(spark, rows):
    return spark.createDataFrame(rows, "series_id string, obs_date string, value string, loaded_at timestamp")


def test_inflation_counts_rows_and_keeps_missing_values(spark):
    loaded = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(15):
        day = dt.date(2022 + (i // 12), i % 12 + 1, 1)
        rows.append(("CPIAUCSL", day.isoformat(), "." if i == 1 else f" {100 + i} ", loaded))
    rows.append(("CPIAUCSL", "2023-02-30", "1", loaded))  # not a real date: quarantined
    obs = _observations(spark, rows)
    infl = {r.date: r.inflation for r in M.inflation_yoy(M.parse_macro_series(obs)).collect()}
    assert infl[dt.date(2023, 1, 1)] == pytest.approx(12.0)
    assert infl[dt.date(2023, 2, 1)] is None
    assert infl[dt.date(2023, 3, 1)] == pytest.approx(11.764706, abs=1e-6)
    assert M.macro_date_rejects(obs).count() == 1


def test_macro_keeps_only_exact_trading_dates(spark):
    loaded = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(16):
        day = dt.date(2022 + (i + 0) // 12, i % 12 + 1, 1)
        rows.append(("CPIAUCSL", day.isoformat(), str(100 + i), loaded))
        rows.append(("FEDFUNDS", day.isoformat(), "1.5", loaded))
    parsed = M.parse_macro_series(_observations(spark, rows))
    # Volatility-index closes on weekdays of March and April 2023; 2023-04-01 is a Saturday.
    days = [dt.date(2023, 3, 1) + dt.timedelta(days=k) for k in range(45)]
    vix = spark.createDataFrame([(d, 20.0) for d in days if d.weekday() < 5], "date date, vix double")
    out = M.macro_dataset(M.inflation_yoy(parsed), M.interest_rate(parsed), vix).collect()
    assert [r.date for r in out] == [dt.date(2023, 3, 1)]


def test_lookup_is_exact_first_match_and_trimmed(spark):
    dim = spark.createDataFrame(
        [("sector", 1, "A", " X"), ("sector", 2, "A", "Y"), ("sector", 3, "B", "X ")], BENCHMARK_DIM
    )
    lookup = BM.benchmark_lookup(dim)
    assets = spark.createDataFrame(
        [("t1", "A", None, None), ("t2", "B", None, None), ("t3", "a", None, None), ("t4", None, None, None)],
        "ticker string, market_sector string, industry string, market_country string",
    )
    got = {r.ticker: r.sector_etf for r in BM.attach_benchmarks(assets, lookup).collect()}
    assert got == {"t1": "X", "t2": "X", "t3": None, "t4": None}
    used = BM.distinct_benchmarks(BM.attach_benchmarks(assets, lookup)).collect()
    assert [(r.kind, r.symbol) for r in used] == [("sector", "X")]
    misses = {(r.ticker, r.reason) for r in BM.lookup_misses(BM.attach_benchmarks(assets, lookup), lookup).collect()}
    assert misses == {("t3", "no_label")}


def test_model_table_repeats_bars_per_snapshot(spark):
    b = bars(spark, ramp(30), "A").unionByName(bars(spark, ramp(30), "B"))
    snaps = spark.createDataFrame(
        [("A", dt.date(2020, 6, 1), 1e9, 10.0), ("A", dt.date(2025, 1, 2), 2e9, None)],
        "ticker string, date date, market_cap double, pe_ratio double",
    )
    model = DS.model_dataset(b, snaps)
    assert model.count() == 2 * 10
    assert model.where(F.col("ticker") == "B").count() == 0
    macro = spark.createDataFrame([], "date date, inflation double, interest_rate double, vix double")
    training = DS.training_dataset(b, snaps, macro)
    assert training.count() == training.select("ticker", "date").distinct().count()
