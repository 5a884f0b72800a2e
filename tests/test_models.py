"""Direction classifiers: chronological splits, valid scores and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tickframe.operators import models as ML
from tickframe.plans import market


def test_direction_model_learns_a_separable_rule(spark):
    # Made-up rows for the test: the label is up exactly when the P/E is above 15.
    rng = random.Random(3)
    rows = []
    start = dt.date(2021, 1, 4)
    for i in range(1200):
        pe = rng.uniform(5, 25)
        rows.append(("T%d" % (i % 7), start + dt.timedelta(days=i), 10.0 + i % 13, 1000.0 + i, 1e9, pe, int(pe > 15)))
    rows.append(("ODD", dt.date(2023, 6, 1), 10.0, None, None, None, 0))
    df = spark.createDataFrame(
        rows, "ticker string, date date, close double, volume double, market_cap double, pe_ratio double, target_5d int"
    )
    scored = ML.direction_model(df, dt.date(2023, 1, 1))
    n_test = df.where(F.col("date") >= dt.date(2023, 1, 1)).count()
    assert scored.count() == n_test
    held = scored.where(F.col("ticker") != "ODD")
    accuracy = held.where(F.col("predicted_5d") == F.col("target_5d")).count() / held.count()
    assert accuracy > 0.9


def test_models_score_after_the_session_observed_a_dataframe(spark):
    # Made-up rows for the test: higher prices go up.
    rows = [("T", dt.date(2022, 6, 1) + dt.timedelta(days=i), 10.0 + i % 13, 1000.0, 1e9, 12.0, int(i % 13 > 6)) for i in range(400)]
    df = spark.createDataFrame(
        rows, "ticker string, date date, close double, volume double, market_cap double, pe_ratio double, target_5d int")
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 400
    scored = ML.direction_model(df, dt.date(2023, 1, 1)).collect()
    assert len(scored) == sum(r[1] >= dt.date(2023, 1, 1) for r in rows)
    assert all(r.probability_up is not None for r in scored)


def test_direction_model_on_landing_data(spark, sf01):
    scored = market.direction_model_5d(spark, sf01)
    model = market.model_dataset(spark, sf01)
    assert scored.count() == model.where(F.col("date") >= ML.DEFAULT_SPLIT).count()
    bad = scored.where((F.col("probability_up") < 0) | (F.col("probability_up") > 1)).count()
    assert bad == 0


def test_walk_forward_scores_each_period_from_its_past(spark, sf01):
    scored = market.walk_forward_direction_model(spark, sf01)
    assert scored.count() > 0
    assert scored.where(F.col("date") < F.col("period_start")).count() == 0
    assert scored.where(F.col("date") >= F.add_months(F.col("period_start"), 6)).count() == 0
    labelled = market.training_dataset(spark, sf01).where(F.col("target_5d").isNotNull())
    periods = [p.period_start for p in scored.select("period_start").distinct().collect()]
    first = min(periods)
    assert scored.count() == labelled.where(F.col("date") >= first).count()


def test_periods_cover_the_range():
    ps = ML.periods(dt.date(2021, 1, 1), dt.date(2023, 12, 31), 6)
    assert ps[0] == (dt.date(2021, 1, 1), dt.date(2021, 7, 1))
    assert ps[-1] == (dt.date(2023, 7, 1), dt.date(2024, 1, 1))
    assert all(a[1] == b[0] for a, b in zip(ps, ps[1:]))
