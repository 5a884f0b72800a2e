"""Numbers and JSON bodies are accepted only when they are well-formed, and clean bars follow their rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickframe.functions.columns import finite_number
from tickframe.operators import models as ML
from tickframe.operators.profiles import parse_profiles, rejected_profile_responses
from tickframe.plans import market
from tickframe.schemas import INDICATORS
from tickframe.sources.tables import KeyConflictError, TableStore

# Made-up response bodies: which of them are one JSON object.
BODIES = [
    ('{"longName":"A"}', True), ("{}", True), (' {"marketCap": 5} ', True), ("{'longName':'x'}", False),
    ('{"longName":"x"} garbage', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False),
    ('{"longName":"x\ny"}', False), ('{"longName":"x', False), ("[1]", False), ("5", False), ("", False), (None, False),
]


def test_finite_number_takes_decimal_text_only(spark):
    texts = {"5": 5.0, " -2.5e1 ": -25.0, ".5": 0.5, "5d": None, "7f": None, "0x1p3": None, "NaN": None, "Infinity": None, "1e999": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", finite_number(F.col("t")).alias("x"))
    assert {r.t: r.x for r in rows.collect()} == texts


def test_each_ok_response_is_parsed_or_rejected(spark):
    rows = [(i, f"T{i}", dt.datetime(2024, 1, 1), "ok", body) for i, (body, _) in enumerate(BODIES)]
    df = spark.createDataFrame(rows, "response_id long, ticker string, fetched_at timestamp, status string, body string")
    parsed = {r.response_id for r in parse_profiles(df).collect()}
    rejected = {r.response_id for r in rejected_profile_responses(df).collect()}
    assert parsed == {i for i, (_, good) in enumerate(BODIES) if good}
    assert parsed | rejected == set(range(len(BODIES))) and not parsed & rejected


def test_clean_prices_by_hand(spark, tmp_path):
    day, nan = dt.date(2024, 1, 2), float("nan")
    at = [dt.datetime(2024, 1, 3, h) for h in range(3)]
    rows = [
        (1, "AAA", day, 1.0, 1.0, 1.0, 10.0, 5.0, at[0]),
        (2, "AAA", day, 1.0, 1.0, 1.0, 11.0, 5.0, at[1]),  # the latest delivery wins
        (4, " BBB", day, 1.0, 1.0, 1.0, 21.0, 5.0, at[1]),  # a tie goes to the larger fetch_id; padding is dropped
        (3, "BBB", day, 1.0, 1.0, 1.0, 20.0, 5.0, at[1]),
        (5, "CCC", day, nan, 1.0, 1.0, 30.0, nan, at[2]),  # NaN becomes null
    ]
    schema = "fetch_id long, ticker string, date date, open double, high double, low double, close double, volume double, fetched_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/bar_feed.parquet")
    found = {r.ticker: (r.open, r.close, r.volume) for r in market.clean_prices(spark, str(tmp_path)).collect()}
    assert found == {"AAA": (1.0, 11.0, 5.0), "BBB": (1.0, 21.0, 5.0), "CCC": (None, 30.0, None)}


@pytest.mark.parametrize("mode", ["skip", "error"])
def test_appends_refuse_null_and_repeated_keys(spark, tmp_path, mode):
    store = TableStore(spark, str(tmp_path))
    for rows in ([("A", 1), ("A", 2)], [(None, 1)]):
        with pytest.raises(KeyConflictError):
            store.append("t", spark.createDataFrame(rows, "k string, v int"), ["k"], mode)
    assert not store.exists("t")


def test_a_mirror_without_its_commit_record_does_not_count(spark, tmp_path, monkeypatch):
    store, rows = TableStore(spark, str(tmp_path)), spark.createDataFrame([("A", 1)], "k string, v int")
    with monkeypatch.context() as stop:
        stop.setattr(spark, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store._write("t", "append", rows, mirror_csv=True)
    store = TableStore(spark, str(tmp_path))
    assert store.read_csv_mirror("t", rows.schema).count() == 0
    store.append("t", rows, ["k"], mirror_csv=True)
    assert store.read_csv_mirror("t", rows.schema).count() == 1


def test_first_periods_and_incomplete_rows_stay_without_scores(spark):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(50)]
    rows = [("A", d, i % 2, *[float(i % 7)] * len(INDICATORS)) for i, d in enumerate(days)]
    rows.append(("B", days[40], 1, *[None] * len(INDICATORS)))
    schema = "ticker string, date date, target_5d int, " + ", ".join(f"`{c}` double" for c in INDICATORS)
    periods = [(days[0], days[30]), (days[30], dt.date(2022, 1, 1))]
    scored = ML.walk_forward(spark.createDataFrame(rows, schema), periods).collect()
    assert len(scored) == 51
    assert all(r.probability_up is None for r in scored if r.date < days[30] or r.ticker == "B")
    assert all(r.probability_up is not None for r in scored if r.date >= days[30] and r.ticker == "A")
