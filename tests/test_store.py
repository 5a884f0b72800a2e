"""The prices store: appends, merges, resumable refreshes and incremental updates."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from sql_rows import assert_same_rows, duck
from tickframe.plans import store as S
from tickframe.schemas import PRICES
from tickframe.session import checkpoint_root
from tickframe.sources.landing import Landing
from tickframe.sources.tables import KeyConflictError, TableStore

CASES = {
    "append_prices_skip": (S.append_prices_skip, S.APPEND_PRICES_SKIP_SQL),
    "upsert_prices": (S.upsert_prices, S.UPSERT_PRICES_SQL),
    "incremental_features": (S.incremental_features, S.INCREMENTAL_FEATURES_SQL),
    "incremental_targets": (S.incremental_targets, S.INCREMENTAL_TARGETS_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_store_job_matches_reference_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    job, sql = CASES[name]
    got = job(spark, folder)
    want = duck(folder).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows(got, want.fetchall())


def test_strict_append_of_stored_bars_fails_and_leaves_the_store(spark, sf01):
    land = Landing(spark, sf01)
    store = S.seeded_store(spark, land)
    with pytest.raises(KeyConflictError):
        S.append_prices_strict(store, land)
    assert_same_rows(store.read("prices", PRICES), duck(sf01).execute(S.APPEND_PRICES_STRICT_SQL).fetchall())


def _rows(spark, data):
    return spark.createDataFrame(data, PRICES)


def test_strict_append_writes_nothing_on_conflict(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    store.write_snapshot("prices", _rows(spark, [("AAA", d1, 1.0, 1.0, 1.0, 1.0, 1.0)]))
    batch = _rows(spark, [("AAA", d1, 2.0, 2.0, 2.0, 2.0, 2.0), ("AAA", d2, 3.0, 3.0, 3.0, 3.0, 3.0)])
    with pytest.raises(KeyConflictError):
        store.append("prices", batch, ["ticker", "date"], "error")
    assert store.read("prices", PRICES).count() == 1
    written = store.append("prices", batch, ["ticker", "date"], "skip", mirror_csv=True)
    assert [r.date for r in written.collect()] == [d2]
    assert store.read("prices", PRICES).where(F.col("date") == d1).first().close == 1.0
    assert store.read_csv_mirror("prices", PRICES).count() == 1
    # A second identical run adds nothing.
    store.append("prices", batch, ["ticker", "date"], "skip")
    assert store.read("prices", PRICES).count() == 2


def test_strict_append_rejects_null_and_repeated_keys(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    d1 = dt.date(2024, 1, 2)
    with pytest.raises(KeyConflictError):
        store.append("prices", _rows(spark, [(None, d1, 1.0, 1.0, 1.0, 1.0, 1.0)]), ["ticker", "date"], "error")
    twice = _rows(spark, [("A", d1, 1.0, 1.0, 1.0, 1.0, 1.0), ("A", d1, 2.0, 2.0, 2.0, 2.0, 2.0)])
    with pytest.raises(KeyConflictError):
        store.append("prices", twice, ["ticker", "date"], "error")
    assert not store.exists("prices")


def test_upsert_twice_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    store.write_snapshot("prices", _rows(spark, [("A", d1, 1.0, 1.0, 1.0, 1.0, 1.0)]))
    batch = _rows(spark, [("A", d1, None, 2.0, 2.0, 2.0, 2.0), ("A", d2, 3.0, 3.0, 3.0, 3.0, 3.0)])
    once = sorted(store.upsert("prices", batch, ["ticker", "date"]).collect())
    twice = sorted(store.upsert("prices", batch, ["ticker", "date"]).collect())
    assert once == twice
    assert [r.open for r in once] == [None, 3.0]


@pytest.mark.parametrize("stop_after", [0, 1, 3])
def test_resumed_refresh_equals_one_full_append(spark, sf01, stop_after):
    land = Landing(spark, sf01)
    store = S.seeded_store(spark, land)
    finished = S.refresh_prices(store, S.run_batch(land), max_writes=stop_after)
    assert not finished
    resumed = S.resume_refresh(store, land)
    assert_same_rows(resumed, duck(sf01).execute(S.APPEND_PRICES_SKIP_SQL).fetchall())


def test_create_tables_keeps_existing_rows_and_sql_reads_them(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    d1 = dt.date(2024, 1, 2)
    store.write_snapshot("prices", _rows(spark, [("A", d1, 1.0, 1.0, 1.0, 1.0, 1.0)]))
    created = store.create_tables({"prices": PRICES, "features": PRICES})
    assert created == ["features"]
    assert store.read("prices", PRICES).count() == 1
    assert store.read("features", PRICES).count() == 0
    out = store.sql(
        "SELECT p.ticker, count(f.date) AS n FROM prices p LEFT JOIN features f USING (ticker, date) GROUP BY p.ticker",
        {"prices": PRICES, "features": PRICES},
    ).collect()
    assert [(r.ticker, r.n) for r in out] == [("A", 0)]


def test_log_appends_to_a_new_table_are_read_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    d1 = dt.date(2024, 1, 2)
    store.append_log("log", _rows(spark, [("A", d1, 1.0, 1.0, 1.0, 1.0, 1.0)]))
    store.append_log("log", _rows(spark, [("A", d1, 2.0, 2.0, 2.0, 2.0, 2.0)]))
    assert store.read("log", PRICES).count() == 2
    # Another store object on the same folder sees the same commits.
    assert TableStore(spark, str(tmp_path / "store")).read("log", PRICES).count() == 2


def test_upsert_rewrites_only_the_batch_date_span(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    d1, d2, d3 = dt.date(2023, 5, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    store.write_snapshot("prices", _rows(spark, [("A", d1, 1.0, 1.0, 1.0, 1.0, 1.0), ("A", d2, 2.0, 2.0, 2.0, 2.0, 2.0),
                                                 ("B", d2, 5.0, 5.0, 5.0, 5.0, 5.0)]))
    batch = _rows(spark, [("A", d2, 9.0, 9.0, 9.0, 9.0, 9.0), ("A", d3, 3.0, 3.0, 3.0, 3.0, 3.0)])
    merged = {(r.ticker, r.date): r.close for r in store.upsert("prices", batch, ["ticker", "date"]).collect()}
    assert merged == {("A", d1): 1.0, ("A", d2): 9.0, ("B", d2): 5.0, ("A", d3): 3.0}
    replace = [c for c in store._commits("prices") if "-replace-" in c]
    assert len(replace) == 1
    written = {(r.ticker, r.date) for r in spark.read.parquet(replace[0]).collect()}
    assert written == {("A", d2), ("B", d2), ("A", d3)}
    # A later skip append sees the merged state.
    store.append("prices", _rows(spark, [("A", d1, 7.0, 7.0, 7.0, 7.0, 7.0)]), ["ticker", "date"], "skip")
    assert store.read("prices", PRICES).count() == 4


def test_row_count_comes_from_the_commits(spark, tmp_path):
    rows = lambda *ids: spark.createDataFrame([(i, "x") for i in ids], "id int, v string")
    store = TableStore(spark, str(tmp_path))
    assert store.row_count("t") == 0
    store.create_tables({"t": rows(1).schema})
    assert store.row_count("t") == 0
    store.append("t", rows(1, 2, 3).repartition(3), ["id"])
    store.append("t", rows(3, 4), ["id"])
    store.append("t", rows(4), ["id"])
    assert store.row_count("t") == TableStore(spark, str(tmp_path)).row_count("t") == 4
    store.append_log("t", rows(9))
    assert store.row_count("t") is None
    store.write_snapshot("t", rows(7, 8))
    assert store.row_count("t") == 2


def test_appends_write_only_new_rows_and_refuse_bad_keys(spark, tmp_path):
    store, schema = TableStore(spark, str(tmp_path)), "ticker string, date date, close double"
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(200)]
    batch = spark.createDataFrame([(t, d, 1.0) for t in ("A", "B") for d in days], schema)
    key, staged = ["ticker", "date"], lambda: len(list(pathlib.Path(checkpoint_root(spark).removeprefix("file:")).glob("staged-fresh-*")))
    before = staged()
    assert store.append("fresh", batch.where(F.col("date") < days[150]), key).count() == 300
    assert {tuple(r)[:2] for r in store.append("fresh", batch, key).collect()} == {(t, d) for t in ("A", "B") for d in days[150:]}
    assert store.row_count("fresh") == 400 and staged() == before
    for bad in ([("A", days[0], 2.0)] * 2, [("C", None, 2.0)], [(None, days[0], 2.0)]):
        with pytest.raises(KeyConflictError):
            store.append("fresh", spark.createDataFrame(bad, schema), key)
    assert store.row_count("fresh") == 400
