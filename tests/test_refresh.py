"""The full refresh: every table stored, reruns add nothing, rebuilds export the model dataset."""

from __future__ import annotations

from tickframe.plans import market
from tickframe.plans import refresh as R
from tickframe.schemas import PRICES
from tickframe.sources.landing import Landing
from tickframe.sources.tables import TableStore


def _shapes(df):
    return {r.table_name: (r.row_count, r.column_count) for r in df.collect()}


def test_refresh_twice_adds_nothing(spark, sf01, tmp_path):
    land = Landing(spark, sf01)
    store = TableStore(spark, str(tmp_path / "store"))
    R.refresh(store, land)
    first = _shapes(R.stored_shapes(store))
    R.refresh(store, land)
    assert _shapes(R.stored_shapes(store)) == first
    assert first["prices"][0] == market.watchlist_bars(spark, sf01).count()
    assert first["features"][0] == market.price_features(spark, sf01).count()
    assert first["targets"][0] == market.forward_targets(spark, sf01).count()
    assert first["assets"][0] == market.asset_profiles(spark, sf01).count()
    assert first["macro"][0] == market.macro_dataset(spark, sf01).count()
    etf = market.etf_features(spark, sf01)
    for kind in ("sector", "industry", "market"):
        assert first[f"etf_features_{kind}"][0] == etf.where(etf.kind == kind).count()
    assert store.read_csv_mirror("targets", R.TABLES["targets"][0]).count() == first["targets"][0]


def test_refresh_keeps_stored_prices(spark, sf01):
    shapes = _shapes(R.refresh_tables(spark, sf01))
    stored = Landing(spark, sf01).stored_prices.select(*PRICES.fieldNames())
    batch = market.watchlist_bars(spark, sf01)
    expected = stored.count() + batch.join(stored, ["ticker", "date"], "left_anti").count()
    assert shapes["prices"][0] == expected


def test_rebuild_exports_model_dataset(spark, sf01):
    shapes = _shapes(R.rebuild_tables(spark, sf01))
    assert shapes["model_dataset"] == (market.model_dataset(spark, sf01).count(), 7)
    assert shapes["prices"][0] == market.watchlist_bars(spark, sf01).count()
