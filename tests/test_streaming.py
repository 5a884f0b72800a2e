"""Streaming jobs end equal to the batch results, however the feed is split and restarted."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from sql_rows import assert_same_rows, duck
from tickframe.operators.bars import CLEAN_BARS_SQL
from tickframe.plans import market
from tickframe.schemas import FEATURES, TARGETS, versioned
from tickframe.sources.landing import Landing
from tickframe.streaming import bars as SB
from tickframe.streaming import jobs as SJ


def _split_feed(folder: str, out: str, parts: int, shuffle: bool) -> list[str]:
    """Writes the feed as ``parts`` files: landing order, or rows shuffled across files."""
    table = pq.read_table(f"{folder}/bar_feed.parquet")
    if shuffle:
        import numpy as np

        table = table.take(np.random.default_rng(7).permutation(table.num_rows))
    size = -(-table.num_rows // parts)
    os.makedirs(out, exist_ok=True)
    paths = []
    for i in range(parts):
        path = f"{out}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("shuffle,compact_every", [(False, 20), (True, 20), (True, 2)])
def test_stream_survives_restart_and_matches_batch(spark, odd, tmp_path, shuffle, compact_every):
    staging = str(tmp_path / "staging")
    feed_dir = str(tmp_path / "feed")
    paths = _split_feed(odd, staging, 5, shuffle)
    os.makedirs(feed_dir)
    watchlist = Landing(spark, odd).watchlist
    folder = str(tmp_path / "stream")
    # First run sees three files, one per batch; then the job stops.
    for p in paths[:3]:
        os.rename(p, f"{feed_dir}/{os.path.basename(p)}")
    SJ.run_prices_stream(spark, feed_dir, folder, watchlist, files_per_batch=1, compact_every=compact_every)
    # More deliveries land; the restarted job resumes where it stopped.
    for p in paths[3:]:
        os.rename(p, f"{feed_dir}/{os.path.basename(p)}")
    state = SJ.run_prices_stream(spark, feed_dir, folder, watchlist, files_per_batch=1, compact_every=compact_every)
    con = duck(odd)
    assert_same_rows(SB.current_prices(state.store), con.execute(CLEAN_BARS_SQL).fetchall())
    feats = state.derived_rows("features", versioned(FEATURES))
    assert_same_rows(feats, con.execute(market.PRICE_FEATURES_SQL).fetchall())
    targets = state.derived_rows("targets", versioned(TARGETS))
    assert_same_rows(targets, con.execute(market.FORWARD_TARGETS_SQL).fetchall())


def test_latest_bars_stream(spark, odd, tmp_path):
    feed_dir = str(tmp_path / "feed")
    _split_feed(odd, feed_dir, 4, shuffle=True)
    store_dir = str(tmp_path / "latest")
    from tickframe.sources.tables import TableStore

    store = TableStore(spark, f"{store_dir}/tables")
    SB.run_latest_bars(spark, feed_dir, store, f"{store_dir}/checkpoint", files_per_batch=1)
    want = duck(odd).execute(SJ.latest_bars_sql(CLEAN_BARS_SQL)).fetchall()
    assert_same_rows(SB.current_latest_bars(store), want)


def test_registered_stream_jobs_on_landing_folder(spark, odd):
    con = duck(odd)
    assert_same_rows(SJ.stream_clean_prices(spark, odd), con.execute(CLEAN_BARS_SQL).fetchall())
    assert_same_rows(SJ.stream_latest_bars(spark, odd), con.execute(SJ.latest_bars_sql(CLEAN_BARS_SQL)).fetchall())
