"""Price alerts: the same alerts however the feed is split, shuffled and restarted."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from sql_rows import assert_same_rows, duck
from tickframe.sources.tables import TableStore
from tickframe.streaming import alerts as AL
from tickframe.streaming import jobs


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_alerts_match_reference_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    want = duck(folder).execute(AL.PRICE_ALERTS_SQL)
    got = jobs.stream_price_alerts(spark, folder)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows(got, want.fetchall())


def test_batches_order_and_restarts_do_not_matter(spark, odd, tmp_path):
    table = pq.read_table(f"{odd}/bar_feed.parquet")
    table = table.take(np.random.default_rng(3).permutation(table.num_rows))
    size, feed = -(-table.num_rows // 4), str(tmp_path / "feed")
    os.makedirs(feed)
    store = TableStore(spark, str(tmp_path / "tables"))
    for run in ((0, 1), (2, 3)):
        for part in run:
            pq.write_table(table.slice(part * size, size), f"{feed}/part-{part}.parquet")
        AL.run_price_alerts(spark, feed, store, str(tmp_path / "checkpoint"), files_per_batch=1)
    assert_same_rows(AL.current_alerts(store), duck(odd).execute(AL.PRICE_ALERTS_SQL).fetchall())


def test_move_needs_twelve_closes():
    steady = [100.0, 101.0] * 6
    assert AL.newest_move(steady[1:]) is None
    assert AL.newest_move([*steady[:5], None, *steady[6:]]) is None
    assert AL.newest_move([*steady[:5], 0.0, *steady[6:]]) is None
    move, usual = AL.newest_move([*steady[:11], 0.0])
    assert move == -1.0 and usual == pytest.approx(0.01049, abs=1e-4)
