"""Jobs that maintain the prices store: appends, merges and incremental updates.

Each job takes ``(spark, landing_root)``. The store a job writes to lives in a
fresh folder under the session's shared checkpoint folder and starts from the
landing folder's ``stored_prices`` (without ``stored_at``); the job returns the
store as it is after the write, read back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import bars as B
from tickframe.operators import incremental as INC
from tickframe.operators import indicators as I
from tickframe.schemas import OHLCV, PRICES
from tickframe.session import fresh_dir
from tickframe.sources.landing import Landing
from tickframe.sources.tables import TableStore

PRICE_KEY = ["ticker", "date"]
# Number of commits a prices refresh is split into (by ticker hash), each whole or absent.
REFRESH_SLICES = 4


def stored_rows(stored_prices: DataFrame) -> DataFrame:
    return stored_prices.select("ticker", "date", *OHLCV)


def seeded_store(spark: SparkSession, land: Landing, name: str = "prices-store") -> TableStore:
    """A new store whose prices table starts as the landed ``stored_prices``."""
    store = TableStore(spark, fresh_dir(spark, name))
    store.write_snapshot("prices", stored_rows(land.stored_prices))
    return store


def run_batch(land: Landing) -> DataFrame:
    """The run's bars: clean bars of watchlist tickers in the default range."""
    return B.watchlist_bars(land.bar_feed, land.watchlist)


def refresh_prices(store: TableStore, batch: DataFrame, slices: int = REFRESH_SLICES, max_writes: int | None = None) -> bool:
    """Appends the batch to the prices table in ``slices`` commits, skipping stored keys.

    The batch is staged once (a written table, which also cuts its lineage),
    then written slice by slice. ``max_writes`` bounds the commits of this
    call, for time-boxed runs; the return value tells whether the refresh is
    complete. Running it again from the start finishes the work: stored keys
    are skipped, so nothing is lost or doubled.
    """
    staged = store.write_snapshot("_staged_prices", batch)
    bucket = F.pmod(F.hash("ticker"), F.lit(slices))
    for done, part in enumerate(range(slices)):
        if max_writes is not None and done >= max_writes:
            return False
        store.append("prices", staged.where(bucket == part), PRICE_KEY, "skip", mirror_csv=True)
    return True


def append_prices_skip(spark: SparkSession, root: str) -> DataFrame:
    """Appends the run's bars, skipping keys already stored; returns the store."""
    land = Landing(spark, root)
    store = seeded_store(spark, land)
    store.append("prices", run_batch(land), PRICE_KEY, "skip", mirror_csv=True)
    return store.read("prices", PRICES)


def append_prices_strict(store: TableStore, land: Landing) -> DataFrame:
    """Appends the run's bars all or nothing; returns the store.

    Raises ``KeyConflictError`` and writes nothing when a key is null, repeated or stored already.
    """
    store.append("prices", run_batch(land), PRICE_KEY, "error", mirror_csv=True)
    return store.read("prices", PRICES)


def upsert_prices(spark: SparkSession, root: str) -> DataFrame:
    """Merges the run's bars: re-adjusted rows replace stored ones, new days are added."""
    land = Landing(spark, root)
    store = seeded_store(spark, land)
    return store.upsert("prices", run_batch(land), PRICE_KEY)


def resume_refresh(store: TableStore, land: Landing) -> DataFrame:
    """Runs the prices refresh from the start on a store a stopped run may have left part-way."""
    refresh_prices(store, run_batch(land))
    return store.read("prices", PRICES)


def incremental_features(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Appends the indicators of bars after each stored ticker's last day; returns what was added.

    Rows go to the table ``features`` in ``store_folder``, where keys already stored are
    skipped; without one a new store is made.
    """
    land = Landing(spark, root)
    store = TableStore(spark, store_folder or fresh_dir(spark, "incremental-features"))
    return store.append("features", INC.incremental_features(stored_rows(land.stored_prices), land.bar_feed), PRICE_KEY)


def incremental_targets(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Appends the labels that bars after each stored ticker's last day complete; returns what was added.

    Rows go to the table ``targets`` in ``store_folder``, where keys already stored are
    skipped; without one a new store is made.
    """
    land = Landing(spark, root)
    store = TableStore(spark, store_folder or fresh_dir(spark, "incremental-targets"))
    return store.append("targets", INC.incremental_targets(stored_rows(land.stored_prices), land.bar_feed), PRICE_KEY)


# Reference SQL (DuckDB dialect) over the landing tables. Incremental results are
# stated on the full stored history, which the jobs above never read whole.
_STORED = "s AS (SELECT ticker, date, open, high, low, close, volume FROM stored_prices)"
_BATCH = f"b AS ({B.WATCHLIST_BARS_SQL})"

APPEND_PRICES_SKIP_SQL = f"""
WITH {_STORED}, {_BATCH}
SELECT * FROM s UNION ALL SELECT b.* FROM b ANTI JOIN s USING (ticker, date)
"""

APPEND_PRICES_STRICT_SQL = f"""
WITH {_STORED}, {_BATCH},
bad AS (SELECT 1 FROM b SEMI JOIN s USING (ticker, date)
        UNION ALL SELECT 1 FROM b GROUP BY ticker, date HAVING count(*) > 1
        UNION ALL SELECT 1 FROM b WHERE ticker IS NULL OR date IS NULL)
SELECT * FROM s UNION ALL SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM bad)
"""

UPSERT_PRICES_SQL = f"""
WITH {_STORED}, {_BATCH}
SELECT s.* FROM s ANTI JOIN b USING (ticker, date) UNION ALL SELECT * FROM b
"""

_NEW_SERIES = f"""
{_STORED},
last AS (SELECT ticker, max(date) AS last_stored FROM s GROUP BY ticker),
nb AS (SELECT c.* FROM ({B.CLEAN_BARS_SQL}) c JOIN last USING (ticker) WHERE c.date > last.last_stored),
bars AS (SELECT * FROM s WHERE ticker IN (SELECT ticker FROM nb) UNION ALL SELECT * FROM nb)
"""

INCREMENTAL_FEATURES_SQL = f"""
WITH {_NEW_SERIES}, {I.INDICATOR_CTES}
SELECT r.ticker, r.date, ma20, ma50, bb_upper, bb_lower, bb_position, ma20_diff, momentum_5, "return",
       volatility, rsi_14, close_lag_1, close_lag_2
FROM indicator_rows r JOIN last USING (ticker) WHERE r.date > last.last_stored
"""

INCREMENTAL_TARGETS_SQL = f"""
WITH {_NEW_SERIES}, t AS (
  SELECT ticker, date, lead(date, 20) OVER w AS ahead,
         lead(close, 5) OVER w / nullif(close, 0) - 1 AS future_return_5d,
         lead(close, 20) OVER w / nullif(close, 0) - 1 AS future_return_20d
  FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT t.ticker, t.date, future_return_5d, future_return_20d,
       CAST(CASE WHEN future_return_5d > 0 THEN 1 ELSE 0 END AS INTEGER) AS target_5d,
       CAST(CASE WHEN future_return_20d > 0 THEN 1 ELSE 0 END AS INTEGER) AS target_20d
FROM t JOIN last USING (ticker)
WHERE future_return_5d IS NOT NULL AND future_return_20d IS NOT NULL AND t.ahead > last.last_stored
"""
