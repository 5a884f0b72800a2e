"""Streaming jobs over a landing folder: each takes ``(spark, landing_root)``.

Each call runs its query over every delivery available now (``availableNow``
trigger) with its checkpoint and tables in a fresh folder under the session's
shared checkpoint folder, and returns the maintained table as it stands at the
end, read back from Parquet. ``run_*`` functions take an explicit folder so a
scheduler can restart the same query and resume it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.incremental import FEATURE_HISTORY, LABEL_HISTORY
from tickframe.operators.indicators import forward_targets, price_features
from tickframe.schemas import FEATURES, TARGETS, versioned
from tickframe.session import fresh_dir
from tickframe.sources.landing import Landing, landing_path
from tickframe.sources.tables import TableStore
from tickframe.streaming import alerts as AL
from tickframe.streaming import bars as SB


def feed_stream_path(root: str) -> str:
    """File-stream path of a landing folder's bar feed (a file or a folder of files)."""
    # A file stream takes a single file only as a pattern; this one matches that name alone.
    return landing_path(root, "{bar_feed}")


def bar_stream_state(
    spark: SparkSession, folder: str, watchlist: DataFrame | None = None, compact_every: int = 20
) -> SB.BarStreamState:
    state = SB.BarStreamState(TableStore(spark, f"{folder}/tables"), watchlist, compact_every=compact_every)
    if watchlist is not None:
        state.derive("features", price_features, FEATURE_HISTORY, versioned(FEATURES))
        state.derive("targets", forward_targets, LABEL_HISTORY, versioned(TARGETS), relabel_history=True)
    return state


def run_prices_stream(spark: SparkSession, feed_path: str, folder: str,
                      watchlist: DataFrame | None = None, files_per_batch: int | None = None,
                      compact_every: int = 20) -> SB.BarStreamState:
    """Runs (or resumes) the price stream kept in ``folder``; returns its state tables."""
    state = bar_stream_state(spark, folder, watchlist, compact_every)
    SB.run_bar_stream(spark, feed_path, state, f"{folder}/checkpoint", files_per_batch)
    return state


def stream_clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """The prices table kept current from the streamed bar feed."""
    state = run_prices_stream(spark, feed_stream_path(root), fresh_dir(spark, "stream-prices"))
    return SB.current_prices(state.store)


def stream_price_features(spark: SparkSession, root: str) -> DataFrame:
    """The indicator table kept current from the streamed bar feed."""
    watchlist = Landing(spark, root).watchlist
    state = run_prices_stream(spark, feed_stream_path(root), fresh_dir(spark, "stream-features"), watchlist)
    return state.derived_rows("features", versioned(FEATURES))


def stream_forward_targets(spark: SparkSession, root: str) -> DataFrame:
    """Forward returns and labels kept current from the streamed bar feed."""
    watchlist = Landing(spark, root).watchlist
    state = run_prices_stream(spark, feed_stream_path(root), fresh_dir(spark, "stream-targets"), watchlist)
    return state.derived_rows("targets", versioned(TARGETS))


def stream_latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """The most recent bar of every symbol, kept current from the streamed bar feed."""
    folder = fresh_dir(spark, "stream-latest")
    store = TableStore(spark, f"{folder}/tables")
    SB.run_latest_bars(spark, feed_stream_path(root), store, f"{folder}/checkpoint")
    return SB.current_latest_bars(store)


def stream_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose newest bar moved far more than usual, found while the bar feed streams in."""
    folder = fresh_dir(spark, "stream-alerts")
    store = TableStore(spark, f"{folder}/tables")
    AL.run_price_alerts(spark, feed_stream_path(root), store, f"{folder}/checkpoint")
    return AL.current_alerts(store)


# Reference SQL (DuckDB dialect): the final state of each stream equals the batch
# result, so the batch reference SQL applies; the latest bar per symbol is stated here.
def latest_bars_sql(clean_bars_sql: str) -> str:
    return f"""
SELECT ticker, date, open, high, low, close, volume FROM ({clean_bars_sql})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
"""
