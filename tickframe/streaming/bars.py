"""Keep the prices, indicators, labels and latest bars current while deliveries stream in.

Deliveries arrive in landing order, in batches of any size, including rows
dated years before rows already seen; no row is dropped for its age, so there
is no watermark. Each micro-batch is handled in ``foreachBatch``:

* the batch is reduced to the latest delivery per (ticker, date) and appended
  to a price change log. The current prices are the change log reduced again
  by latest delivery; that reduction is idempotent and order-free, so a batch
  replayed after a restart changes nothing;
* each symbol the batch touched has its indicators (or labels) recomputed
  from its earliest changed date on, reading only the earlier rows a window
  can reach, and written as a new version with a coverage marker; a row is
  current when its version is the newest marker covering its date, so a row
  that stops being complete disappears and the work per batch follows the
  change, not the symbol's history;
* the latest bar per symbol is a streaming aggregation whose state holds one
  row per symbol (Spark's fault-tolerant state store), emitted in update mode.

Progress lives in the query's checkpoint folder: a restarted query resumes at
the first unfinished batch. Every ``compact_every`` batches each log is
rewritten as a snapshot of its current rows so reads stay proportional to the
table, not to the history of deliveries.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import nan_to_null, trim_space
from tickframe.operators.bars import DEFAULT_END, DEFAULT_START, in_date_range, requested_symbols
from tickframe.schemas import BAR_FEED, OHLCV
from tickframe.sources.tables import TableStore

DELIVERY = ["fetched_at", "fetch_id"]
LOG_SCHEMA = (
    "ticker string, date date, fetched_at timestamp, fetch_id bigint, "
    + ", ".join(f"{c} double" for c in OHLCV)
)


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The bar feed as a file stream with its declared schema."""
    reader = spark.readStream.schema(BAR_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _batch_latest(batch: DataFrame) -> DataFrame:
    """Latest delivery per (ticker, date) within one batch, with its delivery stamp."""
    landed = batch.select(
        trim_space("ticker").alias("ticker"), "date", *DELIVERY, *[nan_to_null(c).alias(c) for c in OHLCV]
    )
    latest = F.max(F.struct(*DELIVERY, *OHLCV))
    return landed.groupBy("ticker", "date").agg(latest.alias("b")).select(
        "ticker", "date", *[F.col(f"b.{c}").alias(c) for c in DELIVERY + OHLCV]
    )


def _current_log(store: TableStore, symbols: DataFrame | None = None) -> DataFrame:
    """The change log, of ``symbols`` if given, reduced to the latest delivery per (ticker, date), stamp kept."""
    log = store.read("price_log", LOG_SCHEMA)
    if symbols is not None:
        log = log.join(symbols.select("ticker"), "ticker", "left_semi")
    latest = F.max(F.struct(*DELIVERY, *OHLCV))
    return log.groupBy("ticker", "date").agg(latest.alias("b")).select(
        "ticker", "date", *[F.col(f"b.{c}").alias(c) for c in DELIVERY + OHLCV]
    )


def current_prices(store: TableStore) -> DataFrame:
    """The prices as of the last finished batch: latest delivery per (ticker, date)."""
    return _current_log(store).select("ticker", "date", *OHLCV)


class BarStreamState:
    """The tables a bar stream maintains inside one store folder.

    A derived table (indicators, labels) is kept as versioned rows plus
    coverage markers ``(ticker, from_date, version)``: a recomputation of a
    symbol from ``from_date`` on writes its rows and one marker, and a row is
    current when its version is the newest marker covering its date. A batch
    therefore recomputes each symbol only from its earliest changed date,
    with ``history`` earlier rows for the windows to reach back (49 for the
    indicators; for labels the 20 earlier rows whose look-ahead may reach a
    changed bar are recomputed too).
    """

    def __init__(self, store: TableStore, watchlist: DataFrame | None = None,
                 start=DEFAULT_START, end=DEFAULT_END, compact_every: int = 20):
        self.store = store
        self.watchlist = watchlist
        self.start, self.end = start, end
        self.compact_every = compact_every
        self.derived: dict = {}
        self._schemas: dict = {}

    def derive(
        self, table: str, compute, history: int, schema=None, relabel_history: bool = False
    ) -> "BarStreamState":
        """Keeps ``compute(bars)`` current as table ``table``.

        ``history`` is how many rows before a change the computation reads;
        with ``relabel_history`` those rows' own results are rewritten as well
        (look-ahead values such as forward returns).
        """
        self.derived[table] = (compute, history, relabel_history)
        if schema is not None:
            self._schemas[table] = schema
        return self

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        latest = _batch_latest(batch)
        self.store.append_log("price_log", latest)
        if self.derived:
            changed = latest.groupBy("ticker").agg(F.min("date").alias("changed_from"))
            if self.watchlist is not None:
                changed = changed.join(requested_symbols(self.watchlist), "ticker", "left_semi")
            changed = self.store.write_snapshot("_changed", changed)
            prices = _current_log(self.store, changed).select("ticker", "date", *OHLCV)
            prices = in_date_range(prices, self.start, self.end)
            series = prices.join(changed, "ticker")
            version = time.time_ns()
            for table, (compute, history, relabel) in self.derived.items():
                rows, markers = _recompute(series, compute, history, relabel)
                self.store.append_log(table, rows.withColumn("version", F.lit(version)))
                self.store.append_log(f"{table}_markers", markers.withColumn("version", F.lit(version)))
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def compact(self) -> None:
        """Rewrites each log as a snapshot of what still counts in it.

        Rows and markers keep their versions. Each snapshot therefore reads like the log it
        replaces, whether or not the others were written before a stop.
        """
        self.store.write_snapshot("price_log", _current_log(self.store))
        for table in self.derived:
            schema = self._schemas.get(table)
            if schema is not None:
                self.store.write_snapshot(table, self._current_rows(table, schema))
                self.store.write_snapshot(f"{table}_markers", self._current_markers(table))

    def _current_markers(self, table: str) -> DataFrame:
        """Markers that no newer marker from the same or an earlier date covers."""
        before = Window.partitionBy("ticker").orderBy("from_date", F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
        marks = self.store.read(f"{table}_markers", MARKER_SCHEMA)
        newest = marks.withColumn("_newest", F.max("version").over(before))
        return newest.where(F.col("_newest").isNull() | (F.col("version") > F.col("_newest"))).drop("_newest")

    def _current_rows(self, table: str, schema) -> DataFrame:
        rows = self.store.read(table, schema).withColumn("_kind", F.lit(1))
        marks = self.store.read(f"{table}_markers", MARKER_SCHEMA).select(
            "ticker", F.col("from_date").alias("date"), F.col("version").alias("_cover"), F.lit(0).alias("_kind")
        )
        events = marks.unionByName(rows, allowMissingColumns=True)
        w = Window.partitionBy("ticker").orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, 0)
        covered = events.withColumn("_newest", F.max("_cover").over(w))
        current = covered.where((F.col("_kind") == 1) & (F.col("version") == F.col("_newest")))
        return current.drop("_kind", "_cover", "_newest")

    def derived_rows(self, table: str, schema) -> DataFrame:
        """Current rows: those whose version is the newest marker covering their date."""
        return self._current_rows(table, schema).drop("version")


MARKER_SCHEMA = "ticker string, from_date date, version bigint"


def _recompute(series: DataFrame, compute, history: int, relabel: bool) -> tuple[DataFrame, DataFrame]:
    """Rows of ``compute`` from each symbol's changed date, and their coverage markers.

    ``series`` holds the current bars of changed symbols with ``changed_from``.
    Only the ``history`` rows before the change and the rows after it are read.
    """
    after = series.where(F.col("date") >= F.col("changed_from"))
    back = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    before = (
        series.where(F.col("date") < F.col("changed_from"))
        .withColumn("_k", F.row_number().over(back))
        .where(F.col("_k") <= history)
        .drop("_k")
    )
    window_rows = before.unionByName(after)
    if relabel:
        cover = window_rows.groupBy("ticker").agg(
            F.least(F.min("date"), F.first("changed_from")).alias("from_date")
        )
    else:
        cover = series.select("ticker", F.col("changed_from").alias("from_date")).distinct()
    computed = compute(window_rows.drop("changed_from")).join(cover, "ticker")
    rows = computed.where(F.col("date") >= F.col("from_date")).drop("from_date")
    return rows, cover


def run_bar_stream(
    spark: SparkSession,
    feed_path: str,
    state: BarStreamState,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Processes every delivery available now, resuming from ``checkpoint``."""
    stream = read_feed_stream(spark, feed_path, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(state.apply_batch)
        .option("checkpointLocation", f"{checkpoint}/prices")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_bar_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per symbol, the latest delivery of its latest date."""
    landed = stream.select(
        trim_space("ticker").alias("ticker"), "date", *DELIVERY, *[nan_to_null(c).alias(c) for c in OHLCV]
    )
    latest = F.max(F.struct("date", *DELIVERY, *OHLCV))
    return landed.groupBy("ticker").agg(latest.alias("b")).select(
        "ticker", *[F.col(f"b.{c}").alias(c) for c in ["date", *DELIVERY, *OHLCV]]
    )


def run_latest_bars(spark: SparkSession, feed_path: str, store: TableStore, checkpoint: str,
                    files_per_batch: int | None = None) -> None:
    """Keeps a change log of each symbol's latest bar, one update row per touched symbol."""
    updates = latest_bar_stream(read_feed_stream(spark, feed_path, files_per_batch))
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, _: store.append_log("latest_log", df))
        .option("checkpointLocation", f"{checkpoint}/latest")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_latest_bars(store: TableStore) -> DataFrame:
    log = store.read("latest_log", LOG_SCHEMA)
    latest = F.max(F.struct("date", *DELIVERY, *OHLCV))
    return log.groupBy("ticker").agg(latest.alias("b")).select(
        "ticker", *[F.col(f"b.{c}").alias(c) for c in ["date", *OHLCV]]
    )

