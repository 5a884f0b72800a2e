"""Alerts on unusual price moves while deliveries stream in.

A delivery is the rows of one ``fetch_id`` and ticker. Its newest bar raises an alert when its
return is far larger than the volatility of the bar before it, both taken from the delivery's
own rows. Those two values depend on the newest twelve bars only, so that is all the state kept
for a delivery, whatever its length, and rows may come in any order and in any batches.

The state lives in the query's checkpoint. Each batch appends what changed to a log, stamped
with its batch number; the newest entry of a delivery counts. A batch repeated after a stop
writes equal entries, so nothing is lost or doubled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickframe.functions.columns import nan_to_null
from tickframe.sources.tables import TableStore
from tickframe.streaming.bars import read_feed_stream

VOLATILITY_BARS = 10
UNUSUAL = 3.0
# The newest return, and the volatility of the bar before it, reach back over this many bars.
TAIL = VOLATILITY_BARS + 2

_VALUES = "day int, close double, return double, usual_move double, fetched_micros bigint"
_CHANGE_SCHEMA = f"fetch_id bigint, ticker string, {_VALUES}"
_STATE_SCHEMA = "days array<int>, closes array<double>, fetched_micros bigint, raised boolean"


def newest_move(closes: list[float | None]) -> tuple[float, float] | None:
    """Return of the last close and volatility of the bar before it; None where either is undefined."""
    if len(closes) < TAIL or any(c is None for c in closes) or 0 in closes[:-1]:
        return None
    values = np.array(closes[-TAIL:])
    returns = values[1:] / values[:-1] - 1
    return float(returns[-1]), float(returns[:-1].std(ddof=1))


def _follow_delivery(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merges new rows of a delivery into its newest bars and tells whether it raises an alert now.

    Emits a row for an alert, and one without values when a newer bar ends an earlier alert.
    """
    days, closes, fetched, raised = state.get if state.exists else ([], [], None, False)
    tail = dict(zip(days, closes))
    for rows in batches:
        newest = rows.drop_duplicates("day").nlargest(TAIL, "day")
        if not tail or newest["day"].iloc[0] > max(tail):
            fetched = int(newest["fetched_micros"].iloc[0])
        tail |= {int(d): None if math.isnan(c) else float(c) for d, c in zip(newest["day"], newest["close"])}
        tail = dict(sorted(tail.items())[-TAIL:])
    days, closes = list(tail), list(tail.values())
    move = newest_move(closes)
    alert = move is not None and abs(move[0]) > UNUSUAL * move[1]
    state.update((days, closes, fetched, alert))
    if alert or raised:
        values = (days[-1], closes[-1], *move, fetched) if alert else (None,) * 5
        row = pd.DataFrame([(*key, *values)], columns=[c.split()[0] for c in _CHANGE_SCHEMA.split(", ")])
        yield row.astype({"day": "Int32", "close": "float64", "return": "float64", "usual_move": "float64", "fetched_micros": "Int64"})


def alert_changes(stream: DataFrame) -> DataFrame:
    """Stream of alerts raised or ended, one row per delivery that changed in a batch."""
    rows = stream.select(
        "fetch_id", "ticker", F.unix_date("date").alias("day"), nan_to_null("close").alias("close"),
        F.unix_micros("fetched_at").alias("fetched_micros"),
    )
    return rows.groupBy("fetch_id", "ticker").applyInPandasWithState(
        _follow_delivery, _CHANGE_SCHEMA, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def run_price_alerts(
    spark: SparkSession, feed_path: str, store: TableStore, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Judges every delivery available now, resuming from ``checkpoint``."""

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        store.append_log("alert_log", batch.withColumn("batch", F.lit(batch_id).cast("long")))

    query = (
        alert_changes(read_feed_stream(spark, feed_path, files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(log_batch)
        .option("checkpointLocation", f"{checkpoint}/alerts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_alerts(store: TableStore) -> DataFrame:
    """The alerts that stand after the last finished batch."""
    log = store.read("alert_log", f"{_CHANGE_SCHEMA}, batch bigint")
    values = F.struct("day", "close", "return", "usual_move", "fetched_micros")
    newest = log.groupBy("fetch_id", "ticker").agg(F.max_by(values, "batch").alias("a"))
    return newest.where(F.col("a.day").isNotNull()).select(
        "fetch_id", "ticker", F.date_from_unix_date("a.day").alias("date"), "a.close", "a.return", "a.usual_move",
        F.timestamp_micros("a.fetched_micros").alias("fetched_at"),
    )


# Reference SQL (DuckDB dialect) over the landing tables.
PRICE_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT fetch_id, ticker, date, fetched_at, CASE WHEN NOT isnan(close) THEN close END AS close FROM bar_feed),
r AS (SELECT *, close / nullif(lag(close) OVER w, 0) - 1 AS "return" FROM d WINDOW w AS (PARTITION BY fetch_id, ticker ORDER BY date)),
v AS (SELECT *, CASE WHEN count("return") OVER w = 10 THEN stddev_samp("return") OVER w END AS usual_move
      FROM r WINDOW w AS (PARTITION BY fetch_id, ticker ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT fetch_id, ticker, date, close, "return", usual_move, fetched_at FROM v
QUALIFY row_number() OVER (PARTITION BY fetch_id, ticker ORDER BY date DESC) = 1 AND abs("return") > 3 * usual_move
"""
