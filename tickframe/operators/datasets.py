"""Machine-learning datasets: the training table and the model table.

Both start from the same watchlist bars. Indicators and forward labels are
computed in a single window pass over those bars (one exchange by ticker and
one sort), rather than as two tables joined back on (ticker, date).

The training table keeps every complete feature row and left-joins the
fundamentals snapshot of exactly that date and the macro values of that date;
most of those cells are null by design, since snapshots fall on run days and
monthly values on the first of the month. The model table pairs each labelled
bar with every snapshot of its ticker, whatever the snapshot's date: a known
look-ahead kept on purpose so that results match the established dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import all_present, ratio_change, series_window, up_label
from tickframe.operators.indicators import complete_indicator_rows
from tickframe.schemas import INDICATORS

TARGET_COLUMNS = ["future_return_5d", "future_return_20d", "target_5d", "target_20d"]

TRAINING_COLUMNS = [
    "ticker", "date", *INDICATORS, "market_cap", "pe_ratio", "inflation", "interest_rate", "vix",
    *TARGET_COLUMNS,
]

MODEL_COLUMNS = ["ticker", "date", "close", "volume", "market_cap", "pe_ratio", "target_5d"]


def _with_forward_returns(bars: DataFrame) -> DataFrame:
    w = series_window("ticker")
    close = F.col("close")
    return bars.withColumns(
        {
            "_r5": ratio_change(F.lead(close, 5).over(w), close),
            "_r20": ratio_change(F.lead(close, 20).over(w), close),
        }
    )


def _labels(labelled: Column) -> dict:
    return {
        "future_return_5d": F.when(labelled, F.col("_r5")),
        "future_return_20d": F.when(labelled, F.col("_r20")),
        "target_5d": F.when(labelled, up_label(F.col("_r5"))),
        "target_20d": F.when(labelled, up_label(F.col("_r20"))),
    }


def features_with_labels(bars: DataFrame) -> DataFrame:
    """Complete feature rows with their forward labels, null where a row is unlabelled."""
    rows = complete_indicator_rows(_with_forward_returns(bars))
    return rows.withColumns(_labels(all_present("_r5", "_r20"))).select(
        "ticker", "date", *INDICATORS, *TARGET_COLUMNS
    )


def training_dataset(bars: DataFrame, fundamentals: DataFrame, macro: DataFrame) -> DataFrame:
    """Indicators, same-day fundamentals, same-day macro values and labels, sorted."""
    rows = features_with_labels(bars)
    with_fund = rows.join(fundamentals.select("ticker", "date", "market_cap", "pe_ratio"), ["ticker", "date"], "left")
    # The macro table has one row per calendar date, a bound that does not grow with the feed.
    with_macro = with_fund.join(F.broadcast(macro), "date", "left")
    return with_macro.select(*TRAINING_COLUMNS).orderBy("ticker", "date")


def model_dataset(bars: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Each labelled bar once per fundamentals snapshot of its ticker (unsorted)."""
    labelled = (
        _with_forward_returns(bars)
        .where(all_present("_r5", "_r20"))
        .select("ticker", "date", "close", "volume", up_label(F.col("_r5")).alias("target_5d"))
    )
    snaps = fundamentals.select("ticker", "market_cap", "pe_ratio")
    return labelled.join(snaps, "ticker").select(*MODEL_COLUMNS)


def preview(df: DataFrame, n: int = 5, order=("ticker", "date")) -> DataFrame:
    """The first ``n`` rows in ``order``; ``n = 0`` returns the columns alone."""
    return df.orderBy(*order).limit(n)
