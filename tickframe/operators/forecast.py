"""Forecast of each stock's return over the next two bars, and the stocks ranked by it.

One linear regression is fitted on the past rows of all stocks. Its inputs are the
indicators made comparable between stocks by dividing price differences by the close.

Scale: the fit is a single distributed pass that sums products of the few inputs. Only the
ranking, with one row per stock, goes through one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import ratio_change, series_window
from tickframe.operators.indicators import complete_indicator_rows
from tickframe.session import materialize

FORECAST_BARS = 2
# A stock without a feature row in this many days before the forecast is not current.
CURRENT_DAYS = 7
# Inputs and past returns are held within these bounds, so that a wrong price cannot steer the fit.
INPUT_BOUND = 2.0
RETURN_BOUND = 0.25
# Past prices explain little of the next move: no forecast exceeds this share of the average move.
FORECAST_SHARE = 0.5


def _within(x: Column, bound: float) -> Column:
    return F.greatest(F.least(x, F.lit(bound)), F.lit(-bound))


def _inputs() -> dict[str, Column]:
    close = F.col("close")
    raw = {
        "in_return": F.col("return"),
        "in_momentum": F.try_divide(F.col("momentum_5"), close),
        "in_ma20": F.try_divide(F.col("ma20_diff"), close),
        "in_ma50": F.try_divide(close - F.col("ma50"), close),
        "in_band": F.col("bb_position"),
        "in_volatility": F.col("volatility"),
        "in_rsi": F.col("rsi_14") / F.lit(100.0),
    }
    return {name: F.coalesce(_within(x, INPUT_BOUND), F.lit(0.0)) for name, x in raw.items()}


def growth_forecast(bars: DataFrame, end: dt.date) -> DataFrame:
    """Current stocks by forecast return, highest first; only bars dated before ``end`` are used.

    Without any past return to learn from, every forecast is zero.
    """
    ahead = ratio_change(F.lead("close", FORECAST_BARS).over(series_window("ticker")), F.col("close"))
    rows = complete_indicator_rows(bars.where(F.col("date") < F.lit(end)).withColumn("ahead", ahead))
    inputs = _inputs()
    rows = materialize(rows.select("ticker", "date", "close", "ahead", *[x.alias(name) for name, x in inputs.items()]))
    rows = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(rows)

    newest = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("date").desc()))
    current = rows.withColumn("_newest", newest).where(
        (F.col("_newest") == 1) & (F.col("date") >= F.lit(end - dt.timedelta(days=CURRENT_DAYS)))
    )
    past = rows.where(F.col("ahead").isNotNull())
    move = past.agg(F.avg(F.abs("ahead"))).first()[0]
    if move is None:
        forecast = current.withColumn("forecast_return", F.lit(0.0))
    else:
        learn = past.withColumn("label", _within(F.col("ahead"), RETURN_BOUND))
        model = LinearRegression(solver="normal", regParam=0.01).fit(learn)
        forecast = model.transform(current).withColumn("forecast_return", _within(F.col("prediction"), FORECAST_SHARE * move))
    order = Window.orderBy(F.col("forecast_return").desc(), "ticker")
    return forecast.select(
        F.row_number().over(order).alias("growth_rank"), "ticker", "date", "close", "forecast_return",
        (F.col("close") * (F.lit(1.0) + F.col("forecast_return"))).alias("forecast_close"),
    )
