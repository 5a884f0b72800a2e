"""Direction classifiers for the 5-bar label, trained with Spark ML.

``direction_model`` fits a logistic regression on the model table (price,
volume and fundamentals) with a chronological split: rows before
``split_date`` train, later rows are scored. ``walk_forward`` refits the
classifier once per period on the training table's indicator rows dated
before the period and scores the period. Both train only on rows whose label was
complete before the scored rows begin, so no score sees its own future.

Training and scoring are distributed Spark ML jobs; the driver only loops over
the handful of periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.schemas import INDICATORS
from tickframe.session import fresh_dir, materialize

DEFAULT_SPLIT = dt.date(2023, 1, 1)
# Rows whose labels could reach into the scored period are held out of training.
LABEL_BARS = 5


def _model_inputs(model_rows: DataFrame) -> DataFrame:
    """Numeric inputs of the model table; missing fundamentals become 0 with a flag."""
    return model_rows.select(
        "ticker",
        "date",
        "target_5d",
        F.log1p(F.greatest(F.col("close"), F.lit(0.0))).alias("log_close"),
        F.log1p(F.greatest(F.coalesce(F.col("volume"), F.lit(0.0)), F.lit(0.0))).alias("log_volume"),
        F.log1p(F.greatest(F.coalesce(F.col("market_cap"), F.lit(0.0)), F.lit(0.0))).alias("log_market_cap"),
        F.coalesce(F.col("pe_ratio"), F.lit(0.0)).alias("pe_ratio"),
        F.col("pe_ratio").isNull().cast("double").alias("pe_missing"),
    )


def _classifier(inputs: list[str]) -> Pipeline:
    assembler = VectorAssembler(inputCols=inputs, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    classifier = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, classifier])


def _fitted(train: DataFrame, inputs: list[str]) -> PipelineModel:
    """A classifier fitted on ``train``, written to the checkpoint folder and read back.

    A freshly fitted one keeps a training summary with the session in it, and that can't be
    sent to tasks once the session has observed a DataFrame.
    """
    folder = fresh_dir(train.sparkSession, "direction-model")
    _classifier(inputs).fit(train).save(folder)
    return PipelineModel.load(folder)


def _scored(predictions: DataFrame, extra: list[str]) -> DataFrame:
    return predictions.select(
        "ticker",
        "date",
        *extra,
        "target_5d",
        vector_to_array("probability")[1].alias("probability_up"),
        F.col("prediction").cast("int").alias("predicted_5d"),
    )


def _with_label_day(rows: DataFrame) -> DataFrame:
    """Adds ``label_day``, the day of the bar that completed the row's 5-bar label; null when unknown."""
    days = rows.select("ticker", "date").distinct()
    ahead = F.lead("date", LABEL_BARS).over(Window.partitionBy("ticker").orderBy("date"))
    return rows.join(days.withColumn("label_day", ahead), ["ticker", "date"], "left")


def _fit_and_score(rows: DataFrame, inputs: list[str], start: dt.date, end: dt.date | None, extra: list[str]) -> DataFrame:
    """Scores every row dated from ``start`` to before ``end`` with a model of labels complete before ``start``.

    Rows with a missing input, and all rows when there is nothing to learn from, get null scores.
    """
    complete = F.lit(True)
    for name in inputs:
        complete = complete & F.col(name).isNotNull()
    wanted = rows.where(F.col("date") >= F.lit(start))
    if end is not None:
        wanted = wanted.where(F.col("date") < F.lit(end))
    train = rows.where((F.col("label_day") < F.lit(start)) & F.col("label").isNotNull() & complete)
    unscored = ["ticker", "date", *extra, "target_5d", F.lit(None).cast("double").alias("probability_up"),
                F.lit(None).cast("int").alias("predicted_5d")]
    if train.isEmpty():
        return wanted.select(*unscored)
    return _scored(_fitted(train, inputs).transform(wanted.where(complete)), extra).unionByName(wanted.where(~complete).select(*unscored))


def direction_model(model_rows: DataFrame, split_date: dt.date = DEFAULT_SPLIT) -> DataFrame:
    """Scores rows dated on or after ``split_date`` with a model fitted on labels known before it."""
    rows = _with_label_day(_model_inputs(model_rows).withColumn("label", F.col("target_5d").cast("double")))
    inputs = ["log_close", "log_volume", "log_market_cap", "pe_ratio", "pe_missing"]
    return _fit_and_score(materialize(rows), inputs, split_date, None, [])


def periods(first: dt.date, last: dt.date, months: int = 6) -> list[tuple[dt.date, dt.date]]:
    """Consecutive ``[start, end)`` periods of ``months`` months from the month of ``first`` past ``last``."""
    out = []
    start = dt.date(first.year, first.month, 1)
    while start <= last:
        month = start.month - 1 + months
        end = dt.date(start.year + month // 12, month % 12 + 1, 1)
        out.append((start, end))
        start = end
    return out


def walk_forward(training_rows: DataFrame, period_list: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Refits per period on labels known before it and scores all labelled rows of the period."""
    rows = _with_label_day(training_rows.select("ticker", "date", "target_5d", *[F.col(c) for c in INDICATORS]))
    rows = materialize(rows.where(F.col("target_5d").isNotNull()).withColumn("label", F.col("target_5d").cast("double")))
    out = None
    for start, end in period_list:
        scored = _fit_and_score(rows.withColumn("period_start", F.lit(start)), list(INDICATORS), start, end, ["period_start"])
        out = scored if out is None else out.unionByName(scored)
    if out is None:
        return training_rows.sparkSession.createDataFrame(
            [], "ticker string, date date, period_start date, target_5d int, probability_up double, predicted_5d int"
        )
    return out
