"""The two machine-learning datasets, written as CSV for their users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.plans import market
from tickframe.plans.refresh import write_dataset_csv
from tickframe.session import fresh_dir, materialize


def _exported(dataset: DataFrame, out: str | None, name: str) -> DataFrame:
    """Writes a dataset under ``out``, or under a new folder, and returns its rows in the same order."""
    stored = materialize(dataset)
    write_dataset_csv(stored, out or fresh_dir(dataset.sparkSession, name))
    return stored


def training_dataset_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The training dataset, written as CSV with a header; a new version replaces the one before."""
    return _exported(market.training_dataset(spark, root), out, "training-dataset")


def model_dataset_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The model dataset, written as CSV with a header; a new version replaces the one before."""
    return _exported(market.model_dataset(spark, root), out, "model-dataset")
