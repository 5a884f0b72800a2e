"""Reading input tables and writing intermediate ones to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.session import fresh_dir


# Whether Spark deletes the shuffle files of a query once it has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared checkpoint folder and returns it read back.

    This cuts the lineage: a lost executor costs at most the stages that follow. The
    size of the stored table is also known to the planner, which broadcasts only small ones.
    The shuffle files behind it are of no more use and are deleted.
    """
    spark = df.sparkSession
    path, before = fresh_dir(spark, name), spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
