"""Summary statistics over the analysis tables.

Approximate statistics use Spark's sketch aggregates (HyperLogLog++ for
distinct counts, the Greenwald-Khanna summary behind ``percentile_approx``),
which combine partially per partition and merge after the shuffle, so no
group is ever materialised whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def label_balance(targets: DataFrame) -> DataFrame:
    """Share of up labels per ticker and horizon."""
    return targets.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.avg("target_5d").alias("up_share_5d"),
        F.avg("target_20d").alias("up_share_20d"),
    )


def approx_distinct_tickers_by_date(clean: DataFrame) -> DataFrame:
    """Estimated number of symbols with a close on each date of the clean bars."""
    with_close = F.when(F.col("close").isNotNull(), F.col("ticker"))
    return clean.groupBy("date").agg(
        F.approx_count_distinct(with_close, DISTINCT_RSD).cast("double").alias("tickers")
    )


def approx_return_quantiles(features: DataFrame) -> DataFrame:
    """Estimated 5th, 50th and 95th percentiles of the daily returns across stocks, per date."""
    q = F.percentile_approx("return", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return features.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "date", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def latest_rows(df: DataFrame, n: int = 10, key: str = "ticker", order: str = "date") -> DataFrame:
    """The ``n`` rows with the latest ``order`` values of each ``key``."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def table_shapes(outputs: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of named outputs, as one small DataFrame."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in outputs.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


LABEL_BALANCE_SQL_TEMPLATE = """
SELECT ticker, count(*) AS label_rows, avg(target_5d) AS up_share_5d, avg(target_20d) AS up_share_20d
FROM ({targets}) GROUP BY ticker
"""
