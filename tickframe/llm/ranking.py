"""Gapless numbering of rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import written

# Rows that one task numbers at a time, on average.
ROWS_PER_SLICE = 50_000


def slices_for(n_rows: int) -> int:
    return max(1, -(-n_rows // ROWS_PER_SLICE))


def numbered(df: DataFrame, groups: list[str], slice_of: Column, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``, counting from 0 within ``groups``, which may be empty or hold nulls.

    ``slice_of`` cuts every group into slices that follow each other in the wanted order
    and are small enough for one task. Rows are numbered within their slice; the sizes of
    the earlier slices, counted with map-side sums, are added. ``df`` is read twice, so it
    should be a stored table.
    """
    sliced = df.withColumn("_slice", slice_of)
    sizes = sliced.groupBy(*groups, "_slice").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(
        sizes.select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_slice").alias("_start_slice"),
                     F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")), "slice-starts")
    inside = F.row_number().over(Window.partitionBy(*groups, "_slice").orderBy(*order))
    same = F.col("_slice").eqNullSafe(F.col("_start_slice"))
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return (
        sliced.withColumn("_inside", inside).join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_inside") - 1)
        .drop("_slice", "_inside", "_start_slice", "_start", *[f"_{g}" for g in groups])
    )
