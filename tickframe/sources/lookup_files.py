"""Reads the benchmark lookup files: semicolon-separated text with a header.

Each file maps a label (sector, industry or country name) to a symbol, one
pair per line. Rows are read with a declared two-column schema and numbered by
their line in the file, so that the first line of a repeated label can win.
The files are small and fixed in size; numbering uses a window per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOOKUP_FILE_SCHEMA = "label string, symbol string"


def read_lookup_file(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One lookup file as (kind, line_no, label, symbol); line 1 is the first data line."""
    rows = (
        spark.read.schema(LOOKUP_FILE_SCHEMA)
        .option("sep", ";")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .withColumn("_file", F.input_file_name())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    order = Window.partitionBy("_file").orderBy("_pos")
    return rows.select(
        F.lit(kind).alias("kind"),
        F.row_number().over(order).cast("int").alias("line_no"),
        "label",
        "symbol",
    )


def read_lookup_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All lookup files, one per kind, in the layout of the ``benchmark_dim`` table."""
    parts = [read_lookup_file(spark, path, kind) for kind, path in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
