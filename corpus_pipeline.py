"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, as a stored table, and returns
the documents it keeps; the last one returns packed token pieces. Run with
``run(spark, tables)`` over a folder that holds ``documents`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import decontamination, line_dedup, packing, quality_rules, simhash_dedup
from tickframe.llm.tables import read_table, written


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.good_documents(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that an earlier document has; those left without words go."""
    kept = line_dedup.drop_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    found = simhash_dedup.near_duplicates(docs)
    others = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(written(others, "near-copies"), F.col("doc_id") == F.col("_copy"), "left_anti")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark_text(docs, read_table(spark, tables, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces with their sequence and offset."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicate documents", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``; what each keeps is stored and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
