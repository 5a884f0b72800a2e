"""Training shards that each hold the same mixture of sources.

Rows are put in a seeded random order within their source. Row ``r`` of a source with ``n``
rows stands at the fraction ``(r + 1/2) / n``; sorted by that fraction, every source is spread
evenly over the whole sequence, and cutting it into equal stretches gives shards with equal
shares of each source. Ranks are counted in slices of the order, so neither a source with a
third of all rows nor the global order meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.ranking import numbered, slices_for
from tickframe.llm.tables import read_table, written

SHARDS = 40
SEED = 17


def _slice(fraction: Column, slices: int) -> Column:
    return F.least(F.floor(fraction * slices), F.lit(slices - 1))


def interleaved_shards(rows: DataFrame, n_shards: int = SHARDS, source: str = "source", key: str = "doc_id", seed: int = SEED) -> DataFrame:
    """Adds ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each shard) to a stored table.

    Row counts of shards differ by at most one, and so, nearly, do the rows of each source.
    The order depends on ``seed`` and ``key`` alone, so a rerun gives the same shards. Rows
    without a source form a source of their own; rows that repeat are each given a place.
    """
    shuffled = written(rows.withColumn("_order", F.xxhash64(F.lit(seed), F.col(key))), "shuffled")
    sizes = written(shuffled.groupBy(F.col(source).alias("_source")).agg(F.count("*").alias("_rows")), "source-sizes")
    n = shuffled.count()
    slices = slices_for(n)
    order = [F.col("_order"), F.col(key)]
    ranked = numbered(shuffled, [source], _slice(F.col("_order") / 2.0**64 + 0.5, slices), order, "_rank")
    spread = written(
        ranked.join(sizes, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_rows")).drop("_source", "_rows", "_rank"),
        "interleaved",
    )
    placed = numbered(spread, [], _slice(F.col("_fraction"), slices), [F.col("_fraction"), F.col(source), *order], "_at")
    # Shard s takes the places from ceil(s * n / n_shards) on.
    shard = F.expr(f"_at * {n_shards}L div {max(n, 1)}L")
    first = F.expr(f"(shard * {n}L + {n_shards - 1}L) div {n_shards}L")
    return (
        placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_at") - first)
        .drop("_order", "_fraction", "_at")
    )


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text; shards have equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleaved_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
