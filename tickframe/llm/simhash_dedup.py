"""Near-duplicate documents by SimHash.

A text's fingerprint has a bit set when more than half of its shingle hashes have it, so
texts that share most shingles differ in few bits. Fingerprints are cut into blocks: when
two of them differ in at most ``max_bits`` places, all but ``max_bits`` blocks are equal.
Each fingerprint is therefore filed under every choice of that many blocks, fingerprints
filed together are joined and the differing bits are counted.

Equal fingerprints are merged before any join, so a group of copies counts once. Blocks that
hold more than ``MAX_BLOCK`` different fingerprints are not joined pairwise: their members are
filed under values near them, where no more than 65 fingerprints meet. For two bits these are
all values one bit away. For one bit, only fingerprints with an odd number of set bits go to
their neighbours, so that just fingerprints one bit apart share a value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.components import component_labels
from tickframe.llm.tables import read_table, written

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Blocks that must agree for two fingerprints to be compared; more blocks mean fewer chance meetings.
EQUAL_BLOCKS = 3
MAX_BLOCK = 64


def simhash(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text; zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[words_per_shingle - 1:].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(first, last)), "<u8", len(last))
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k: k + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of every text as a signed 64-bit integer."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), words_per_shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scan, "doc_id long, bits long")


def _block_masks(max_bits: int) -> list[int]:
    """For each choice of EQUAL_BLOCKS among the blocks, the mask of their bits."""
    n = max_bits + EQUAL_BLOCKS
    edges = [64 * k // n for k in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, EQUAL_BLOCKS)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``max_bits`` apart, by their ``node``."""
    filed = written(prints.select("bits", "node", F.posexplode(F.array(
        *[F.col("bits").bitwiseAND(F.lit(_signed(m))) for m in _block_masks(max_bits)])).alias("choice", "block")), "blocks")
    shared = written(filed.groupBy("choice", "block").agg(F.count("*").alias("n")).where("n > 1"), "shared-blocks")
    met = filed.join(shared, ["choice", "block"])
    near = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= max_bits
    few = met.where(F.col("n") <= MAX_BLOCK).drop("n")
    pairs = few.alias("x").join(few.alias("y"), (F.col("x.choice") == F.col("y.choice")) & (F.col("x.block") == F.col("y.block"))
                                & (F.col("x.bits") < F.col("y.bits")) & near)
    crowded = met.where(F.col("n") > MAX_BLOCK).select("bits", "node").distinct()
    # Two fingerprints within two bits share a value at most one bit away from each.
    flips = F.array(*[F.lit(_signed(m)) for m in [0, *(1 << k for k in range(64))]])
    around = F.explode(F.transform(flips, lambda m: F.col("bits").bitwiseXOR(m))).alias("value")
    if max_bits == 1:
        return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).union(_one_bit_apart(crowded, around))
    meetings = (
        crowded.select("node", around)
        .groupBy("value").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
        .select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b"))
    )
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).union(meetings)


def _one_bit_apart(crowded: DataFrame, around: Column) -> DataFrame:
    """Links between fingerprints that differ in one bit; one of the two has an odd number of set bits."""
    odd = F.bit_count("bits") % 2 == 1
    neighbours = crowded.where(odd).select(F.col("node").alias("a"), around)
    return neighbours.join(crowded.where(~odd).select(F.col("node").alias("b"), F.col("bits").alias("value")), "value").select("a", "b")


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, bits, component_id) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over documents whose
    fingerprints differ in at most ``max_bits`` bits (one or two); a document without near
    copies has its own. Texts that are null or have no words share the fingerprint zero.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    prints = written(fingerprints(docs, words_per_shingle), "fingerprints")
    different = written(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "different-fingerprints")
    labels = component_labels(_links(different, max_bits))
    classes = written(
        different.join(labels, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-classes",
    )
    return prints.join(classes, "bits").select("doc_id", "bits", "component_id")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint, as 16 hex digits, and component of every document."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
