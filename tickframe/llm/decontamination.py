"""Search for benchmark items inside training documents.

An item counts as leaked into a document that holds at least ``threshold`` of its distinct
five-word shingles. Documents are far longer than items, so equal-length MinHash signatures
of both would hardly ever agree. The search is one-sided instead: of each item only the
smallest shingle hashes are kept, and documents are probed with all their shingles. Items
are partitioned by size; a partition keeps as many minima as its largest item may lack
shingles, plus one, so that every document with enough of the item hits at least one of
them. Hits are then verified on the exact shingles.

Items go to the tasks in blocks of bounded size, each a further pass over the documents.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table, written

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Characters of benchmark text that a task holds at a time.
BLOCK_CHARS = 20_000_000
# Odd multipliers that mix the word numbers of a shingle into one code.
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)

_WORD = re.compile(r"\w+")


def words_in(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and underscores."""
    return _WORD.findall((text or "").lower())


class ItemIndex:
    """Shingles of a block of items, with the minima by which they are found."""

    def __init__(self, items: list[tuple[int, str | None]], threshold: float) -> None:
        self.threshold = threshold
        self.numbers: dict[str, int] = {}
        self.shingles: dict[int, tuple[int, set[tuple[int, ...]]]] = {}
        partitions: dict[tuple[int, int], list[int]] = defaultdict(list)
        for k, (_, text) in enumerate(items):
            if not (words := words_in(text)):
                continue
            width = min(SHINGLE_WORDS, len(words))
            numbers = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            own = set(zip(*(numbers[i:] for i in range(width))))
            self.shingles[k] = width, own
            partitions[width, len(own).bit_length()].append(k)
        self.minima: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for (width, _), members in partitions.items():
            largest = max(len(self.shingles[k][1]) for k in members)
            kept = largest - math.ceil(threshold * largest - 1e-9) + 1
            for k in members:
                by_hash = sorted(self.shingles[k][1], key=lambda s: xxhash.xxh64_intdigest(repr(s)))
                for shingle in by_hash[:kept]:
                    self.minima[width][self._codes(np.array(shingle, np.uint64), width)[0].item()].append(k)
        self.probes = {w: np.array(sorted(m), np.uint64) for w, m in self.minima.items()}
        self.minima = {w: dict(m) for w, m in self.minima.items()}

    @staticmethod
    def _codes(numbers: np.ndarray, width: int) -> np.ndarray:
        n = len(numbers) - width + 1
        return sum(numbers[i: i + n] * MIXERS[i] for i in range(width)) if n > 0 else np.empty(0, np.uint64)

    def found_in(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """(item, shared shingles, item shingles) for each item that the text holds."""
        words = words_in(text)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        for width, probes in self.probes.items():
            codes = self._codes(numbers, width)
            if not len(hits := codes[np.isin(codes, probes)]):
                continue
            present = set(zip(*(numbers[i:].tolist() for i in range(width))))
            for k in sorted({k for code in set(hits.tolist()) for k in self.minima[width][code]}):
                own = self.shingles[k][1]
                if (shared := len(own & present)) >= self.threshold * len(own) - 1e-9:
                    yield k, shared, len(own)


def benchmark_hits(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, item_id, shared, shingles, containment) for every leaked item.

    Items of fewer than five words are one shingle of all their words. Null texts and items
    without words never match. An item listed twice is reported twice.
    """
    items = items.select(F.col("item_id").cast("long"), "text")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // BLOCK_CHARS))
    schema = "doc_id long, item_id long, shared long, shingles long, containment double"
    found = []
    for block in range(blocks):
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        index = docs.sparkSession.sparkContext.broadcast((own, threshold))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            own, threshold = index.value
            search = ItemIndex(own, threshold)
            for batch in batches:
                rows = [
                    (doc_id.as_py(), own[k][0], shared, size, shared / size)
                    for doc_id, text in zip(*batch.columns) for k, shared, size in search.found_in(text.as_py())
                ]
                types = [pa.int64()] * 4 + [pa.float64()]
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "shared", "shingles", "containment"])

        found.append(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema))
    return reduce(DataFrame.union, found)


def without_benchmark_text(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = written(benchmark_hits(docs, items, threshold).select(F.col("doc_id").alias("_leaked")).distinct(), "leaked")
    return docs.join(leaked, docs["doc_id"] == leaked["_leaked"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return benchmark_hits(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
