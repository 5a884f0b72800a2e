"""Removal of passages that an earlier document already has, byte by byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in a document with a
smaller id. A sorted array of all suffixes would show this, but it holds every position of the
corpus several times over. Equal strings are instead brought together by a sample of positions
that depends on content alone, as in string synchronising sets: each string of LENGTH bytes is
filed under its smallest hash among the short strings inside it, its anchor. Neighbouring
strings mostly share their anchor, so a whole stretch of them is one row, with a hash of the
stretch.

1. A stretch that an earlier document has as a whole is removed.
2. Where stretches with one anchor differ, as at both ends of a copied passage, the strings in
   one copy of each stretch are compared one by one.

Hashes of 64 bits stand for stretches and strings throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table, written

LENGTH = 50
ANCHOR = 24
# Starts whose strings all hold a given anchor; no stretch is longer.
REACH = LENGTH - ANCHOR + 1
# Bytes hashed at a time, which bounds the memory for a very long text.
CHUNK = 1 << 20
# Anchors only bring stretches together, so a few equal ones cost some comparisons and no bytes.
ANCHOR_BITS = 40
# One document in SAMPLE is searched for common anchors. One found COMMON times there has about
# 100,000 stretches in all.
SAMPLE, COMMON = 1000, 100

_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _rolling(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length, the hash of the string of that length at every position."""
    powers, n = {1: _BYTES[data]}, 1
    while 2 * n <= max(lengths):
        h = powers[n]
        powers[2 * n] = h[: -n] * np.uint64(pow(_BASE, n, 1 << 64)) + h[n:]
        n *= 2
    out = []
    for length in lengths:
        total, done = None, 0
        for n in sorted(powers, reverse=True):
            if length & n:
                part = powers[n][done: len(data) - length + 1 + done]
                total = part if total is None else total * np.uint64(pow(_BASE, n, 1 << 64)) + part
                done += n
        out.append(_mixed(total))
    return out


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, key, first start, number of starts) of the stretches that make up a text."""
    anchors, keys, firsts, counts = [], [], [], []
    for at in range(0, len(text) - LENGTH + 1, CHUNK):
        data = np.frombuffer(text, np.uint8, min(CHUNK + LENGTH - 1, len(text) - at), at)
        short, full = _rolling(data, ANCHOR, LENGTH)
        n = 1
        while 2 * n <= REACH:
            short = np.minimum(short[:-n], short[n:])
            n *= 2
        anchor = np.minimum(short[: len(full)], short[REACH - n: REACH - n + len(full)])
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(first, append=len(full))
        if count.max() > REACH:  # text that repeats itself at a short distance
            parts = -(-count // REACH)
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            first, ends = np.repeat(first, parts) + REACH * nth, np.repeat(first + count, parts)
            count = np.minimum(REACH, ends - first)
        anchors.append(_mixed(anchor[first]) >> np.uint64(64 - ANCHOR_BITS))
        keys.append(_mixed(full[first] * _MIX + full[first + count - 1] + count.astype(np.uint64)))
        firsts.append(first + at)
        counts.append(count)
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(anchors), np.concatenate(keys), np.concatenate(firsts), np.concatenate(counts)


def _settled(doc: np.ndarray, at: np.ndarray, *keys: np.ndarray) -> list[np.ndarray]:
    """[known, *keys] for the rows of one batch, where ``known`` rows have keys that an earlier document has too.

    Nothing more is asked of known rows, so they get keys of their own. A key found in a third of
    all documents then brings a row or so per batch to its task, and not one per document.
    """
    order = np.lexsort((doc, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    lowest = doc[order][new][np.cumsum(new) - 1]
    known = np.empty(len(order), bool)
    known[order] = doc[order] > lowest
    own = _mixed(doc.astype(np.uint64) * _MIX + at.astype(np.uint64))
    return [known, *(np.where(known, own, k).view(np.int64) for k in keys)]


def _common_anchors(docs: DataFrame) -> np.ndarray:
    """Anchors of so many stretches that one task should not get them all, found in a sample."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(stretches(text or b"")[0].view(np.int64))], ["anchor"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select("text")
    found = sample.mapInArrow(scan, "anchor long").groupBy("anchor").count().where(F.col("count") >= COMMON)
    return np.array([r.anchor for r in found.collect()], np.uint64)


def _filed(docs: DataFrame) -> DataFrame:
    """(anchor, key, doc_id, at, n, known): all stretches.

    Those with a common anchor are filed under a part of their key instead, which spreads them
    over all tasks. Equal stretches still meet there.
    """
    common = _common_anchors(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(t or b"") for t in batch.column(1).to_pylist()]
            anchor, key, at, n = (np.concatenate(c) for c in zip(*found, stretches(b"")))
            doc = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            if len(common):
                anchor = np.where(np.isin(anchor, common), key >> np.uint64(64 - ANCHOR_BITS), anchor)
            known, anchor, key = _settled(doc, at, anchor, key)
            columns = [anchor, key, doc, at.astype(np.int32), n.astype(np.int16), known]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "key", "doc_id", "at", "n", "known"])

    return docs.mapInArrow(scan, "anchor long, key long, doc_id long, at int, n short, known boolean")


def _packed(docs: DataFrame) -> DataFrame:
    """(doc_id, packed): compressed texts, which are what the joins below have to move."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = pa.array([compressor.compress(t or b"") for t in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["doc_id", "packed"])

    return docs.mapInArrow(scan, "doc_id long, packed binary")


def _strings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(string, doc_id, at, known): the hash of every LENGTH-byte string in the ``wanted`` stretches."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            hashes, starts, sizes = [], [], []
            for packed, runs in zip(batch.column(1), batch.column(2)):
                text = zstandard.decompress(packed.as_py())
                own = [i for r in runs.as_py() for i in range(r["at"], r["at"] + r["n"])]
                hashes.append(np.array([digest(text[i: i + LENGTH]) for i in own], np.uint64))
                starts.append(np.array(own, np.int32))
                sizes.append(len(own))
            if sizes:
                doc, at = np.repeat(batch.column(0).to_numpy(), sizes), np.concatenate(starts)
                known, string = _settled(doc, at, np.concatenate(hashes))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (string, doc, at, known)], ["string", "doc_id", "at", "known"])

    runs = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("runs"))
    return _packed(docs).join(runs, "doc_id").select("doc_id", "packed", "runs").mapInArrow(
        scan, "string long, doc_id long, at int, known boolean")


def repeated_starts(docs: DataFrame) -> DataFrame:
    """(doc_id, at, n): runs of starts whose LENGTH-byte strings also start in an earlier document."""
    # Stretches filed under their key have a common anchor, so others surely differ from them.
    spread = F.col("anchor") == F.shiftrightunsigned("key", 64 - ANCHOR_BITS)
    together = Window.partitionBy("anchor")
    same = Window.partitionBy("anchor", "key")
    stretch = written(
        _filed(docs)
        .withColumns({"mixed": spread | (F.min("key").over(together) != F.max("key").over(together)), "first": F.min("doc_id").over(same)})
        .select("doc_id", "at", "n", (F.col("known") | (F.col("doc_id") > F.col("first"))).alias("gone"), "mixed")
        .where("gone or mixed"),
        "repeated-stretches",
    )
    strings = _strings(docs, stretch.where("not gone"))
    single = strings.withColumn("first", F.min("doc_id").over(Window.partitionBy("string"))).where("known or doc_id > first")
    return stretch.where("gone").select("doc_id", "at", "n").union(single.select("doc_id", "at", F.lit(1).cast("short")))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans): the bytes of each text that stay, and what went.

    Texts are UTF-8; a null text is empty, and one shorter than LENGTH bytes stays whole. A cut
    may fall inside a character, so ``kept`` is binary. ``n_spans`` counts unbroken removed runs.
    Repeats inside one document stay.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    runs = written(repeated_starts(docs).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("at", "n")).alias("runs")), "removed-runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, packed, own in zip(*batch.columns):
                text = zstandard.decompress(packed.as_py())
                change = np.zeros(len(text) + 1, np.int32)
                for r in own.as_py() or ():
                    change[r["at"]] += 1
                    change[r["at"] + r["n"] + LENGTH - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id.as_py(), kept, len(text), len(text) - len(kept), spans))
            types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = _packed(docs).join(runs, F.col("doc_id") == F.col("of"), "left").select("doc_id", "packed", "runs")
    return joined.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Removed bytes and spans of every document, and the SHA-256 of what remains."""
    found = without_repeated_passages(read_table(spark, tables, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
