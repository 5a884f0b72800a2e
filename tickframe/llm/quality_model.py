"""Quality scores from a linear model over hashed word n-grams.

Words are runs of letters and digits or runs of other visible signs, so that odd punctuation
counts as a word of its own; a word equal to the one before it is spelt as a repeat. Each word
and each pair of neighbours is hashed to a weight, and a text's score is the logistic function
of the sum of its weights over its length: a sparse dot product.

Weights are learnt with follow-the-regularised-leader updates, one labelled text after another,
which give rare n-grams large steps and keep useless ones at zero. Training reads a bounded
sample of the labelled texts as a stream in one task; scoring reads every text where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table, written

WEIGHTS = 1 << 18
MAX_TRAINING_TEXTS = 10_000
EPOCHS = 3
LEARNING_RATE, SMOOTHING, SPARSITY, SHRINKAGE = 0.3, 1.0, 1e-4, 1e-5
GOOD_FROM = 0.3

# Kinds of bytes: 0 white space, 1 letters, digits and all bytes of longer characters, 2 other signs.
KIND = np.array([0 if b <= 32 or b == 127 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
FACTOR, PAIR, REPEAT = (np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * FACTOR
    return hashes ^ hashes >> np.uint64(29)


def ngrams(data: np.ndarray, ends: np.ndarray, weights: int = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """The weight numbers of all words and pairs of words, and how many each text has.

    ``data`` holds the UTF-8 bytes of all texts one after another and ``ends`` where each ends.
    """
    kind = KIND[data]
    begins = np.diff(kind, prepend=np.uint8(0)) != 0
    begins[ends[:-1][ends[:-1] < len(data)]] = True  # no word runs on into the next text
    start = np.flatnonzero(begins)
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(len(ends), np.int64)
    # A word's hash weighs each byte by its place.
    place = np.arange(len(data)) - np.repeat(start, np.diff(start, append=len(data)))
    powers = np.cumprod(np.full(min(int(place.max()) + 1, 1 << 16), FACTOR, np.uint64), dtype=np.uint64)
    word = _mixed(np.add.reduceat((data + np.uint64(1)) * powers[place & 0xFFFF], start))
    visible = kind[start] > 0
    start, word = start[visible], word[visible]
    text = np.searchsorted(ends, start, side="right")
    beside = text[1:] == text[:-1]
    spelt = word.copy()
    spelt[1:][beside & (word[1:] == word[:-1])] = REPEAT
    pair = _mixed(spelt[:-1] * PAIR + spelt[1:])[beside]
    owner = np.concatenate([text, text[1:][beside]])
    order = np.argsort(owner, kind="stable")
    return (np.concatenate([spelt, pair])[order] % np.uint64(weights)).astype(np.int64), np.bincount(owner, minlength=len(ends))


def _texts(batch: pa.RecordBatch, column: int, rows: int = 200) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with the bytes of their texts; null texts are empty."""
    for at in range(0, batch.num_rows, rows):
        part = batch.slice(at, rows)
        texts = [t or b"" for t in part.column(column).to_pylist()]
        yield part, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


class Learner:
    """Logistic regression with follow-the-regularised-leader updates; the last weight is the constant term."""

    def __init__(self, weights: int = WEIGHTS) -> None:
        self.z, self.n = np.zeros(weights + 1), np.zeros(weights + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) <= SPARSITY, 0, (np.sign(z) * SPARSITY - z) / ((SMOOTHING + np.sqrt(self.n[at])) / LEARNING_RATE + SHRINKAGE))

    def learn(self, grams: np.ndarray, label: int) -> None:
        at, count = np.unique(grams, return_counts=True)
        at, value = np.append(at, len(self.z) - 1), np.append(count / max(1, len(grams)) ** 0.5, 1.0)
        old = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(old @ value, -30, 30))) - label) * value
        self.z[at] += slope - (np.sqrt(self.n[at] + slope**2) - np.sqrt(self.n[at])) / LEARNING_RATE * old
        self.n[at] += slope**2


def trained_weights(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_TEXTS, epochs: int = EPOCHS) -> np.ndarray:
    """Weights learnt from the texts of ``docs`` and their ``labels`` (doc_id and label: 1 good, 0 bad).

    At most ``most`` labels are used, chosen by a hash of their id, so that no other text is
    moved. Each text is read ``epochs`` times. Rows without a label are left out, and of rows
    with one doc_id only one counts. Without any example all weights are zero.
    """
    chosen = labels.where("label is not null").select("doc_id", F.col("label").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    examples = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    sample = written(examples.select("text", "label"), "training-texts")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner()
        for batch in batches:
            for part, data, ends in _texts(batch, 0):
                grams, n = ngrams(data, ends)
                for own, label in zip(np.split(grams, np.cumsum(n)[:-1]), part.column(1).to_pylist()):
                    learner.learn(own, label)
        yield pa.RecordBatch.from_arrays([pa.array([learner.weights().astype("<f4").tobytes()])], ["weights"])

    passes = sample.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    stream = passes.repartition(1).sortWithinPartitions("epoch", F.xxhash64("text", "epoch")).select("text", "label")
    found = stream.mapInArrow(fit, "weights binary").first()
    return np.frombuffer(found[0], "<f4") if found else np.zeros(WEIGHTS + 1, "<f4")


def scored(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every row: from 0 to 1, higher for better texts.

    A null text is scored like an empty one, by the constant term alone.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, ends in _texts(batch, 1):
                grams, n = ngrams(data, ends)
                total = np.diff(np.concatenate([[0], np.cumsum(weights[grams], dtype=np.float64)])[np.concatenate([[0], np.cumsum(n)])])
                score = 1 / (1 + np.exp(-np.clip(total / np.sqrt(np.maximum(1, n)) + weights[-1], -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scan, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, chosen by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, learnt from the labels of four documents in five."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    weights = trained_weights(docs, labels)
    return scored(docs, weights).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
