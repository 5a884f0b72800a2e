"""Compression of embedding vectors to short codes with a trained codebook for each part.

Vectors become integers and are cut into equal parts; a code names, part by part, the nearest
entry of that part's codebook. Codebooks are trained by Lloyd rounds over all vectors, each a
Spark job that returns only a sum and a count for every entry.

A round is a dual-tree search. Vectors are stored once in chunks, and each chunk keeps a tree
over its points for every part, with the box and the sum of every node. The entries get a tree
as well. Distance bounds between pairs of nodes rule out entries for whole nodes; a node left
with one entry adds its stored sum, and the points of leaves that stay uncertain are compared
with their last candidates. All of this is integer arithmetic, so results do not depend on how
the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.llm.tables import read_table, written

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
CHUNK = 4096
LEAF = 32


class Nodes(NamedTuple):
    """Box and sum of every node of one level; node ``k`` of level ``l`` starts at position ``k * n >> l``."""

    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


class Search(NamedTuple):
    """What the bounds decide: whole nodes by level, and the candidates of every other leaf."""

    settled: list[tuple[int, np.ndarray, np.ndarray]]  # level, its nodes and the entry of each
    leaves: np.ndarray
    candidates: np.ndarray  # one row per leaf, one flag per entry


def edges(n: int, level: int) -> np.ndarray:
    return np.arange((1 << level) + 1) * n >> level


def tree_over(points: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, list[Nodes]]:
    """Halves every node along its widest side until leaves hold at most ``leaf`` points.

    Returns which point lies at each position, and the nodes from the root down.
    """
    n, depth = len(points), (-(-len(points) // leaf) - 1).bit_length()
    order = np.arange(n)
    for level in range(depth):
        at, inside = edges(n, level), points[order]
        widest = np.argmax(np.maximum.reduceat(inside, at[:-1]) - np.minimum.reduceat(inside, at[:-1]), axis=1)
        node = np.repeat(np.arange(1 << level), np.diff(at))
        order = order[np.lexsort((inside[np.arange(n), widest[node]], node))]
    at, inside = edges(n, depth)[:-1], points[order]
    levels = [Nodes(np.minimum.reduceat(inside, at), np.maximum.reduceat(inside, at), np.add.reduceat(inside, at))]
    for _ in range(depth):
        low, high, total = levels[0]
        levels.insert(0, Nodes(np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), total[::2] + total[1::2]))
    return order, levels


def search(levels: list[Nodes], entries: np.ndarray) -> Search:
    """Descends both trees at once and keeps the pairs of nodes that may hold a nearest entry.

    An entry is ruled out only if another one is nearer to every point of the node, so ties
    are never decided here.
    """
    entry_at, book = tree_over(entries, 1)
    depth, book_depth = len(levels) - 1, len(book) - 1
    steps, settled = max(depth, book_depth), []
    node, group = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for step in range(steps + 1):
        level, book_level = min(step, depth), min(step, book_depth)
        low, high = levels[level].low[node], levels[level].high[node]
        above, below = book[book_level].high[group] - low, high - book[book_level].low[group]
        nearest = (np.maximum(0, np.maximum(-above, -below)) ** 2).sum(axis=1)
        farthest = (np.maximum(np.abs(above), np.abs(below)) ** 2).sum(axis=1)
        first = np.flatnonzero(np.diff(node, prepend=-1))
        reach = np.minimum.reduceat(farthest, first)
        kept = nearest <= np.repeat(reach, np.diff(first, append=len(node)))
        node, group = node[kept], group[kept]
        if book_level == book_depth:
            alone = (np.diff(node, prepend=-1) > 0) & (np.diff(node, append=len(levels[level].low)) > 0)
            settled.append((level, node[alone], entry_at[group[alone]]))
            node, group = node[~alone], group[~alone]
        if step == steps or not len(node):
            break
        halves, book_halves = 1 + (level < depth), 1 + (book_level < book_depth)
        node = (halves * node[:, None, None] + np.arange(halves)[:, None] + np.zeros(book_halves, np.int64)).ravel()
        group = (book_halves * group[:, None, None] + np.zeros((halves, 1), np.int64) + np.arange(book_halves)).ravel()
        together = np.argsort(node, kind="stable")
        node, group = node[together], group[together]
    leaves, row = np.unique(node, return_inverse=True)
    candidates = np.zeros((len(leaves), len(entries)), bool)
    candidates[row, entry_at[group]] = True
    return Search(settled, leaves, candidates)


def compared(points: np.ndarray, depth: int, found: Search, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the points in uncertain leaves, and the candidate nearest to each; the lower one where two tie."""
    at = edges(len(points), depth)
    sizes = np.diff(at)[found.leaves]
    leaf = np.repeat(np.arange(len(sizes)), sizes)
    position = np.arange(len(leaf)) + np.repeat(at[found.leaves] - np.cumsum(sizes) + sizes, sizes)
    # The square of the point itself is the same for all entries.
    distance = (entries * entries).sum(axis=1) - 2 * (points[position] @ entries.T)
    return position, np.where(found.candidates[leaf], distance, np.iinfo(np.int64).max).argmin(axis=1)


def entry_sums(points: np.ndarray, levels: list[Nodes], entries: np.ndarray) -> np.ndarray:
    """For each entry the sum of its points, and in a last column their number; ``points`` lie in tree order."""
    n, sums = len(points), np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    found = search(levels, entries)
    for level, nodes, chosen in found.settled:
        np.add.at(sums, chosen, np.column_stack([levels[level].total[nodes], np.diff(edges(n, level))[nodes]]))
    position, chosen = compared(points, len(levels) - 1, found, entries)
    mine = (chosen == np.arange(len(entries))[:, None]).astype(np.int64)
    return sums + np.column_stack([mine @ points[position], mine.sum(axis=1)])


def chosen_entries(points: np.ndarray, levels: list[Nodes], entries: np.ndarray) -> np.ndarray:
    """The entry nearest to each point, in tree order."""
    n, chosen = len(points), np.zeros(len(points), np.int64)
    found = search(levels, entries)
    for level, nodes, entry in found.settled:
        for k, e in zip(nodes.tolist(), entry.tolist()):
            chosen[k * n >> level: (k + 1) * n >> level] = e
    position, nearest = compared(points, len(levels) - 1, found, entries)
    chosen[position] = nearest
    return chosen


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)``, held within the range whose squared distances fit into 64 bits."""
    most = isqrt((1 << 63) // max(4, vectors.shape[1])) // 2 - 1
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -most, most).astype(np.int64)


def chunked(vectors: DataFrame, parts: int) -> DataFrame:
    """Stores vectors and their trees, up to ``CHUNK`` rows together.

    ``rows`` holds the columns before the last one, which is the vector. ``low``, ``high`` and
    ``total`` hold the nodes of all levels, and all binary columns hold one block per part.
    """
    *others, _ = vectors.schema.fields
    schema = T.StructType([T.StructField("rows", T.ArrayType(T.StructType(others))),
                           *[T.StructField(c, T.BinaryType()) for c in ("order", "points", "low", "high", "total")]])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, CHUNK):
                batch = whole.slice(at, CHUNK)
                flat = batch.column(len(others)).flatten().to_numpy(zero_copy_only=False)
                by_part = whole_numbers(flat.reshape(batch.num_rows, -1)).reshape(batch.num_rows, parts, -1).swapaxes(0, 1)
                trees = [tree_over(points) for points in by_part]
                blocks = [np.array([order for order, _ in trees], "<i4"), np.array([p[order] for p, (order, _) in zip(by_part, trees)], "<i4"),
                          *[np.array([np.concatenate([nodes[k] for nodes in levels]) for _, levels in trees], t) for k, t in enumerate(("<i4", "<i4", "<i8"))]]
                rows = pa.StructArray.from_arrays(batch.columns[:-1], fields=list(whole.schema)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), rows), *[pa.array([b.tobytes()], pa.binary()) for b in blocks]],
                    schema.names)

    return written(vectors.mapInArrow(build, schema), "vector-chunks")


def stored_trees(points: bytes, low: bytes, high: bytes, total: bytes, books: np.ndarray) -> Iterator[tuple[np.ndarray, list[Nodes]]]:
    """The points, in tree order, and the tree of every part of a stored chunk."""
    parts, _, width = books.shape
    nodes = [np.frombuffer(b, t).astype(np.int64).reshape(parts, -1, width) for b, t in ((low, "<i4"), (high, "<i4"), (total, "<i8"))]
    depth = (nodes[0].shape[1] + 1).bit_length() - 2
    for part, inside in enumerate(np.frombuffer(points, "<i4").astype(np.int64).reshape(parts, -1, width)):
        yield inside, [Nodes(*[n[part, (1 << level) - 1: (2 << level) - 1] for n in nodes]) for level in range(depth + 1)]


def next_codebooks(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One Lloyd round: every entry moves to the rounded-down mean of its points; unused ones stay."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for stored in zip(*(c.to_pylist() for c in batch.columns)):
                for part, (points, levels) in enumerate(stored_trees(*stored, books)):
                    sums[part] += entry_sums(points, levels, books[part])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    partial = chunks.select("points", "low", "high", "total").mapInArrow(scan, "place long, total long")
    sums = np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), np.int64)
    for r in partial.groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums[r["place"]] = r["total"]
    sums = sums.reshape(*books.shape[:2], -1)
    return np.where(sums[..., -1:] > 0, sums[..., :-1] // np.maximum(1, sums[..., -1:]), books)


def coded(chunks: DataFrame, books: np.ndarray) -> DataFrame:
    """The stored rows with ``code`` (two hex digits per part) and ``error``, the squared distance to the named entries."""
    others = chunks.schema["rows"].dataType.elementType.fields
    schema = T.StructType([*others, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows = batch.column(0).slice(k, 1).flatten()
                order, *stored = (c[k].as_py() for c in batch.columns[1:])
                codes, error = np.zeros((len(rows), len(books)), np.uint8), np.zeros(len(rows), np.int64)
                places = np.frombuffer(order, "<i4").reshape(len(books), -1)
                for part, (points, levels) in enumerate(stored_trees(*stored, books)):
                    chosen = chosen_entries(points, levels, books[part])
                    codes[places[part], part] = chosen
                    error[places[part]] += ((points - books[part][chosen]) ** 2).sum(axis=1)
                digits, width = codes.tobytes().hex(), 2 * len(books)
                yield pa.RecordBatch.from_arrays(
                    [*rows.flatten(), pa.array([digits[at: at + width] for at in range(0, len(digits), width)], pa.string()), pa.array(error)], schema.names)

    return chunks.select("rows", "order", "points", "low", "high", "total").mapInArrow(scan, schema)


def compressed(
    vectors: DataFrame, vector: str = "embedding", ident: str = "vec_id", keep: tuple[str, ...] = (),
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, as (ident, *keep, code, error), and the codebooks by part and entry.

    Codebooks start from the vectors with the smallest ids. Left out are rows whose vector is
    null, empty or holds a null, NaN or infinite component, and rows whose vector has another
    length than the one with the smallest id. That length must be a multiple of ``parts``.
    Repeated rows each get a code; fewer vectors than ``entries`` give smaller codebooks; an
    empty table gives an empty result. Very large components count as the largest number
    whose squared distances fit into 64 bits.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must lie between 1 and 256")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = vectors.select(ident, *keep, vector).where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    first = [r[0] for r in whole.select(vector, ident).orderBy(ident, vector).limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = whole_numbers(np.array([v for v in first if len(v) == length]).reshape(-1, length))
    books = np.ascontiguousarray(start.reshape(len(start), parts, length // parts).swapaxes(0, 1))
    chunks = chunked(whole.where(F.size(vector) == length), parts)
    for _ in range(rounds if first else 0):
        books = next_codebooks(chunks, books)
    return coded(chunks, books), books


def compressed_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The code of every usable embedding with its error, the error of its label and a digest of the codebooks."""
    codes, books = compressed(read_table(spark, tables, "embeddings"), keep=("label",))
    codes = written(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
