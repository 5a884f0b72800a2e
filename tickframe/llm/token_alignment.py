"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cut a space and the text into tokens. Wherever a token of each ends at the same
byte, a group of tokens ends as well: the shortest runs of tokens on both sides that spell the
same bytes. The last tokens of a group are linked, and counting links over a corpus shows which
token of one vocabulary stands for which of the other.

Groups are found window by window. A place where both sides go on with a token that begins with
a space, at the same byte, splits the document; most windows are single words, so the alignment
of a window is remembered by its token ids. The last tokens of a group end alike, so one of
them is the end of the other: there are never more different links than the tokens of both
vocabularies have ends, and the table of their counts fits into every worker.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table, written

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# How text is split before byte-level merges: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"
# Words, and windows, that a worker remembers before it starts to forget old ones.
REMEMBERED = 100_000
LONGEST_WORD = 60
# New words that a tokenizer gets in one text.
WORDS_AT_ONCE = 32
# Bytes of text that a worker aligns at once.
TEXT_AT_ONCE = 2_000_000
# Large odd numbers that spread ids over 64 bits.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class Tokens(NamedTuple):
    """A tokenizer: ids of a space and each text, and the bytes that each id stands for.

    ``encode_words`` does the same for texts of short words with one space between them.
    """

    encode: Callable[[list[str]], list[list[int]]]
    encode_words: Callable[[list[str]], list[list[int]]]
    spelling: list[bytes]


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible Latin-1 characters
    are themselves, and all other bytes follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(others)}


def byte_tokens(path: str) -> Tokens:
    """Byte-level merges from a tokenizer file; strings of special tokens are ordinary text.

    Its ids rise in the order of the merges, so short texts can go to a faster encoder that
    takes ids as ranks. Only the slower one holds on long runs of white space.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    special, letters = tokenizer.get_added_tokens_decoder(), byte_letters()
    ranks = {bytes(map(letters.get, token)): k for token, k in tokenizer.get_vocab().items() if k not in special}
    short = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(texts: list[str]) -> list[list[int]]:
        return [short.encode_ordinary(" " + text) if len(text) <= LONGEST_WORD else tokenizer.encode(" " + text, add_special_tokens=False).ids
                for text in texts]

    return Tokens(encode, lambda texts: [short.encode_ordinary(" " + text) for text in texts], sorted(ranks, key=ranks.get))


def piece_tokens(path: str) -> Tokens:
    """A piece model, which puts the space in front of the text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.vocab_size())]
    spelling = [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace(SPACE_MARK, " ").encode() for k, p in enumerate(pieces)]
    encode = partial(model.encode, num_threads=1)
    return Tokens(encode, encode, spelling)


class Memory(dict):
    """Remembers up to twice ``REMEMBERED`` answers; those not asked for again for long are forgotten."""

    def __init__(self) -> None:
        super().__init__()
        self.older: dict = {}

    def answers(self, questions: list, learn: Callable[[list], Iterable], lasting: Callable[[Any], bool]) -> list:
        """The answer to each of several different questions; ``learn`` answers the new ones."""
        older = self.older
        self.update((q, older[q]) for q in questions if q not in self and q in older)
        new = [q for q in questions if q not in self]
        self.update(zip(new, learn(new)))
        found = [self[q] for q in questions]
        for question in new:
            if not lasting(question):
                del self[question]
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        return found


def gathered(flat: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Puts runs of ``flat`` one after another; ``sizes`` are the lengths of all runs."""
    starts, n = np.cumsum(sizes) - sizes, sizes[chosen]
    return flat[np.repeat(starts[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())]


def per_row(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of successive runs of ``values``, which may be empty."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(counts)])])


class Aligner:
    """Aligns texts in one worker and remembers words and windows; ids are kept as 32-bit integers in bytes."""

    def __init__(self, first: Tokens, second: Tokens) -> None:
        self.sides = first, second
        self.sizes = [np.array([len(t) for t in side.spelling], np.int32) for side in self.sides]
        self.spaced = [np.array([t[:1] == b" " for t in side.spelling]) for side in self.sides]
        self.signed = [f"{k}{sign}" for side, signs in zip(self.sides, (",|", ",;\n")) for sign in signs for k in range(len(side.spelling))]
        self.words = Memory()
        self.windows = Memory()
        # A text may be tokenised word by word if no token runs on over a space between two words.
        self.by_word = not any(re.search(r"\S \S", t.decode("utf-8", "replace")) for side in self.sides for t in side.spelling)

    def _encoded(self, texts: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Ids of both sides for each text, or None where either does not spell it."""
        wanted = [b" " + text.encode() for text in texts]
        lengths, every, spelt, both = np.array([len(w) for w in wanted]), b"".join(wanted), np.ones(len(texts), bool), []
        for side, sizes in zip(self.sides, self.sizes):
            found = side.encode(texts)
            counts = np.array([len(ids) for ids in found], np.int64)
            flat = np.fromiter(chain.from_iterable(found), np.int32, counts.sum())
            spelt &= per_row(sizes[flat], counts) == lengths
            if b"".join([side.spelling[k] for k in flat.tolist()]) != every:
                spelt &= [b"".join([side.spelling[k] for k in ids]) == text for ids, text in zip(found, wanted)]
            ends, flat = (4 * np.cumsum(counts)).tolist(), flat.tobytes()
            both.append([flat[at:end] for at, end in zip([0, *ends], ends)])
        return [ids if right else None for *ids, right in zip(*both, spelt.tolist())]

    def _words(self, words: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Ids of words, each after a space; None for a word that borders on more white space."""
        apart = [w for w in words if w and not (w[0].isspace() or w[-1].isspace())]
        short = [w for w in apart if len(w) <= LONGEST_WORD]
        found = self._encoded_together(short)
        others = [w for w in apart if w not in found]
        found.update(zip(others, self._encoded(others)))
        return [found.get(w) for w in words]

    def _encoded_together(self, words: list[str]) -> dict[str, tuple[bytes, bytes]]:
        """Ids of short words, many to a text; words of a text that a side does not spell are left out."""
        texts = [" ".join(words[at: at + WORDS_AT_ONCE]) for at in range(0, len(words), WORDS_AT_ONCE)]
        wanted = [b" " + text.encode() for text in texts]
        both, right = [side.encode_words(texts) for side in self.sides], np.ones(len(texts), bool)
        for side, found in zip(self.sides, both):
            right &= np.array([b"".join([side.spelling[k] for k in ids]) == text for ids, text in zip(found, wanted)], bool)
        chosen = np.flatnonzero(right).tolist()
        words = [w for k in chosen for w in words[k * WORDS_AT_ONCE: (k + 1) * WORDS_AT_ONCE]]
        # Every word ends with a token, as no token runs on over a space.
        word_ends, cut = np.cumsum([len(w.encode()) + 1 for w in words]), []
        for found, sizes in zip(both, self.sizes):
            flat = np.fromiter(chain.from_iterable([found[k] for k in chosen]), np.int32)
            ends, ids = (4 * np.searchsorted(np.cumsum(sizes[flat]), word_ends, "right")).tolist(), flat.tobytes()
            cut.append([ids[at:end] for at, end in zip([0, *ends], ends)])
        return dict(zip(words, zip(*cut)))

    def tokenised(self, texts: pa.StringArray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Number of tokens of each text, and all ids one after another, for both sides.

        Different words are tokenised once. Texts in which a word borders on more than one
        space are tokenised whole. Null, empty and wrongly spelt texts have no tokens.
        """
        split = pc.split_pattern(pc.if_else(self.by_word, texts, ""), " ")
        flat = split.flatten().dictionary_encode()
        of_word, index, n_words = self.words.answers(flat.dictionary.to_pylist(), self._words, lambda w: len(w) <= LONGEST_WORD), flat.indices.to_numpy(), split.value_lengths().fill_null(0).to_numpy()
        whole = per_row(np.array([w is None for w in of_word], bool)[index], n_words) > 0
        apart = dict(zip(np.flatnonzero(whole).tolist(), self._encoded([t or "" for t in texts.filter(pa.array(whole)).to_pylist()])))
        counts, ids = [], []
        for side in range(2):
            known = [w[side] if w else b"" for w in of_word]
            sizes = np.array([len(w) // 4 for w in known], np.int64)
            tokens, n = gathered(np.frombuffer(b"".join(known), np.int32), sizes, index), per_row(sizes[index], n_words)
            if apart:
                ends, parts, done = np.cumsum(n), [], 0
                for row, found in apart.items():
                    own = np.frombuffer(found[side] if found and texts[row].as_py() else b"", np.int32)
                    parts += [tokens[done: ends[row] - n[row]], own]
                    done, n[row] = ends[row], len(own)
                tokens = np.concatenate([*parts, tokens[done:]])
            counts.append(n)
            ids.append(tokens)
        return counts, ids

    def _align(self, windows: list[tuple[bytes, bytes]]) -> list[tuple[str, bytes]]:
        """For each window its groups as text, and the link that ends each group.

        A link is the first id times the size of the second vocabulary, plus the second id.
        """
        a, b = (np.frombuffer(b"".join([w[side] for w in windows]), np.int32).astype(np.int64) for side in range(2))
        _, last_a, last_b = np.intersect1d(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]), assume_unique=True, return_indices=True)
        n_a, n_b, (all_a, all_b) = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1), map(len, self.sizes)
        groups = np.searchsorted(last_a, np.cumsum([len(w[0]) // 4 for w in windows]))  # up to the end of each window
        # Every token becomes its id with the sign that follows it, and each group's tokens lie side by side.
        piece, links = np.zeros(len(a) + len(b), np.int64), a[last_a] * all_b + b[last_b]
        a[last_a] += all_a
        b[last_b] += all_b
        b[last_b[groups - 1]] += all_b
        piece[np.arange(len(a)) + np.repeat(np.cumsum(n_b) - n_b, n_a)] = a
        piece[np.arange(len(b)) + np.repeat(np.cumsum(n_a), n_b)] = b + 2 * all_a
        texts, links, ends = "".join([self.signed[k] for k in piece.tolist()]).split("\n"), links.tobytes(), (8 * groups).tolist()
        return [(text, links[at:end]) for text, at, end in zip(texts, [0, *ends], ends)]

    def aligned(self, texts: pa.StringArray) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """For each text the numbers of tokens on both sides, the groups as text, and the links."""
        counts, ids = self.tokenised(texts)
        ends, starts = [], []
        # Both sides spell the same texts one after another, each after a space, so texts are cut apart too.
        for tokens, sizes, spaced in zip(ids, self.sizes, self.spaced):
            marked = np.flatnonzero(spaced[tokens])
            ends.append((np.cumsum(sizes[tokens], dtype=np.int64) - sizes[tokens])[marked])
            starts.append(marked)
        _, *shared = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        starts = [at[chosen] for at, chosen in zip(starts, shared)]
        # Windows with equal ids are looked up once; a 64-bit hash of ids and places tells them apart.
        mark = np.zeros(len(starts[0]), np.uint64)
        for tokens, at, factor in zip(ids, starts, FACTORS if len(mark) else ()):
            place = np.arange(len(tokens)) - np.repeat(at, np.diff(at, append=len(tokens)))
            mixed = (tokens + (place << 20) + 1).astype(np.uint64) * factor
            mark += np.add.reduceat((mixed ^ mixed >> np.uint64(29)) * FACTORS[0], at) * factor
        _, first, window = np.unique(mark, return_index=True, return_inverse=True)
        (a, b) = (t.tobytes() for t in ids)
        (from_a, to_a), (from_b, to_b) = ((4 * at[first], 4 * np.append(at[1:], len(t))[first]) for at, t in zip(starts, ids))
        cuts = zip(from_a.tolist(), to_a.tolist(), from_b.tolist(), to_b.tolist())
        found = self.windows.answers([(a[i:j], b[k:m]) for i, j, k, m in cuts], self._align, lambda w: len(w[0]) <= 4 * LONGEST_WORD)
        groups = [text for text, _ in found]
        sizes = np.array([len(links) // 8 for _, links in found], np.int64)
        links = gathered(np.frombuffer(b"".join(links for _, links in found), np.int64), sizes, window)
        text_ends = np.searchsorted(starts[0], np.cumsum(counts[0]))
        link_ends = np.concatenate([[0], np.cumsum(sizes[window])])[text_ends].tolist()
        done = linked = 0
        for n_a, n_b, end, link_end in zip(counts[0].tolist(), counts[1].tolist(), text_ends.tolist(), link_ends):
            yield n_a, n_b, ";".join([groups[w] for w in window[done:end].tolist()]), links[linked:link_end]
            done, linked = end, link_end


@lru_cache(maxsize=2)
def aligner_for(first: str, second: str) -> Aligner:
    """One aligner per worker process."""
    return Aligner(byte_tokens(first), piece_tokens(second))


def slices_of(batch: pa.RecordBatch, column: int, most: int = TEXT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cuts a batch wherever its texts pass another ``most`` bytes."""
    size = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy().astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(size // most)) + 1).tolist(), batch.num_rows]
    return (batch.slice(at, end - at) for at, end in zip(cuts, cuts[1:]) if end > at)


def aligned_documents(docs: DataFrame, first: str, second: str, with_groups: bool = False) -> DataFrame:
    """One row per document with its token groups and links.

    ``first`` is a byte-level tokenizer file and ``second`` a piece model. Columns: doc_id, n_a
    and n_b (tokens), n_groups, groups_sha256, links (first id, second id and how often), and on
    request ``groups``, the ids of both sides as ``a1,a2|b1;a3|b2,b3``. A text that is null or
    empty, or that either tokenizer does not spell byte for byte, has no tokens and an empty
    digest. Repeated rows each get their result; other columns of ``docs`` are left out.
    """
    schema = ("doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<a: int, b: int, n: int>>"
              + ", groups string" * with_groups)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_for(first, second)
        width = len(aligner.sides[1].spelling)
        for batch in (part for whole in batches for part in slices_of(whole, 1)):
            rows, links = [], [np.zeros((3, 0), np.int64)]
            for n_a, n_b, groups, ended in aligner.aligned(batch.column(1)):
                pair, n = np.unique(ended, return_counts=True)
                links.append(np.stack([pair // width, pair % width, n]))
                rows.append((n_a, n_b, len(ended), hashlib.sha256(groups.encode()).hexdigest() if n_a else "", groups))
            *numbers, digests, groups = zip(*rows)
            offsets = np.cumsum([k.shape[1] for k in links])
            fields = [pa.array(c.astype(np.int32)) for c in np.concatenate(links, axis=1)]
            columns = [batch.column(0), *[pa.array(c, pa.int64()) for c in numbers], pa.array(digests, pa.string()),
                       pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["a", "b", "n"]))]
            names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]
            if with_groups:
                columns, names = [*columns, pa.array(groups, pa.string())], [*names, "groups"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)


def _links_of(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch as one number each, and how often each occurs in its document."""
    a, b, n = (c.to_numpy().astype(np.int64) for c in column.flatten().flatten())
    return a << 32 | b, n


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n): how often each pair of ids is linked in the corpus; added up within tasks first."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link, n = _links_of(batch.column(0))
            different, at = np.unique(link, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(different), pa.array(np.bincount(at, n, len(different)).astype(np.int64))], ["link", "n"])

    return aligned.select("links").mapInArrow(scan, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replaces ``links`` by n_links, n_best and count_sum.

    ``count_sum`` adds up, over the links of a document, how often the corpus links their ids;
    ``n_best`` counts the links whose second id is linked to no first id more often.
    """
    rows = link_counts(aligned).collect()  # bounded by the two vocabularies
    link, count = np.array(sorted((r["link"], r["n"]) for r in rows), np.int64).reshape(-1, 2).T
    highest = np.zeros(1 + int((link & 0xFFFFFFFF).max(initial=0)), np.int64)
    np.maximum.at(highest, link & 0xFFFFFFFF, count)
    table = aligned.sparkSession.sparkContext.broadcast((link, count, count == highest[link & 0xFFFFFFFF]))
    others = [c for c in aligned.columns if c != "links"]
    schema = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in others) + ", n_links long, n_best long, count_sum long"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, count, best = table.value
        for batch in batches:
            links = batch.column(len(others))
            mine, n = _links_of(links)
            at = np.searchsorted(link, mine)
            sums = [per_row(v, links.value_lengths().to_numpy()) for v in (n, n * best[at], n * count[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, sums)], [*others, "n_links", "n_best", "count_sum"])

    return aligned.select(*others, "links").mapInArrow(scan, schema)


def token_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Token groups and link counts of all documents, with the vocabularies in ``$TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = aligned_documents(read_table(spark, tables, "documents"), os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))
    return with_link_counts(written(aligned, "aligned-documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
