"""Packing of tokenised documents into training sequences of fixed capacity.

Documents are tokenised where they lie. Only piece lengths are counted centrally: a histogram
with at most one entry per possible length goes to ``packing_plan``, whose answer says which
ranks of each length go to which sequence. Every piece then finds its own place from its
length and its rank among pieces of that length.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.packing_plan import plan
from tickframe.llm.ranking import numbered, slices_for
from tickframe.llm.tables import read_table, written

CAPACITY = 2048
END_OF_DOCUMENT = 0
VOCABULARY = "word_bpe_49k.json"
# Words whose ids a worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 400_000
# ASCII punctuation but for the apostrophe, which belongs to the letters after it.
PUNCTUATION = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
# Small letters of ASCII and Latin-1, which no text normalisation changes.
LETTERS = "".join(c for c in map(chr, range(256)) if c.islower() and c not in "ªµº")
PLAIN = re.compile(f"[{LETTERS}]+").fullmatch


class WordTokenizer(dict):
    """Token ids of UTF-8 texts, as little-endian unsigned 32-bit integers; maps known words to their ids.

    A vocabulary that drops white space gives a text the ids of its words one after another,
    so each word is tokenised once and remembered. If it also folds case and cuts between
    letters and punctuation, a new word is put together from its lower-cased stem and the
    punctuation behind it, and stems of plain letters go straight to the vocabulary's merges.
    Other vocabularies get whole texts.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        encoded = self._encoded
        self.by_word = encoded(b"one") + encoded(b"two") == encoded(b"one \n two")
        self.by_stem = self.by_word and encoded(b"one") + encoded(b".,!") == encoded(b"One.,!")
        # How byte-level merges spell each letter.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in LETTERS}
        self.by_merges = self.by_stem and all(self._merged(w) == encoded(w.encode()) for w in ("one", "zwölfß", LETTERS))

    def _encoded(self, text: bytes) -> bytes:
        found = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False)
        return array("I", found.ids).tobytes()

    def _merged(self, letters: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(letters.translate(self.spelling))]).tobytes()

    def ids(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split())) if self.by_word else self._encoded(text)

    def __missing__(self, word: bytes) -> bytes:
        """Tokenises a new word; words with ``<`` may be special tokens and stay whole."""
        stem = word.rstrip(PUNCTUATION)
        letters = stem.decode("utf-8", "replace")
        # Some capitals fold into a letter and an accent, which may join the signs behind it.
        if not self.by_stem or b"<" in word or not letters[-1:].lower()[-1:].isalnum():
            found = self._encoded(word)
        elif len(stem) < len(word):
            found = self[stem] + self[word[len(stem):]]
        elif stem != stem.lower():
            found = self[stem.lower()]
        elif self.by_merges and PLAIN(letters):
            found = self._merged(letters)
        else:
            found = self._encoded(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found
        return found


@lru_cache(maxsize=2)
def tokenizer_at(path: str) -> WordTokenizer:
    """One tokenizer per worker process."""
    return WordTokenizer(path)


def pieces_of(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, on request, the token ids.

    Each document is its token ids and one closing id; a null or empty text is the closing id
    alone. Only documents longer than ``capacity`` are cut, into full pieces and a rest.
    """
    closing = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_at(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    ids = tokenizer.ids(text or b"") + closing
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start: start + 4 * capacity]
                        rows.append((doc_id, k, start // 4, len(part) // 4, crc32(part), *[part] * with_ids))
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scan, schema)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a stored table of pieces.

    Pieces of a sequence lie side by side from offset 0 and never exceed ``capacity``. The
    number of sequences is kept as small as the packing plan can. An empty table stays empty.
    """
    lengths = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = pd.DataFrame(plan(lengths, capacity), columns=["length", "rank", "count", "sequence", "offset"], dtype="int64")
    runs = runs.sort_values(["length", "rank"])
    # A run is found by its length and first rank, put together in one number.
    key = (runs["length"].to_numpy() << 48) + runs["rank"].to_numpy()
    rank, sequence, offset = (runs[c].to_numpy() for c in ("rank", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, at: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(key, (length.to_numpy() << 48) + at.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + at.to_numpy() - rank[run], "offset": offset[run]})

    slices = slices_for(sum(lengths.values()))
    slice_of = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices))
    ranked = numbered(pieces, ["length"], slice_of, [F.col("doc_id"), F.col("piece")], "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.*")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as packed pieces, tokenised with the vocabulary in ``$TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, tables, "documents"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenises and packs ``docs``; rows that repeat are packed as often as they occur."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packed(written(pieces_of(docs, path, capacity), "pieces"), capacity)
