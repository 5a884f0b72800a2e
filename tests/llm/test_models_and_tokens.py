"""Vector codes and token alignment against brute-force versions, and the accuracy of quality scores on held-out texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickframe.llm import packing, quality_model, simhash_dedup, token_alignment, vector_codes

FOLDER = os.environ["TOKENIZER_DIR"]


def lloyd(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes, errors, books = [], [], []
    for points in np.split(np.floor(vectors * 4096).astype(np.int64), 8, axis=1):
        book = points[:16].copy()
        for step in range(7):
            distance = ((points[:, None] - book) ** 2).sum(axis=2)
            near = distance.argmin(axis=1)
            for k in set(near) if step < 6 else ():
                book[k] = points[near == k].sum(axis=0) // (near == k).sum()
        codes.append(near)
        errors.append(distance.min(axis=1))
        books.append(book)
    return np.array(codes).T, np.sum(errors, axis=0), np.array(books)


@pytest.mark.parametrize("spread", [0.01, 0.6])  # clusters that settle whole nodes, and points that do not
def test_vector_codes(spark, tmp_path, monkeypatch, spread):
    monkeypatch.setattr(vector_codes, "CHUNK", 300)
    rng = np.random.default_rng(2)
    vectors = (rng.choice([-1.0, 0.0, 1.0], (900, 16)) + rng.normal(0, spread, (900, 16))).astype(np.float32)
    vectors[500:620] = vectors[3]  # copies, and an entry that occurs twice
    vectors[5] = vectors[4]
    odd = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0] * 8]
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3, "x") for i, v in enumerate(vectors)] + [(2000 + i, v, 1, "x") for i, v in enumerate(odd)]
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: r for r in vector_codes.compressed_embeddings(spark, str(tmp_path)).collect()}
    codes, errors, books = lloyd(vectors.astype(np.float64))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    labels = defaultdict(int)
    for i, error in enumerate(errors):
        labels[None if i % 5 == 0 else i % 3] += error
    assert {i: tuple(r)[1:] for i, r in found.items()} == {
        i: (bytes(codes[i].tolist()).hex(), errors[i], labels[None if i % 5 == 0 else i % 3], digest) for i in range(900)}


def test_very_large_components_and_few_vectors(spark):
    rows = [(1, [3e38, 0.0]), (2, [-3e38, 0.0])]
    codes, books = vector_codes.compressed(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), parts=2)
    assert books.shape == (2, 2, 1) and {r.vec_id: r.code for r in codes.collect()} == {1: "0000", 2: "0100"}


def aligned_by_hand(texts: dict[int, str | None]) -> dict[int, tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first = Tokenizer.from_file(f"{FOLDER}/{token_alignment.BYTE_VOCABULARY}")
    first.encode_special_tokens = True
    second, letters = SentencePieceProcessor(model_file=f"{FOLDER}/{token_alignment.PIECE_VOCABULARY}"), token_alignment.byte_letters()
    assert decoders.ByteLevel().decode([k for k, b in letters.items() if b < 128]) == "".join(chr(b) for b in letters.values() if b < 128)
    links, groups, sizes = {}, {}, {}
    for i, text in texts.items():
        a, b = first.encode(f" {text or ''}", add_special_tokens=False).ids, second.encode(text or "")
        spelt = [[bytes(letters[c] for c in first.id_to_token(k)) for k in a],
                 [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k in b for p in [second.id_to_piece(k)]]]
        links[i], groups[i], sizes[i] = [], [], (0, 0)
        if not text or any(b"".join(s) != f" {text}".encode() for s in spelt):
            continue
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelt]
        at, sizes[i] = (0, 0), (len(a), len(b))
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups[i].append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((a, b), at, to)))
            links[i].append((a[to[0] - 1], b[to[1] - 1]))
            at = to
    count, best = Counter(k for own in links.values() for k in own), defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return {i: (*sizes[i], len(own), len(own), sum(count[k] == best[k[1]] for k in own), sum(count[k] for k in own),
                hashlib.sha256(";".join(groups[i]).encode()).hexdigest() if own else "") for i, own in links.items()}


def test_token_alignment(spark, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 40)
    # Made-up text with odd white space, look-alikes of special tokens and signs that one side spells otherwise.
    odd = ["  two  spaces ", "a▁b", "tab\tand\n line \n x", "<|endoftext|> <s> <0x41>", "é́ ﬁ １２", "x" * 5000, "\x00 nul", " ", "\r\n", "don't 's", "a　b \xa0 \xa0c", "👩‍👧"]
    every = dict(texts) | {2000 + i: t for i, t in enumerate(odd)}
    spark.createDataFrame(list(every.items()), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.token_groups(spark, str(tmp_path)).collect()}
    assert found == aligned_by_hand(every)


def test_new_words_are_tokenised_together():
    aligner = token_alignment.aligner_for(f"{FOLDER}/{token_alignment.BYTE_VOCABULARY}", f"{FOLDER}/{token_alignment.PIECE_VOCABULARY}")
    # Made-up words; the one with the mark for a space spoils the text that it shares with 31 others.
    words = [f"wo{k}rd's" if k % 3 else f"éx{k}\n-{k}" for k in range(100)]
    words[40] = "a▁b"
    found = aligner._encoded_together(words)
    assert list(found) == words[:32] + words[64:]
    assert list(found.values()) == [tuple(ids) for ids in aligner._encoded(list(found))]
    assert aligner._words(words) == [ids and tuple(ids) if w in found else ids for w, ids in zip(words, aligner._encoded(words))]
    assert aligner._encoded_together([]) == {}


def test_token_groups_spell_both_sides(spark):
    rows = [(1, "Green houses by the river."), (2, None)]
    paths = f"{FOLDER}/{token_alignment.BYTE_VOCABULARY}", f"{FOLDER}/{token_alignment.PIECE_VOCABULARY}"
    found = {r.doc_id: r for r in token_alignment.aligned_documents(spark.createDataFrame(rows, "doc_id long, text string"), *paths, with_groups=True).collect()}
    sides = [side.spelling for side in token_alignment.aligner_for(*paths).sides]
    for group in found[1].groups.split(";"):
        a, b = (b"".join(spelling[int(k)] for k in ids.split(",")) for spelling, ids in zip(sides, group.split("|")))
        assert a == b
    assert found[2].groups == "" and found[2].links == []


def test_quality_scores_of_held_out_texts(spark, tmp_path):
    rng = random.Random(5)  # made-up texts; every third is shouted or full of signs
    words = "the of and river stone light paper green house window market garden letter winter".split()
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 90))]
        rows.append((i, " ".join(text) if i % 3 else " ".join(w.upper() + "!!" if i % 2 else w + "$$$" for w in text), int(i % 3 > 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (902, " \n")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], r[2]) for r in rows] + [(900, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in quality_model.scored_documents(spark, str(tmp_path)).collect()}
    tested = [r for r in rows if found[r[0]].held_out]
    assert len(found) == 603 and 80 < len(tested) < 160
    assert sum(found[i].predicted == label for i, _, label in tested) >= 0.98 * len(tested)
    assert found[900].score == found[901].score == found[902].score and 0 < found[900].score < 1


def test_scores_without_any_label_are_even(spark, empty_tables):
    docs = spark.read.parquet(f"{empty_tables}/documents.parquet")
    weights = quality_model.trained_weights(docs, docs.selectExpr("doc_id", "1 as label"))
    assert [r.score for r in quality_model.scored(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), weights).collect()] == [0.5]


@pytest.mark.parametrize("size", [40, 100])  # below and above the largest block that is joined pairwise
def test_fingerprints_two_bits_apart_are_not_linked_at_one_bit(spark, size):
    rows = [(i, (1 << i % 50) | (1 << (i // 50 + 51))) for i in range(size)] + [(500, (1 << 3) | (1 << 51) | (1 << 60))]
    links = simhash_dedup._links(spark.createDataFrame(rows, "node long, bits long"), 1).collect()
    assert {frozenset(r) for r in links} == {frozenset((3, 500))}


def test_a_capital_that_folds_into_two_characters_before_punctuation():
    tokenizer = packing.WordTokenizer(os.path.join(FOLDER, packing.VOCABULARY))
    for text in ("İ,", "aİ.", "İİ! x"):
        assert list(memoryview(tokenizer.ids(text.encode())).cast("I")) == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
