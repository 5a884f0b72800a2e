"""Operators against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tickframe.llm import (
    decontamination, line_dedup, packing, passage_dedup, private_data, quality_model, quality_rules, sharding, simhash_dedup, token_alignment,
    url_filter, vector_codes, warc,
)
from tickframe.llm.packing_plan import plan

WORD = re.compile(r"[^\x20\x09-\x0D]+")
JOBS = [
    quality_rules.document_quality, warc.archived_pages, decontamination.benchmark_leaks, simhash_dedup.document_near_duplicates,
    url_filter.judged_pages, line_dedup.documents_without_repeated_lines, private_data.documents_without_private_data,
    packing.packed_documents, passage_dedup.documents_without_repeated_passages, sharding.sharded_documents, token_alignment.token_groups,
    vector_codes.compressed_embeddings, quality_model.scored_documents, corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_empty_tables_give_empty_results(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


def test_counts_of_the_quality_rules(spark, tables, texts):
    found = {r.doc_id: tuple(r)[1:6] for r in quality_rules.document_quality(spark, tables).collect()}
    for i, text in texts:
        words, runs = WORD.findall(text or ""), defaultdict(list)
        for k in range(len(words) - 7):
            runs[tuple(words[k: k + 8])].append(k)
        repeated = {p for at in runs.values() if len(at) > 1 for k in at for p in range(k, k + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert found[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_repeated_lines(spark, tables, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower()
    first = {}
    for i, text in sorted(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    for r in line_dedup.documents_without_repeated_lines(spark, tables).collect():
        lines = (dict(texts)[r.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x).decode()) < 10 or first[key(x)] == r.doc_id]
        assert (r.n_lines, r.n_dropped) == (len(lines), len(lines) - len(kept))
        assert r.kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()


@pytest.mark.parametrize("largest_block", [64, 1])
def test_near_duplicates(docs, texts, monkeypatch, largest_block):
    monkeypatch.setattr(simhash_dedup, "MAX_BLOCK", largest_block)
    bits = {}
    for i, text in texts:
        words = WORD.findall((text or "").encode().lower().decode())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k: k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        bits[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    lowest = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            lowest[a] = min(lowest[b] for b in bits if (bits[a] ^ bits[b]).bit_count() <= 2)
    found = {r.doc_id: (r.bits % 2**64, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert found == {i: (bits[i], lowest[i]) for i in bits}


def test_benchmark_items(spark, tables, texts):
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(spark, tables).collect()}
    item = " ".join(decontamination.words_in(texts[-2][1]))
    assert found == {(i, 1) for i, t in texts if item in " ".join(decontamination.words_in(t))} | {
        (i, 4) for i, t in texts if "two words" in " ".join(decontamination.words_in(t))}


def test_archives_round_trip(spark, tables):
    found = {r.page_id: r for r in warc.archived_pages(spark, tables).collect()}
    for r in spark.read.parquet(f"{tables}/pages.parquet").collect():
        payload = (r.html or "").encode()
        assert (found[r.page_id].payload_bytes, found[r.page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if i < 2} == {1: ("response", None), -5: ("revisit", 1)}


def test_url_rules_and_held_out_accuracy(spark, tables):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged_pages(spark, tables).collect()}
    assert found[1] == ("a.example.net", "/en/1", "example.net/en/", "allow") and found[-5][2:] == ("org/fr/", "allow")
    assert found[9][:3] == found[7][:3] == ("", "", None) and found[8][:2] == ("x.com", "")
    rng = random.Random(4)  # made-up addresses of two kinds
    good, bad = ([f"{rng.choice(a)}{rng.choice(b)}.com/{rng.randrange(999)}" for _ in range(900)]
                 for a, b in ((["green", "river", "stone"], ["house", "garden"]), (["cheap", "win", "best"], ["pills", "casino"])))
    model = url_filter.UrlClassifier.trained(good[:600], bad[:600])
    right = sum(model.score(u) >= model.threshold for u in good[600:]) + sum(model.score(u) < model.threshold for u in bad[600:])
    assert right / 600 > 0.98


def test_every_url_trains_the_filter(spark):
    # Made-up addresses, each of them twice.
    n = 25_000
    urls = [(f"{kind}{i}.com/", kind == "shop") for kind in ("shop", "casino") for i in range(n)]
    model = url_filter.trained_classifier(spark.createDataFrame(urls * 2, "_read string, _good boolean"))
    anything = url_filter._sequences([""])[0][0, 0] & (url_filter.SLOTS - 1)  # the context of no letters
    for markov, good in ((model.accepted, True), (model.rejected, False)):
        letters = sum(len(url) + 1 for url, kind in urls if kind == good)
        assert 0.78 < markov.total[anything] / letters < 0.82  # a fifth calibrates the threshold
    assert model.score("shop77.com/") >= model.threshold > model.score("casino77.com/")


def test_surrogates_are_distinct_and_consistent(spark):
    # Made-up personal data.
    rows = [(1, "Call +1 (212) 555-0101 or +1 212 555 0101."), (2, "Mr John Smith, john.smith@a.example.com, 10.0.0.7"),
            (3, "card 4111 1111 1111 1111 and 4111111111111111"), (4, "Order 1234567890123456, version 1.2.3"), (5, None)]
    found = {r.doc_id: r for r in private_data.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert len({e.surrogate for e in found[1].entities}) == 1 and len({e.surrogate for e in found[3].entities}) == 1
    assert [e.kind for e in found[2].entities] == ["name", "email", "ip"] and "Smith" not in found[2].text
    assert found[4].text == rows[3][1] and found[5].text is None
    numbers = {private_data.surrogate("phone", f"+1 (212) 555-{i:04d}", b"key") for i in range(3000)}
    assert len(numbers) == 3000


def test_spellings_of_an_address_and_words_after_a_title(spark):
    # Made-up addresses and sentences.
    rows = [(1, "10.0.0.1 and 10.0.0.01"), (2, "Miss the bus"), (3, "Frau und Mann")]
    found = {r.doc_id: r for r in private_data.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert len({(e.original, e.surrogate) for e in found[1].entities}) == 1 and "10.0.0" not in found[1].text
    assert (found[2].text, found[3].text) == (rows[1][1], rows[2][1])


def test_phone_numbers_in_any_spelling():
    # Made-up numbers; each line spells one number in several ways.
    numbers = [["+1 212 555 0101", "+12125550101", "(212) 555-0101", "212-555-0101", "1-212-555-0101"], ["+15551234567", "+1 555 123 4567"],
               ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958", "0044 20 7946 0958"], ["020 7946 0958", "(020) 7946 0958"],
               ["06 12 34 56 78", "06.12.34.56.78"], ["+61 (2) 5550 1234", "+61255501234"]]
    for spellings in numbers:
        new = set()
        for text in spellings:
            assert private_data.entities_in(f"Call {text}.") == [(5, 5 + len(text), "phone")], text
            changed = private_data.surrogate("phone", text, b"key")
            assert re.sub(r"\d", "0", changed) == re.sub(r"\d", "0", text) and changed != text
            new.add(private_data.canonical("phone", changed))
        assert len(new) == 1 and new != {private_data.canonical("phone", spellings[0])}
    for text in ("on 02.03.2024 10:15", "2024-01-02 03:04", "02/03/2024", "0.123456789", "1 234 567 890", "0012345678"):
        assert private_data.entities_in(text) == [], text
    both = [f"+1212{exchange}{i:04d}" for exchange in (444, 555) for i in range(3000)]
    assert len({private_data.surrogate("phone", n, b"key") for n in both}) == len(both)


def test_every_mention_of_a_name_gets_the_same_surrogate(spark):
    # Made-up people.
    rows = [(1, "Smith wrote. Mr John Smith came; Mr Smith's dog, J. Smith and SMITH left. John stayed."), (2, "Mr J. Smith"), (3, "Prof. Dr. Anna Maria van der Berg-Lund met O'Brien."),
            (4, "Dr O'Brien"), (5, "Smith without a title")]
    told = "I told Mr Smith I would ask a Professor of Physics"
    assert [told[a:b] for a, b, _ in private_data.entities_in(told)] == ["Smith"]
    found = {r.doc_id: r for r in private_data.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    smith, john = found[1].text.split()[0], found[1].text.split()[3]
    assert smith != "Smith" and john != "John" and smith[-1] == "h" and john[-1] == "n"
    assert found[1].text == f"{smith} wrote. Mr {john} {smith} came; Mr {smith}'s dog, {john[0]}. {smith} and {smith.upper()} left. {john} stayed."
    assert found[2].text == f"Mr {john[0]}. {smith}"
    assert [e.kind for e in found[3].entities] == ["name"] and not re.search("Anna|Maria|Berg|Lund", found[3].text)
    assert re.fullmatch(r"Dr [^O]'[^B]\w+n", found[4].text) and found[5].text == rows[4][1]


@pytest.mark.parametrize("common", [passage_dedup.COMMON, 2])
def test_repeated_passages(docs, texts, monkeypatch, common):
    if common == 2:
        monkeypatch.setattr(passage_dedup, "SAMPLE", 1)
    monkeypatch.setattr(passage_dedup, "COMMON", common)
    first = {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k: k + 50], i)
    for r in passage_dedup.without_repeated_passages(docs).collect():
        data = (dict(texts)[r.doc_id] or "").encode()
        gone = {p for k in range(len(data) - 49) if first[data[k: k + 50]] < r.doc_id for p in range(k, k + 50)}
        assert bytes(r.kept) == bytes(b for p, b in enumerate(data) if p not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), len(gone), sum(p - 1 not in gone for p in gone))


def test_stretches_around_a_common_passage_are_spread(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "SAMPLE", 1)
    passage = " Permission is granted to copy and share this text with all its notices."
    rows = [(i, (hashlib.sha256(b"%d" % i).hexdigest() + passage).encode()) for i in range(300)]
    filed = passage_dedup._filed(spark.createDataFrame(rows, "doc_id long, text binary"))
    assert filed.groupBy("anchor").count().agg(F.max("count")).first()[0] < 100


def test_a_passage_takes_no_other_text_with_it(spark):
    # Made-up texts. Hashes of the stretches before the passage agree in their first 24 bits.
    passage = " Permission is granted to copy and share this text with all its notices."
    befores = ["window garden light bridge garden green green house stone", "market letter window the green of market and window"]
    rows = [(i, before + passage) for i, before in enumerate(befores)]
    found = passage_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == {0: befores[0] + passage, 1: befores[1]}


def test_packing(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    rows = packing.pack_documents(docs, path, 64).collect()
    by_doc, by_sequence = defaultdict(int), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id] += r.length
        by_sequence[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(path)
    assert by_doc == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts}
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_plan_is_close_to_the_lower_bound():
    rng = random.Random(3)
    lengths = Counter(min(2048, max(1, int(rng.lognormvariate(5.8, 1)))) for _ in range(50_000))
    runs = plan(dict(lengths), 2048)
    used = max(r.sequence + r.count for r in runs)
    assert used <= 1.002 * sum(k * n for k, n in lengths.items()) / 2048 + 1
    placed = Counter()
    for r in runs:
        placed[r.length] += r.count
    assert placed == lengths


def test_shards_have_equal_rows_and_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "slices_for", lambda n: 5)
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("source"))
    found = sharding.interleaved_shards(rows, 7).collect()
    slots, mixture = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        mixture[r.shard, r.source] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} <= {143, 144}
    assert len(found) == 1003 and max(mixture.values()) - min(mixture.values()) <= 2


def test_pipeline_keeps_columns_until_the_last_stage(spark, docs, tables):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, tables)
        assert kept.columns == docs.columns, name
    assert corpus_pipeline.STAGES[-1][1](spark, kept, tables).select("doc_id").distinct().count() == kept.count() > 0


def test_words_tokenised_apart_give_the_ids_of_the_whole_text():
    # Made-up text with contractions, special-token look-alikes, ligatures, final sigma and combining accents.
    odd = ["Don't STOP, it's ΑΣ ΟΔΟΣ. ﬁ ª º µ x’s <|endoftext|>a 12ab3 éa e\u0301a ß ẞ ÉCOLE... a.b.c \x00 \u0085 x\u2003y", "", "(zwölf) Año!? año"]
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    for text in odd:
        whole = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert list(memoryview(tokenizer.ids(text.encode())).cast("I")) == whole
