"""Small made-up tables with odd rows: nulls, empty and long texts, repeats, ties and clashing column names."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone light paper green house window market garden letter winter summer bridge".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", rng.choice("abcdefgh"), ","]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(8)
    shared, item = prose(rng, 25), prose(rng, 30)
    out: list[str | None] = [None, "", " \t\n", "One", "one", "Two words", "é" * 60, "ab" * 90, "ab" * 70]
    for i in range(24):
        lines = [prose(rng, rng.randrange(5, 40)) for _ in range(rng.randrange(1, 5))]
        out.append("\n".join(lines + [shared.upper() if i % 5 == 0 else shared] * (i % 3 == 0)))
    out += [out[12], out[12], out[13] + " again", prose(rng, 3000) + " " + item + " " + prose(rng, 50), item, f"x {out[10]}"]
    ids = rng.sample(range(1000), len(out))
    return list(zip(ids, out))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Columns that operators use as names of their own carry other data here."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "kept", i) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string, component_id long").repartition(3)


@pytest.fixture(scope="session")
def tables(spark, docs, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{root}/documents.parquet")
    items = [(1, texts[-2][1]), (2, None), (3, "never seen here at all today"), (4, "Two words")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    page = "<p>" + "x y " * 300
    pages = [(1, "http://a.example.net/en/1", page), (-5, "https://b.org/fr/?q", page), (9, None, None), (7, "no scheme", ""), (8, "http://X.com", "é\r\n\r\n")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


@pytest.fixture(scope="session")
def empty_tables(spark, tables, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "benchmark", "pages"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    for name, schema in (("embeddings", "vec_id long, embedding array<float>, label int"), ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root
