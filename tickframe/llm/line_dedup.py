"""Removal of lines that repeat across documents, such as menus, notices and footers.

Lines are compared by key: stripped of ASCII white space and with A to Z in lower case.
Documents are exploded into hashed keys with their line numbers, the documents of each key
are counted with map-side partial sums, and the numbers of the lines to drop go back to
their documents, which are reassembled by position. Only keys and numbers are shuffled by
key, so a line found in a third of all documents costs its counter and no more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table, written
from tickframe.llm.words import WHITE_SPACE, ascii_lower

MIN_KEY_CHARS = 10
MIN_DOCUMENTS = 2


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A key of at least ``min_chars`` code points that occurs in at least ``min_documents``
    documents loses all its lines except those in the smallest ``doc_id`` that holds it.
    A null text counts as one empty line and becomes an empty text. Rows that share a
    ``doc_id`` count as one document. Other columns pass through unchanged, except for
    columns named ``n_lines`` or ``n_dropped``, which are replaced.
    """
    key = ascii_lower(F.btrim("line", F.lit(WHITE_SPACE)))
    keys = written(
        docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
        .select("doc_id", "at", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "line-keys",
    )
    repeated = written(
        keys.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("n"))
        .where(F.col("n") >= min_documents).drop("n"),
        "repeated-lines",
    )
    dropped = (
        keys.join(repeated, ["h1", "h2"]).where(F.col("doc_id") != F.col("keeper"))
        .groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("at").alias("_dropped"))
    )
    lines, gone = _lines(F.col("text")), F.coalesce("_dropped", F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), gone)
    return (
        docs.join(dropped, F.col("doc_id") == F.col("_of"), "left")
        .withColumn("_lines", lines)
        .withColumns({"n_lines": F.size("_lines").cast("long"), "n_dropped": F.size(gone).cast("long")})
        .withColumn("text", F.when(F.col("n_dropped") == 0, F.coalesce("text", F.lit("")))
                    .otherwise(F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n")))
        .drop("_of", "_dropped", "_lines")
    )


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts and the SHA-256 of the remaining text of every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
