"""Rule-based quality filter: a table of thresholds compiled into one projection.

``measured`` computes the ratios a text is judged by, ``judged`` compares them with the
threshold table. Everything is built-in expressions, so a scan with this filter needs no
shuffle and no Python process.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table
from tickframe.llm.words import WHITE_SPACE, WORD_PATTERN, words_of

SYMBOLS = "#*$%&|<>"
# A passage counts as repeated when a run of this many words occurs again in the same text.
WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be but by for from had has have he in is it not of on or that the they this to was were "
    "which with you "
    "aber auf auch aus bei das dem den der des die ein eine einer es für ich im ist mit nicht sich sie und von war "
    "wie wird zu "
    "au aux avec ce dans de des du elle en est et il je la le les mais ne ou par pas pour que qui se son sur un une "
    "al como con del el ella ha las lo los más no para pero por si sin su sus una y"
).split()


@dataclass(frozen=True)
class Threshold:
    """Bounds, both included, that a metric of a good text keeps; None leaves a side open."""

    metric: str
    least: float | None = None
    most: float | None = None

    def broken(self) -> Column:
        value, tests = F.col(self.metric), []
        if self.least is not None:
            tests.append(value < self.least)
        if self.most is not None:
            tests.append(value > self.most)
        return reduce(lambda a, b: a | b, tests, F.lit(False))


# Hard limits on length and repetition; a text beyond them is rejected whatever else it has.
BASE_THRESHOLDS = (
    Threshold("n_words", least=20),
    Threshold("repeat_word_percent", most=30),
)

THRESHOLDS = (
    Threshold("mean_word_chars", least=2, most=15),
    Threshold("symbols_per_word", most=0.1),
    Threshold("marks_per_word", most=0.1),
    Threshold("stop_word_ratio", least=0.06),
    Threshold("dup_line_ratio", most=0.4),
)


def _repeated_words(hashes: Column, n_words: Column) -> Column:
    """Number of words inside WINDOW-word runs that occur at least twice in the text.

    The runs are hashed in place. Only a text whose run hashes repeat is looked at again:
    its (hash, position) pairs are sorted, so that equal runs are neighbours, and the
    words that the repeated runs cover are added up from the gaps between positions.
    """
    starts = F.sequence(F.lit(0), n_words - WINDOW)
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return _fold(ordered, lambda by_hash: _fold(
            F.array_sort(F.transform(
                F.filter(by_hash, lambda x, i: F.coalesce(F.get(by_hash, i + 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce((i > 0) & (F.get(by_hash, i - 1)["h"] == x["h"]), F.lit(False))),
                lambda x: x["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
                F.lit(0), lambda total, gap: total + gap)))

    repeats = _fold(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
    return F.when(n_words > WINDOW, repeats).otherwise(0).cast("long")


def _fold(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts and ratios of every text; a null text counts as an empty one.

    Columns of ``docs`` that carry the name of a metric are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD_PATTERN))

    def per_word(count: str) -> Column:
        return F.col(count) / F.greatest(F.col("n_words"), F.lit(1))

    return (
        docs.withColumn("_words", words_of(F.col(text)))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
            "_lines": lines,
        })
        .withColumns({
            "word_chars": F.char_length(F.translate(body, WHITE_SPACE, "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("_hashes"), F.size("_hashes")),
            "_marks": F.regexp_count(body, F.lit("[!?]{2,}")),
        })
        .withColumns({
            "repeat_word_percent": 100 * per_word("n_repeat_words"),
            "mean_word_chars": per_word("word_chars"),
            "symbols_per_word": per_word("n_symbols"),
            "marks_per_word": per_word("_marks"),
            "stop_word_ratio": per_word("_stop_words"),
            "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1)),
        })
        .drop("_words", "_hashes", "_stop_words", "_lines", "_marks")
    )


def judged(
    metrics: DataFrame, base: Iterable[Threshold] = BASE_THRESHOLDS, rules: Iterable[Threshold] = THRESHOLDS
) -> DataFrame:
    """Adds ``base_failed``, ``kept`` and ``broken_rules``, the metrics out of their bounds."""
    base, rules = list(base), list(rules)
    broken = F.array_compact(F.array(*[F.when(r.broken(), F.lit(r.metric)) for r in [*base, *rules]]))
    failed = reduce(lambda a, b: a | b, [r.broken() for r in base], F.lit(False))
    return metrics.withColumns({"base_failed": failed, "broken_rules": broken}).withColumn(
        "kept", F.size("broken_rules") == 0
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that keep every threshold, with their columns unchanged.

    The row number in the filter is always true. It ties the filter to the finished metrics;
    Spark would otherwise copy their nested expressions into the filter once per use.
    """
    metrics = judged(measured(docs.select(F.struct(*docs.columns).alias("_row"), "text")))
    return metrics.withColumn("_number", F.monotonically_increasing_id()).where("kept and _number >= 0").select("_row.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, ratios and verdict of every document; empty and null texts fail the length rule."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return judged(measured(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken_rules", "mean_word_chars", "symbols_per_word", "marks_per_word", "stop_word_ratio", "dup_line_ratio",
    )
