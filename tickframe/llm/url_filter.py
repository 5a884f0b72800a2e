"""URL filter: host and path rules, and character language models for everything else.

Two smoothed Markov models of variable order read a URL letter by letter, one trained on
accepted and one on rejected URLs. The difference of their log-likelihoods per letter is the
score; a threshold calibrated on held-out examples turns it into a verdict.

Every URL takes part in training or calibration. Spark counts the letter sequences and adds the
counts up in hashed tables of a fixed size, so the models stay small however many URLs there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table
from tickframe.llm.words import ascii_lower
from tickframe.session import materialize

ORDER = 5
# Hashed counters of each model.
SLOTS = 1 << 20
# One in so many examples calibrates the threshold; fewer of a kind train nothing.
HELD_OUT = 5
# Scores are told apart to this fraction when the threshold is chosen.
SCORE_STEPS = 1000
# Letters that are worked on at once.
LETTERS = 200_000
START, END = "\x02", "\x03"

# A rule holds for a host with all its subdomains and for paths that start like its own.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# Parts of host names used for advertising and junk shops.
JUNK_WORDS = ("ads", "banner", "bonus", "casino", "cheap", "coupon", "pills", "poker", "porn", "spam", "track", "xxx")


def _sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the 0 to ``ORDER`` letters before each letter, of the same with that letter, and each text's first place.

    The end of a text counts as a letter.
    """
    with np.errstate(over="ignore"):
        letters = np.frombuffer((START * ORDER + (END + START * ORDER).join(texts) + END).encode("utf-32-le", "surrogatepass"), "<u4")
        values = (letters.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        ends = np.zeros((ORDER + 2, len(letters) + 1), np.uint64)
        for n in range(1, ORDER + 2):
            ends[n, n:] = (ends[n - 1, n:] ^ (ends[n - 1, n:] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + values[: len(letters) + 1 - n]
        ends += np.arange(ORDER + 2, dtype=np.uint64)[:, None] * np.uint64(0x94D049BB133111EB)
        ends = (ends ^ (ends >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        ends ^= ends >> np.uint64(32)
    lengths = np.array([len(text) + 1 for text in texts])
    first = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(np.arange(1, len(texts) + 1) * ORDER, lengths)
    return ends[:-1, at].view(np.int64), ends[1:, at + 1].view(np.int64), first


def _slices(texts: list[str]) -> Iterator[list[str]]:
    ends = np.cumsum([len(text) + 1 for text in texts]) // LETTERS
    for cut in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
        yield [texts[i] for i in cut]


def letter_counts(texts: list[str]) -> pd.DataFrame:
    """(sequence, context, n): how often each hashed letter sequence occurs, with the hash of all but its last letter."""
    contexts, sequences, _ = _sequences(texts)
    found, at, n = np.unique(sequences, return_index=True, return_counts=True)
    return pd.DataFrame({"sequence": found, "context": contexts.ravel()[at], "n": n})


class MarkovModel:
    """Letter probabilities from the longest known context, interpolated with all shorter ones (Witten-Bell).

    ``seen``, ``total`` and ``kinds`` are hashed counters: occurrences of a sequence, letters
    after a context, and different ones among them.
    """

    def __init__(self, seen: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> None:
        self.seen, self.total, self.kinds = seen, total, kinds

    @classmethod
    def of(cls, texts: list[str]) -> MarkovModel:
        counts = letter_counts(texts)
        sequence, context = (counts[c].to_numpy() & (SLOTS - 1) for c in ("sequence", "context"))
        return cls(np.bincount(sequence, counts["n"], SLOTS), np.bincount(context, counts["n"], SLOTS), np.bincount(context, minlength=SLOTS))

    def log_likelihoods(self, contexts: np.ndarray, sequences: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean log probability of a letter in each text, its end included."""
        p, known = np.full(contexts.shape[1], 1 / 0x110000), np.ones(contexts.shape[1], bool)
        for context, sequence in zip(contexts & (SLOTS - 1), sequences & (SLOTS - 1)):
            n, kinds = self.total[context].astype(float), self.kinds[context]
            known &= n > 0
            seen = np.minimum(self.seen[sequence], n)
            p = np.where(known, (seen + kinds * p) / np.maximum(n + kinds, 1), p)
        return np.add.reduceat(np.log(p), first) / np.diff(np.append(first, len(p)))


@dataclass
class UrlClassifier:
    """Accepts a URL whose score is at least ``threshold``."""

    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float = 0.0

    def scores(self, urls: list[str]) -> np.ndarray:
        read = [_sequences(part) for part in _slices(urls)] if len(urls) else []
        return np.concatenate([np.zeros(0), *[self.accepted.log_likelihoods(*r) - self.rejected.log_likelihoods(*r) for r in read]])

    def score(self, url: str) -> float:
        return float(self.scores([url])[0])

    def calibrate(self, steps: np.ndarray, good: np.ndarray, bad: np.ndarray) -> None:
        """Sets the threshold that errs least on held-out examples, both kinds weighing the same.

        ``good`` and ``bad`` count the accepted and rejected ones whose score times ``SCORE_STEPS``
        rounds to each of the ascending ``steps``.
        """
        if not good.sum() or not bad.sum():
            return
        cuts = np.append((steps[:-1] + steps[1:]) / 2, 0.0)
        below = np.searchsorted(steps, cuts)
        lost, caught = (np.append(0, np.cumsum(n))[below] / n.sum() for n in (good, bad))
        self.threshold = float(cuts[np.lexsort((np.abs(cuts), lost + 1 - caught))[0]]) / SCORE_STEPS

    @classmethod
    def trained(cls, accepted: list[str], rejected: list[str]) -> UrlClassifier | None:
        """A classifier calibrated on every fifth example, or None without examples of both kinds."""
        if len(accepted) < HELD_OUT or len(rejected) < HELD_OUT:
            return None
        fitted = cls(*(MarkovModel.of([u for i, u in enumerate(urls) if i % HELD_OUT]) for urls in (accepted, rejected)))
        good, bad = (np.rint(fitted.scores(urls[::HELD_OUT]) * SCORE_STEPS) for urls in (accepted, rejected))
        steps = np.unique(np.concatenate([good, bad]))
        fitted.calibrate(steps, *((np.searchsorted(np.sort(x), steps, "right") - np.searchsorted(np.sort(x), steps)) for x in (good, bad)))
        return fitted


def _markov_models(examples: DataFrame) -> list[MarkovModel]:
    """The models of rejected and accepted examples (``_read``, ``_good``), counted by Spark."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for good, urls in batch.groupby("_good")["_read"]:
                for part in _slices(urls.tolist()):
                    yield letter_counts(part).assign(good=good)

    counts = examples.select("_read", "_good").mapInPandas(count, "sequence long, context long, n long, good boolean")
    counts = counts.groupBy("good", "sequence", "context").agg(F.sum("n").alias("n"))
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    parts = F.array(F.struct(F.col("sequence").alias("hash"), F.col("n").alias("seen"), none.alias("total"), none.alias("kinds")),
                    F.struct(F.col("context").alias("hash"), none.alias("seen"), F.col("n").alias("total"), one.alias("kinds")))
    slots = counts.select("good", F.inline(parts)).groupBy("good", F.pmod("hash", F.lit(SLOTS)).cast("int").alias("slot")).agg(
        *[F.sum(c).cast("float").alias(c) for c in ("seen", "total", "kinds")]).toArrow().to_pandas()
    models = []
    for good in (False, True):
        own, tables = slots[slots["good"] == good], np.zeros((3, SLOTS), np.float32)
        tables[:, own["slot"].to_numpy()] = own[["seen", "total", "kinds"]].to_numpy().T
        models.append(MarkovModel(*tables))
    return models


def trained_classifier(examples: DataFrame) -> UrlClassifier | None:
    """A classifier of all different ``_read`` texts, accepted where ``_good``; None without examples of both kinds.

    About one in ``HELD_OUT``, picked by its hash, calibrates the threshold and the others train.
    """
    examples = materialize(examples.distinct().withColumn("_held", F.pmod(F.xxhash64("_read"), F.lit(HELD_OUT)) == 0))
    sizes = {r["_good"]: r["count"] for r in examples.groupBy("_good").count().collect()}
    if min(sizes.get(True, 0), sizes.get(False, 0)) < HELD_OUT:
        return None
    rejected, accepted = _markov_models(examples.where(~F.col("_held")))
    fitted = UrlClassifier(accepted, rejected)
    step = F.rint(_scores(fitted)("_read") * SCORE_STEPS).alias("step")
    held = examples.where("_held").select("_good", step).groupBy("step").agg(
        F.count_if("_good").alias("good"), F.count_if(~F.col("_good")).alias("bad")).orderBy("step").toPandas()
    fitted.calibrate(*(held[c].to_numpy() for c in ("step", "good", "bad")))
    return fitted


def _scores(model: UrlClassifier | None):
    @F.pandas_udf("double")
    def score(read: pd.Series) -> pd.Series:
        return pd.Series([None] * len(read), dtype="float64") if model is None else pd.Series(model.scores(read.tolist()))

    return score


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for a null or a text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        own, slash, rest = rule.partition("/")
        fits.append(F.when(((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def judged_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, junk_words: tuple[str, ...] = JUNK_WORDS) -> DataFrame:
    """Adds host, path, rule, score and verdict (allow or block) to rows with a ``url``.

    A rule decides where one fits. Elsewhere the classifier does: its rejected examples are
    hosts with a junk word, its accepted ones hosts without, and URLs that a rule blocks
    take no part, as rules also express policy. Without enough examples of both kinds all
    URLs without a rule are allowed, with a null score.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.withColumns({"host": host, "path": path}).withColumns({
        "_rule": longest_rule(F.col("host"), F.col("path"), rules), "_read": F.concat("host", "path")})
    junk = F.col("host").rlike(r"(^|[.-])(" + "|".join(junk_words) + r")([.-]|$)")
    free = F.coalesce(F.col("_rule.verdict") != "block", F.lit(True)) & (F.col("_read") != "")
    model = trained_classifier(urls.where(free).select("_read", (~junk).alias("_good")))

    decided = F.when(F.col("score") < (model.threshold if model else 0.0), "block").otherwise("allow")
    return urls.withColumn("score", _scores(model)("_read")).withColumns({
        "rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", decided)}).drop("_rule", "_read")


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return judged_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
