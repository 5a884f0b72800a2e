"""Benchmarks: the sector ETF, industry ETF and market index of each asset.

The lookup files map a label (sector, industry or country name) to a symbol.
Labels and symbols are trimmed on read, an empty symbol counts as missing and
the first line of a label within its kind wins. Lookups are exact and
case-sensitive; the asset's own value is never trimmed.

Scale: the lookup is bounded by the size of the lookup files; it is counted
(a scan of that small table) and broadcast, so neither the asset table nor the
bar feed is shuffled for a lookup. Tables derived from assets or bars are
joined without hints and sized by adaptive query execution at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import trim_space
from tickframe.functions.joins import broadcast_if_small
from tickframe.operators.bars import trailing_bars
from tickframe.operators.indicators import price_features
from tickframe.schemas import BENCHMARK_COLUMN, BENCHMARK_KINDS, BENCHMARK_LABEL, INDICATORS

DEFAULT_AS_OF = dt.date(2025, 1, 2)
TRAILING_MONTHS = 36


def check_kinds(kinds) -> tuple[str, ...]:
    kinds = tuple(kinds)
    unknown = [k for k in kinds if k not in BENCHMARK_KINDS]
    if unknown:
        raise ValueError(f"unknown benchmark kind(s) {unknown}; expected some of {BENCHMARK_KINDS}")
    return kinds


def benchmark_lookup(dim: DataFrame) -> DataFrame:
    """One (kind, label) -> symbol row per trimmed label, its first line winning."""
    symbol = trim_space("symbol")
    cleaned = dim.select(
        "kind",
        "line_no",
        trim_space("label").alias("label"),
        F.when(symbol != "", symbol).alias("symbol"),
    )
    first = F.min(F.struct("line_no", "symbol"))
    return cleaned.groupBy("kind", "label").agg(first.alias("f")).select("kind", "label", "f.symbol")


def _asset_values(assets: DataFrame) -> DataFrame:
    """Assets unpivoted to (ticker, kind, value): the profile value looked up per kind."""
    return assets.select(
        "ticker",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(kind).alias("kind"), F.col(BENCHMARK_LABEL[kind]).alias("value"))
                    for kind in BENCHMARK_KINDS
                ]
            )
        ).alias("kv"),
    ).select("ticker", "kv.kind", "kv.value")


def attach_benchmarks(profiles: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds sector_etf, industry_etf and market_index by exact lookup; misses give null."""
    small = broadcast_if_small(lookup)
    out = profiles
    for kind in BENCHMARK_KINDS:
        side = small.where(F.col("kind") == kind).select(
            F.col("label").alias(f"_{kind}_label"), F.col("symbol").alias(BENCHMARK_COLUMN[kind])
        )
        out = out.join(side, F.col(BENCHMARK_LABEL[kind]) == F.col(f"_{kind}_label"), "left").drop(
            f"_{kind}_label"
        )
    return out


def lookup_misses(assets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Asset values that found no symbol: ``no_label`` or ``no_symbol``."""
    values = _asset_values(assets).where(F.col("value").isNotNull())
    side = broadcast_if_small(lookup).select(
        "kind", F.col("label").alias("value"), F.col("symbol"), F.lit(True).alias("_found")
    )
    joined = values.join(side, ["kind", "value"], "left").where(F.col("symbol").isNull())
    return joined.select(
        "ticker",
        "kind",
        "value",
        F.when(F.col("_found").isNull(), F.lit("no_label")).otherwise(F.lit("no_symbol")).alias("reason"),
    )


def distinct_benchmarks(assets: DataFrame, kinds=BENCHMARK_KINDS) -> DataFrame:
    """(kind, symbol) pairs used by at least one asset."""
    kinds = check_kinds(kinds)
    pairs = assets.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("kind"), F.col(BENCHMARK_COLUMN[k]).alias("symbol")) for k in kinds])
        ).alias("ks")
    ).select("ks.kind", "ks.symbol")
    return pairs.where(F.col("symbol").isNotNull()).distinct()


def lookup_symbols(lookup: DataFrame) -> DataFrame:
    """Every symbol named by the lookup files: a superset of the benchmarks in use."""
    return lookup.where(F.col("symbol").isNotNull()).select(F.col("symbol").alias("ticker")).distinct()


def used_bars(clean: DataFrame, used: DataFrame, as_of=DEFAULT_AS_OF, months: int = TRAILING_MONTHS) -> DataFrame:
    """Clean bars of the symbols in ``used`` with ``as_of - months <= date <= as_of``."""
    in_window = clean.where(
        (F.col("date") >= F.add_months(F.lit(as_of), -months)) & (F.col("date") <= F.lit(as_of))
    )
    symbols = used.select(F.col("symbol").alias("ticker")).distinct()
    return in_window.join(symbols, "ticker", "left_semi")


def benchmark_bars(
    feed: DataFrame, used: DataFrame, lookup: DataFrame, as_of=DEFAULT_AS_OF, months: int = TRAILING_MONTHS
) -> DataFrame:
    """Clean bars of every symbol in ``used`` over the trailing window ending at ``as_of``.

    The feed is first narrowed, before its reduction, by a broadcast of the
    lookup's symbols (counted on the small lookup itself); the symbols in use
    are a subset of those, so the final semi-join runs on clean benchmark bars
    only and Spark sizes it at run time.
    """
    candidates = broadcast_if_small(lookup_symbols(lookup))
    return used_bars(trailing_bars(feed, candidates, as_of, months), used, as_of, months)


def benchmark_prices_from(bars: DataFrame, assets: DataFrame, kind: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Close and volume of one kind's benchmarks, from clean bars covering the window."""
    return used_bars(bars, distinct_benchmarks(assets, [kind]), as_of).select("ticker", "date", "close", "volume")


def benchmark_prices(feed: DataFrame, assets: DataFrame, lookup: DataFrame, kind: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Close and volume of one kind's benchmarks over the trailing three years."""
    used = distinct_benchmarks(assets, [kind])
    return benchmark_bars(feed, used, lookup, as_of).select("ticker", "date", "close", "volume")


def etf_features_from(bars: DataFrame, assets: DataFrame, kinds=BENCHMARK_KINDS, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The twelve indicators per (kind, benchmark, date), from clean bars covering the window.

    Indicators are computed once per symbol and then fanned out to every kind
    that uses it, so a symbol serving two kinds is not computed twice.
    """
    used = distinct_benchmarks(assets, kinds)
    per_symbol = price_features(used_bars(bars, used, as_of))
    return per_symbol.join(used.withColumnRenamed("symbol", "ticker"), "ticker").select("kind", "ticker", "date", *INDICATORS)


def etf_features(
    feed: DataFrame, assets: DataFrame, lookup: DataFrame, kinds=BENCHMARK_KINDS, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """The twelve indicators per (kind, benchmark, date) on three trailing years."""
    candidates = broadcast_if_small(lookup_symbols(lookup))
    return etf_features_from(trailing_bars(feed, candidates, as_of, TRAILING_MONTHS), assets, kinds, as_of)


def asset_benchmark_panel(features: DataFrame, assets: DataFrame, returns: DataFrame) -> DataFrame:
    """Each stock's daily return beside the same-day returns of its three benchmarks."""
    links = assets.select("ticker", *[BENCHMARK_COLUMN[k] for k in BENCHMARK_KINDS])
    out = features.select("ticker", "date", "return").join(links, "ticker", "left")
    for kind in BENCHMARK_KINDS:
        b = returns.alias(kind)
        out = out.join(
            b, (out[BENCHMARK_COLUMN[kind]] == F.col(f"{kind}.ticker")) & (out["date"] == F.col(f"{kind}.date")), "left"
        ).select(*[out[c] for c in out.columns], F.col(f"{kind}.return").alias(f"{kind}_return"))
    return out.select(
        "ticker",
        "date",
        "return",
        "sector_etf",
        "sector_return",
        "industry_etf",
        "industry_return",
        "market_index",
        "market_return",
        (F.col("return") - F.col("sector_return")).alias("excess_return_sector"),
    )


# Reference SQL (DuckDB dialect) over the landing tables.
BENCHMARK_LOOKUP_SQL = r"""
SELECT kind, label, symbol FROM (
  SELECT kind, regexp_replace(label, '^\s+|\s+$', '', 'g') AS label,
         nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '') AS symbol,
         row_number() OVER (PARTITION BY kind, regexp_replace(label, '^\s+|\s+$', '', 'g') ORDER BY line_no) AS pick
  FROM benchmark_dim)
WHERE pick = 1
"""


def assets_sql(latest_profiles_sql: str) -> str:
    """Latest profiles with their three benchmarks looked up (DuckDB dialect)."""
    from tickframe.schemas import PROFILE_COLUMNS

    return f"""
WITH lk AS ({BENCHMARK_LOOKUP_SQL}), p AS ({latest_profiles_sql})
SELECT p.ticker, {', '.join('p.' + c for c in PROFILE_COLUMNS)},
       s.symbol AS sector_etf, i.symbol AS industry_etf, m.symbol AS market_index, p.updated_at
FROM p
LEFT JOIN (SELECT * FROM lk WHERE kind = 'sector') s ON p.market_sector = s.label
LEFT JOIN (SELECT * FROM lk WHERE kind = 'industry') i ON p.industry = i.label
LEFT JOIN (SELECT * FROM lk WHERE kind = 'market') m ON p.market_country = m.label
"""
