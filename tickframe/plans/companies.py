"""Company reports over a landing folder: each takes ``(spark, landing_root)``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import benchmarks as BM
from tickframe.operators import companies as C
from tickframe.operators import profiles as P
from tickframe.operators.bars import CLEAN_BARS_SQL
from tickframe.operators.research import peer_valuation
from tickframe.plans import market, research
from tickframe.session import materialize
from tickframe.sources.landing import Landing


def company_scores(spark: SparkSession, root: str, tickers: Iterable[str] | None = None) -> DataFrame:
    """Every company's scores for health, competitiveness, share price and environment.

    With ``tickers`` only their rows are returned; they are still compared with every company.
    """
    land = Landing(spark, root)
    # The asset table feeds the peers, the indices in use and the scores; checkpoint it once.
    assets = materialize(market.asset_profiles(spark, root))
    indices = BM.benchmark_prices(land.bar_feed, assets, BM.benchmark_lookup(land.benchmark_dim), "market")
    scores = C.company_scores(assets, peer_valuation(assets), C.market_climate(indices))
    return scores if tickers is None else scores.where(F.col("ticker").isin(list(tickers)))


def sector_growth(spark: SparkSession, root: str) -> DataFrame:
    """Yearly growth of each sector's company earnings and share prices."""
    land = Landing(spark, root)
    profiles = materialize(P.parse_profiles(land.profile_responses))
    assets = P.latest_profiles(profiles)
    earnings = C.yearly_earnings(P.fundamentals_snapshot(profiles))
    return C.sector_growth(assets, earnings, C.yearly_prices(land.bar_feed, assets))


# Reference SQL (DuckDB dialect) over the landing tables.
COMPANY_SCORES_SQL = f"""
WITH a AS ({market.ASSET_PROFILES_SQL}), v AS ({research.PEER_VALUATION_SQL}),
e AS (SELECT ticker, arg_max(close, date) / arg_min(close, date) AS climate
      FROM ({market.MARKET_PRICES_SQL}) WHERE close <> 0 GROUP BY ticker),
x AS (SELECT a.ticker, a.company_name, a.market_sector AS s, -a.overall_risk AS h, -round(v.pe_vs_peers, 6) AS c,
             a.target_mean_price / nullif(a.current_price, 0) AS p, e.climate AS m
      FROM a JOIN v ON v.ticker = a.ticker LEFT JOIN e ON e.ticker = a.market_index),
r AS (SELECT x.ticker, x.company_name, x.s AS market_sector,
        100 * avg(CASE WHEN x.h > o.h THEN 1 WHEN x.h = o.h THEN 0.5 WHEN x.h < o.h THEN 0 END) AS health_score,
        100 * avg(CASE WHEN x.c > o.c THEN 1 WHEN x.c = o.c THEN 0.5 WHEN x.c < o.c THEN 0 END) AS competitiveness_score,
        100 * avg(CASE WHEN x.p > o.p THEN 1 WHEN x.p = o.p THEN 0.5 WHEN x.p < o.p THEN 0 END) AS price_score,
        100 * avg(CASE WHEN x.m > o.m THEN 1 WHEN x.m = o.m THEN 0.5 WHEN x.m < o.m THEN 0 END) AS environment_score
      FROM x LEFT JOIN x o ON o.s = x.s AND o.ticker <> x.ticker GROUP BY ALL)
SELECT *, list_avg([health_score, competitiveness_score, price_score, environment_score]) AS total_score FROM r
"""

SECTOR_GROWTH_SQL = f"""
WITH a AS ({market.ASSET_PROFILES_SQL}),
e AS (SELECT ticker, year(date) AS y, CASE WHEN market_cap > 0 AND pe_ratio > 0 THEN market_cap / pe_ratio END AS v
      FROM ({P.FUNDAMENTALS_SNAPSHOT_SQL})
      QUALIFY row_number() OVER (PARTITION BY ticker, year(date) ORDER BY date DESC) = 1),
p AS (SELECT ticker, year(date) AS y, arg_max(close, date) AS v FROM ({CLEAN_BARS_SQL}) WHERE close > 0 GROUP BY ALL),
g AS (SELECT n.ticker, n.y, n.v / b.v - 1 AS earnings, NULL AS price FROM e n JOIN e b ON b.ticker = n.ticker AND b.y = n.y - 1
      UNION ALL
      SELECT n.ticker, n.y, NULL, n.v / b.v - 1 FROM p n JOIN p b ON b.ticker = n.ticker AND b.y = n.y - 1)
SELECT market_sector, CAST(y AS INTEGER) AS year, count(earnings) AS earnings_companies, median(earnings) AS earnings_growth,
       count(price) AS price_companies, median(price) AS price_growth
FROM g JOIN a USING (ticker) WHERE market_sector IS NOT NULL AND coalesce(earnings, price) IS NOT NULL GROUP BY ALL
"""
