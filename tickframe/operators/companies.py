"""Companies compared within their sector: scores on four pillars, and yearly growth.

Scale: every comparison runs over companies, of which there is one row each; bars are reduced
to one price per company and year, or one ratio per market index, before anything is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import ratio_change
from tickframe.operators.bars import latest_bars, landed_bars

PILLARS = ("health", "competitiveness", "price", "environment")


def market_climate(index_prices: DataFrame) -> DataFrame:
    """Latest over earliest close of every market index; missing and zero closes are left out."""
    known = index_prices.where(F.col("close") != 0)
    last, first = (pick("close", "date") for pick in (F.max_by, F.min_by))
    return known.groupBy(F.col("ticker").alias("market_index")).agg((last / first).alias("climate"))


def company_scores(assets: DataFrame, valuation: DataFrame, climate: DataFrame) -> DataFrame:
    """Scores from 0 to 100 of each company among the others of its sector.

    A score is the share of the others that the company beats, those it equals counting half.
    It is null without a sector, without an own value, or where no other company has the value.
    ``valuation`` holds each company's ``pe_vs_peers``, ``climate`` the ratio of each index.

    All pillars are ranked in one shuffle, each sector in as many windows as there are pillars.
    """
    # Larger is better in every pillar, so risk and relative valuation change their sign.
    value = {
        "health": -F.col("overall_risk").cast("double"),
        "competitiveness": -F.round("pe_vs_peers", 6),
        "price": F.try_divide("target_mean_price", "current_price"),
        "environment": F.col("climate"),
    }
    companies = (
        assets.join(valuation.select("ticker", "pe_vs_peers"), "ticker", "left").join(climate, "market_index", "left")
        .select(
            "ticker", "company_name", "market_sector",
            F.inline(F.array(*[F.struct(F.lit(p).alias("pillar"), value[p].alias("value")) for p in PILLARS])),
        )
    )
    # Rows without a value get windows of their own and no score.
    group = Window.partitionBy("market_sector", "pillar", F.col("value").isNull())
    ordered = group.orderBy("value")
    beaten = F.rank().over(ordered) - 1
    equal = F.count("value").over(ordered.rangeBetween(Window.currentRow, Window.currentRow)) - 1
    score = F.try_divide(100.0 * (beaten + equal / 2), F.count("value").over(group) - 1)
    scored = companies.withColumn(
        "score", F.when(F.col("market_sector").isNotNull() & F.col("value").isNotNull(), score)
    )
    columns = [f"{p}_score" for p in PILLARS]
    known = F.filter(F.array(*columns), lambda s: s.isNotNull())
    total = F.aggregate(known, F.lit(0.0), lambda a, b: a + b)
    return (
        scored.groupBy("ticker")
        .agg(
            F.first("company_name").alias("company_name"), F.first("market_sector").alias("market_sector"),
            *[F.max(F.when(F.col("pillar") == p, F.col("score"))).alias(c) for p, c in zip(PILLARS, columns)],
        )
        .withColumn("total_score", F.try_divide(total, F.size(known)))
    )


def yearly_earnings(snapshots: DataFrame) -> DataFrame:
    """Earnings behind the last snapshot of each company and calendar year.

    They are the market value over the price-to-earnings ratio, null unless both are above 0.
    """
    last = F.max_by(F.struct("market_cap", "pe_ratio"), "date").alias("s")
    sound = (F.col("s.market_cap") > 0) & (F.col("s.pe_ratio") > 0)
    return snapshots.groupBy("ticker", F.year("date").alias("year")).agg(last).select(
        "ticker", "year", F.when(sound, F.col("s.market_cap") / F.col("s.pe_ratio")).alias("earnings")
    )


def yearly_prices(feed: DataFrame, assets: DataFrame) -> DataFrame:
    """The last clean close above 0 of each company and calendar year."""
    bars = latest_bars(landed_bars(feed).join(assets.select("ticker"), "ticker", "left_semi"))
    return bars.where(F.col("close") > 0).groupBy("ticker", F.year("date").alias("year")).agg(
        F.max_by("close", "date").alias("price")
    )


def sector_growth(assets: DataFrame, earnings: DataFrame, prices: DataFrame) -> DataFrame:
    """Median growth of earnings and share prices over the year before, per sector and year.

    Years are never bridged: a company counts where both the year and the one before have a
    figure. Each figure is sent to its own year and to the next, which pairs them in one shuffle.
    """
    figures = earnings.unionByName(prices, allowMissingColumns=True)
    measures = ("earnings", "price")
    nothing = F.lit(None).cast("double")
    now = [F.col(m).alias(m) for m in measures] + [nothing.alias(f"{m}_before") for m in measures]
    later = [nothing.alias(m) for m in measures] + [F.col(m).alias(f"{m}_before") for m in measures]
    sent = figures.select(
        "ticker",
        F.inline(F.array(F.struct(F.col("year"), *now), F.struct((F.col("year") + 1).alias("year"), *later))),
    )
    grown = (
        sent.groupBy("ticker", "year")
        .agg(*[F.max(c).alias(c) for m in measures for c in (m, f"{m}_before")])
        .select("ticker", "year", *[ratio_change(F.col(m), F.col(f"{m}_before")).alias(m) for m in measures])
        .where(F.coalesce(*measures).isNotNull())
    )
    sectors = assets.select("ticker", "market_sector").where(F.col("market_sector").isNotNull())
    return grown.join(sectors, "ticker").groupBy("market_sector", "year").agg(
        F.count("earnings").alias("earnings_companies"), F.median("earnings").alias("earnings_growth"),
        F.count("price").alias("price_companies"), F.median("price").alias("price_growth"),
    )
