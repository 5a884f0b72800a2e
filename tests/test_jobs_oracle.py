"""Every batch job against its reference SQL run by DuckDB over the same landing tables."""

from __future__ import annotations

import pytest

from sql_rows import assert_same_rows, duck
from tickframe.operators import bars, benchmarks, macro, profiles, quality
from tickframe.plans import market as J

CASES = {
    "parse_profiles": (J.parse_profiles, profiles.PARSE_PROFILES_SQL),
    "fundamentals_snapshot": (J.fundamentals_snapshot, profiles.FUNDAMENTALS_SNAPSHOT_SQL),
    "latest_fundamentals": (J.latest_fundamentals, profiles.LATEST_FUNDAMENTALS_SQL),
    "benchmark_lookup": (J.benchmark_lookup, benchmarks.BENCHMARK_LOOKUP_SQL),
    "asset_profiles": (J.asset_profiles, J.ASSET_PROFILES_SQL),
    "benchmark_lookup_misses": (J.benchmark_lookup_misses, J.BENCHMARK_LOOKUP_MISSES_SQL),
    "distinct_benchmarks": (J.distinct_benchmarks, J.DISTINCT_BENCHMARKS_SQL),
    "sector_prices": (J.sector_prices, J.SECTOR_PRICES_SQL),
    "industry_prices": (J.industry_prices, J.INDUSTRY_PRICES_SQL),
    "market_prices": (J.market_prices, J.MARKET_PRICES_SQL),
    "etf_features": (J.etf_features, J.ETF_FEATURES_SQL),
    "asset_benchmark_panel": (J.asset_benchmark_panel, J.ASSET_BENCHMARK_PANEL_SQL),
    "parse_macro_series": (J.parse_macro_series, macro.PARSE_MACRO_SERIES_SQL),
    "interest_rate": (J.interest_rate, macro.INTEREST_RATE_SQL),
    "inflation_yoy": (J.inflation_yoy, macro.INFLATION_YOY_SQL),
    "vix_series": (J.vix_series, J.VIX_SERIES_SQL),
    "macro_outer_join": (J.macro_outer_join, J.MACRO_OUTER_JOIN_SQL),
    "macro_dataset": (J.macro_dataset, J.MACRO_DATASET_SQL),
    "macro_revisions": (J.macro_revisions, macro.MACRO_REVISIONS_SQL),
    "invalid_bars": (J.invalid_bars, quality.INVALID_BARS_SQL),
    "bar_revisions": (J.bar_revisions, quality.BAR_REVISIONS_SQL),
    "duplicate_deliveries": (J.duplicate_deliveries, quality.DUPLICATE_DELIVERIES_SQL),
    "late_bars": (J.late_bars, quality.LATE_BARS_SQL),
    "bar_gaps": (J.bar_gaps, J.BAR_GAPS_SQL),
    "ingest_rejects": (J.ingest_rejects, J.INGEST_REJECTS_SQL),
    "label_balance": (J.label_balance, J.LABEL_BALANCE_SQL),
    "latest_analysis_rows": (J.latest_analysis_rows, J.LATEST_ANALYSIS_ROWS_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    job, sql = CASES[name]
    got = job(spark, folder)
    con = duck(folder)
    want = con.execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows(got, want.fetchall())


def test_clean_bars_sql_is_shared():
    assert bars.CLEAN_PRICES_SQL == bars.CLEAN_BARS_SQL
