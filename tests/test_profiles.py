"""Profile parsing, snapshots and rejects on hand-made responses with odd bodies."""

from __future__ import annotations

import datetime as dt

from tickframe.operators import profiles as P
from tickframe.operators.quality import ingest_rejects
from tickframe.schemas import PROFILE_RESPONSES, WATCHLIST, BAR_FEED

T0 = dt.datetime(2024, 1, 2, 23, 30)
T1 = dt.datetime(2024, 1, 3, 0, 30)


def responses(spark):
    # Made-up vendor responses for the test, including broken and odd bodies.
    rows = [
        (1, "AAA", T0, "ok", '{"longName": " Caf\\u00e9 Co ", "marketCap": "1500", "trailingPE": "Infinity", "auditRisk": 3}'),
        (1, "AAA", T0, "ok", '{"longName": " Caf\\u00e9 Co ", "marketCap": "1500", "trailingPE": "Infinity", "auditRisk": 3}'),
        (2, "AAA", T1, "ok", '{"longName": "Café Co", "marketCap": 2500, "trailingPE": 12.5, "sector": null}'),
        (3, "BBB", T0, "ok", '{"longName": "Broken", "marketCap": 10'),
        (4, "BBB", T1, "not_found", None),
        (5, "CCC", T0, "ok", "[1, 2]"),
        (6, "DDD", T0, "rate_limited", None),
        (7, "EEE", T0, "ok", None),
    ]
    return spark.createDataFrame(rows, PROFILE_RESPONSES)


def test_parse_profiles_keeps_usable_objects_once(spark):
    parsed = {r.response_id: r for r in P.parse_profiles(responses(spark)).collect()}
    assert sorted(parsed) == [1, 2]
    first, second = parsed[1], parsed[2]
    assert first.company_name == " Café Co "
    assert (first.market_cap, first.pe_ratio, first.audit_risk) == (1500, None, 3)
    assert second.company_name == "Café Co"
    assert (second.market_cap, second.pe_ratio, second.market_sector) == (2500, 12.5, None)


def test_snapshots_use_the_utc_day_and_latest_response(spark):
    snaps = P.fundamentals_snapshot(P.parse_profiles(responses(spark))).collect()
    got = sorted((r.ticker, r.date, r.market_cap, r.pe_ratio) for r in snaps)
    assert got == [("AAA", dt.date(2024, 1, 2), 1500.0, None), ("AAA", dt.date(2024, 1, 3), 2500.0, 12.5)]
    latest = P.latest_fundamentals(P.fundamentals_snapshot(P.parse_profiles(responses(spark)))).collect()
    assert [(r.ticker, r.date) for r in latest] == [("AAA", dt.date(2024, 1, 3))]


def test_rejects_name_the_failed_stage_and_reason(spark):
    watch = spark.createDataFrame(
        [(i, t, dt.date(2020, 1, 1), dt.date(2024, 1, 1), T0) for i, t in
         enumerate(["AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "", "AAA"])],
        WATCHLIST,
    )
    feed = spark.createDataFrame(
        [(1, " AAA ", dt.date(2023, 1, 3), 1.0, 1.0, 1.0, 1.0, 1.0, T0)], BAR_FEED
    )
    resp = responses(spark)
    got = sorted(
        (r.ticker, r.stage, r.reason)
        for r in ingest_rejects(watch, feed, resp, P.parse_profiles(resp)).collect()
    )
    assert got == sorted(
        [(t, "bars", "no_bars") for t in ["BBB", "CCC", "DDD", "EEE", "FFF", ""]]
        + [
            ("BBB", "profile", "bad_json"),
            ("CCC", "profile", "bad_json"),
            ("DDD", "profile", "rate_limited"),
            ("EEE", "profile", "bad_json"),
            ("FFF", "profile", "no_response"),
            ("", "profile", "no_response"),
        ]
    )
    rejected = {r.response_id: r.reason for r in P.rejected_profile_responses(resp).collect()}
    assert rejected == {3: "bad_json", 4: "not_found", 5: "bad_json", 6: "rate_limited", 7: "bad_json"}
