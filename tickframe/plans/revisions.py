"""Keeping every stored table in line with late, re-adjusted and changed deliveries.

A run reads only what landed since the last one. New deliveries are reduced to clean bars and
compared with the stored ones, which gives the changed bars. Indicators and labels are worked
out again only where their windows reach a changed bar; everything else stays as it is. Tables
whose size is bounded by the lookup files and the calendar (benchmarks, macro values) are
derived anew from the stored clean bars.

The clean bars and the mark of the last run are written last: a run that stops part-way is
simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.joins import broadcast_if_small
from tickframe.operators import bars as B
from tickframe.operators import benchmarks as BM
from tickframe.operators import indicators as I
from tickframe.operators import macro as M
from tickframe.operators import profiles as P
from tickframe.operators.incremental import FEATURE_HISTORY, LABEL_HISTORY
from tickframe.plans.recurring import RUN_DAYS
from tickframe.plans.refresh import KEY, TABLES, together
from tickframe.schemas import ASSETS, BENCHMARK_KINDS, PRICES, PROFILE_COLUMNS
from tickframe.session import fresh_dir, joins_within_series
from tickframe.sources.landing import LandingOn
from tickframe.sources.lookup_files import read_lookup_files
from tickframe.sources.tables import TableStore, changes, with_changes

ALWAYS, FOREVER = dt.date(1800, 1, 1), dt.date(9999, 12, 31)
MARK = "run_date date, start date, end date"
REPORT = "run_date date, table_name string, rows_added bigint, rows_changed bigint, rows_removed bigint, rows_stored bigint"


def earliest_changes(changed: DataFrame, wanted: DataFrame, wanted_before: DataFrame) -> DataFrame:
    """(ticker, since): the first day from which a symbol's rows may differ from the stored ones.

    That is its earliest changed bar, or its whole history if it was not requested before or
    is no longer.
    """
    bars = changed.join(wanted, "ticker", "left_semi").groupBy("ticker").agg(F.min("date").alias("since"))
    came, went = wanted.join(wanted_before, "ticker", "left_anti"), wanted_before.join(wanted, "ticker", "left_anti")
    whole = came.unionByName(went).withColumn("since", F.lit(ALWAYS))
    return bars.unionByName(whole).groupBy("ticker").agg(F.min("since").alias("since"))


def replaceable_bars(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The stored bars of the symbols and years in ``delivered``; no others meet a delivered bar."""
    year = F.year("date").alias("year")
    years = broadcast_if_small(delivered.select("ticker", year).distinct())
    return stored.select("*", year).join(years, ["ticker", "year"], "left_semi").select(stored.columns)


def reached_bars(bars: DataFrame, touched: DataFrame) -> DataFrame:
    """The bars of touched symbols from ``since`` on and those before it that windows reach.

    ``back`` numbers the earlier bars backwards from 1 and is 0 from ``since`` on.
    """
    latest_first = Window.partitionBy("ticker").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    numbered = bars.join(touched, "ticker").withColumn("back", F.count_if(F.col("date") < F.col("since")).over(latest_first))
    return numbered.where(F.col("back") <= FEATURE_HISTORY + LABEL_HISTORY)


def bars_near_changes(bars: DataFrame) -> DataFrame:
    """The bars that are needed to work out again what changed bars (column ``changed``) have a part in.

    ``features`` and ``labels`` number the runs of successive bars whose indicators or labels may
    differ, and are null elsewhere.
    """
    onward, back = (Window.partitionBy("ticker").orderBy(day) for day in (F.col("date"), F.col("date").desc()))
    changed_bar = F.when(F.col("changed"), F.col("bar"))
    placed = bars.withColumn("bar", F.row_number().over(onward)).select(
        "*", (F.col("bar") - F.max(changed_bar).over(onward)).alias("since_change"), (F.min(changed_bar).over(back) - F.col("bar")).alias("to_change"))

    def run(reached: Column) -> Column:
        reached = F.coalesce(reached, F.lit(False))
        return F.when(reached, F.count_if(~reached).over(onward))

    numbered = placed.select("*", run(F.col("since_change") <= FEATURE_HISTORY).alias("features"), run(F.col("to_change") <= LABEL_HISTORY).alias("labels"))
    near = (F.col("since_change") <= FEATURE_HISTORY) | (F.col("to_change") <= FEATURE_HISTORY)
    return numbered.where(near).select(*bars.columns, "features", "labels")


def spans_of(near: DataFrame, run: str, touched: DataFrame) -> DataFrame:
    """(ticker, first, last) of each run of bars, and all days of symbols that are worked out anew."""
    runs = near.where(F.col(run).isNotNull() & (F.col("since") > F.lit(ALWAYS))).groupBy("ticker", run).agg(
        F.min("date").alias("first"), F.max("date").alias("last")).drop(run)
    whole = touched.where(F.col("since") == F.lit(ALWAYS)).select("ticker", F.lit(ALWAYS).alias("first"), F.lit(FOREVER).alias("last"))
    return runs.unionByName(whole)


def in_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """The rows whose day lies in a span of their symbol."""
    inside = (rows["ticker"] == spans["ticker"]) & rows["date"].between(spans["first"], spans["last"])
    return rows.join(spans, inside, "left_semi")


def apply_run(
    store: TableStore, root: str, day: dt.date, start: dt.date = B.DEFAULT_START, end: dt.date = B.DEFAULT_END,
    symbols: DataFrame | None = None, lookup_lines: DataFrame | None = None,
) -> list[tuple]:
    """Brings all tables in line with what had landed by ``day``; one report row per table.

    A store that is empty, or that was last run for a later day, is worked out from all rows.
    """
    spark = store.spark
    mark = store.read("_mark", MARK).first()
    last = mark.run_date if mark and mark.run_date <= day else None
    every, landed = LandingOn(spark, root, day), LandingOn(spark, root, day, last)
    whole = last is None

    def stored(name: str) -> DataFrame:
        return store.read(name, TABLES[name][0])

    # Clean bars of all symbols: new deliveries are later than every stored one.
    bars_before = store.read("_bars", PRICES)
    compared = bars_before if whole else replaceable_bars(bars_before, B.landed_bars(landed.bar_feed))
    staged, changed = store.stage_revision("_bars", changes(B.clean_bars(landed.bar_feed), compared, KEY, removing=whole), KEY)
    marked = with_changes(bars_before.withColumn("changed", F.lit(False)), changed.withColumn("changed", F.lit(True)), KEY)
    bars = marked.drop("changed")

    wanted = B.requested_symbols(every.watchlist if symbols is None else symbols)
    wanted_before = store.read("_symbols", "ticker string")
    if whole or (mark.start, mark.end) != (start, end):
        touched = wanted.unionByName(wanted_before).distinct().withColumn("since", F.lit(ALWAYS))
    else:
        touched = earliest_changes(changed, wanted, wanted_before).where(F.col("since") < F.lit(end))
    touched = store.write_snapshot("_touched", touched)
    in_range = B.in_date_range(marked.join(broadcast_if_small(wanted), "ticker", "left_semi"), start, end)
    reached = reached_bars(in_range, touched).drop("back").withColumn("changed", F.col("changed") | (F.col("since") == F.lit(ALWAYS)))
    near = store.write_snapshot("_reached_bars", bars_near_changes(reached))
    series = near.select(*PRICES.fieldNames())
    features_in, labels_in = (
        broadcast_if_small(store.write_snapshot(f"_{run}_spans", spans_of(near, run, touched))) for run in ("features", "labels"))

    # Profiles: a later response replaces an earlier one; looked-up benchmarks are attached to all.
    parsed = store.write_snapshot("_new_profiles", P.parse_profiles(landed.profile_responses))
    latest = P.latest_profiles(parsed)
    if not whole:
        earlier = stored("assets").select("ticker", *PROFILE_COLUMNS, "updated_at")
        latest = earlier.join(latest, "ticker", "left_anti").unionByName(latest)
    lookup = BM.benchmark_lookup(every.benchmark_dim if lookup_lines is None else lookup_lines)
    assets = store.write_snapshot("_assets", BM.attach_benchmarks(latest, lookup).select(*ASSETS.fieldNames()))
    benchmark_bars = store.write_snapshot(
        "_benchmark_bars", BM.used_bars(bars, BM.distinct_benchmarks(assets), day))
    observed = M.parse_macro_series(every.macro_observations)
    macro = M.macro_dataset(M.inflation_yoy(observed), M.interest_rate(observed), M.vix_from_bars(bars, day))

    fresh = {
        "prices": (in_spans(series, features_in), in_spans(stored("prices"), features_in)),
        "features": (in_spans(I.price_features(series), features_in), in_spans(stored("features"), features_in)),
        "targets": (in_spans(I.forward_targets(series), labels_in), in_spans(stored("targets"), labels_in)),
        "fundamentals": (P.fundamentals_snapshot(parsed), stored("fundamentals")),
        "assets": (assets, stored("assets")),
        **{f"{k}_prices": (BM.benchmark_prices_from(benchmark_bars, assets, k, day), stored(f"{k}_prices")) for k in BENCHMARK_KINDS},
        **{f"etf_features_{k}": (BM.etf_features_from(benchmark_bars, assets, [k], day), stored(f"etf_features_{k}")) for k in BENCHMARK_KINDS},
        "macro": (macro, stored("macro")),
    }
    rows_before = {r.table_name: r.rows_stored for r in store.read("_last_report", REPORT).collect()}

    def revise(name: str) -> tuple:
        (new, old), (schema, key, _) = fresh[name], TABLES[name]
        removing = whole or name != "fundamentals"
        n = store.revise(name, changes(new.select(*schema.fieldNames()), old, key, removing), key)
        return day, name, n["added"], n["changed"], n["removed"], rows_before.get(name, 0) + n["added"] - n["removed"]

    with joins_within_series(spark):
        report = together(*[lambda name=name: revise(name) for name in fresh])
    store.write_snapshot("_last_report", spark.createDataFrame(report, REPORT))
    store.write_snapshot("_symbols", wanted)
    store.commit_revision("_bars", staged, changed)
    store.write_snapshot("_mark", spark.createDataFrame([(day, start, end)], MARK))
    return report


def apply_revisions(
    spark: SparkSession, root: str, store_folder: str | None = None, run_days: tuple[dt.date, ...] = RUN_DAYS,
    start: dt.date = B.DEFAULT_START, end: dt.date = B.DEFAULT_END, symbols: DataFrame | None = None, lookup_files: dict[str, str] | None = None,
) -> DataFrame:
    """One correcting run per day, in date order; one row per run and table with what it changed.

    The tables stay in ``store_folder`` for later runs and processes; without one they go to a
    new folder under the checkpoint folder. ``symbols`` and ``lookup_files`` take the place of
    the landed watchlist and benchmark table.
    """
    store = TableStore(spark, store_folder or fresh_dir(spark, "revisions"))
    lookup = read_lookup_files(spark, lookup_files) if lookup_files else None
    report = [row for day in sorted(run_days) for row in apply_run(store, root, day, start, end, symbols, lookup)]
    return spark.createDataFrame(report, REPORT)
