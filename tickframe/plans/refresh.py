"""The daily refresh: build and store every table for the watchlist in one run.

One pass over the bar feed yields the clean bars of the watchlist, of every
symbol the lookup files name and of the volatility index; it is written once
and feeds prices, features, labels, benchmark tables and the macro table. One
parse of the profile responses feeds fundamentals and assets. Two further
scans read the feed for the quality reports (invalid bars, delivered symbols). Every table
is appended with its key checked (keys already stored are skipped, so a rerun
adds nothing), and the tables that have a CSV mirror get the accepted rows.

Intermediate inputs that several tables share (the run's bars, the parsed
profiles, the stored assets) are written once and read back, which cuts their
lineage: a lost executor recomputes from the written table, not from the feed.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import bars as B
from tickframe.operators import benchmarks as BM
from tickframe.operators import datasets as DS
from tickframe.operators import indicators as I
from tickframe.operators import macro as M
from tickframe.operators import profiles as P
from tickframe.operators import quality as Q
from tickframe.operators import stats as ST
from tickframe.schemas import (
    ASSETS,
    BENCHMARK_KINDS,
    BENCHMARK_PRICES,
    FEATURES,
    FUNDAMENTALS,
    MACRO,
    PRICES,
    TARGETS,
)
from tickframe.functions.joins import broadcast_if_small
from tickframe.session import fresh_dir
from tickframe.sources.landing import Landing
from tickframe.sources.tables import TableStore

KEY = ["ticker", "date"]
# Independent table writes submitted at once.
WRITE_CONCURRENCY = 4

# Stored tables: name -> (schema, key, mirrored to CSV).
TABLES = {
    "prices": (PRICES, KEY, False),
    "features": (FEATURES, KEY, False),
    "targets": (TARGETS, KEY, True),
    "fundamentals": (FUNDAMENTALS, KEY, False),
    "assets": (ASSETS, ["ticker"], True),
    "sector_prices": (BENCHMARK_PRICES, KEY, True),
    "industry_prices": (BENCHMARK_PRICES, KEY, True),
    "market_prices": (BENCHMARK_PRICES, KEY, True),
    "etf_features_sector": (FEATURES, KEY, True),
    "etf_features_industry": (FEATURES, KEY, True),
    "etf_features_market": (FEATURES, KEY, True),
    "macro": (MACRO, ["date"], True),
}


def refresh(
    store: TableStore,
    land: Landing,
    start: dt.date = B.DEFAULT_START,
    end: dt.date = B.DEFAULT_END,
    as_of: dt.date = BM.DEFAULT_AS_OF,
    lookup_lines: DataFrame | None = None,
    symbols: DataFrame | None = None,
    reports: bool = True,
) -> None:
    """Builds every table from the landing folder and appends it to ``store``.

    ``lookup_lines`` takes the place of the landed ``benchmark_dim`` table and ``symbols``
    (column ``ticker``) that of the watchlist. ``reports`` adds the tables of rejected rows.
    """

    store.create_tables({name: schema for name, (schema, _, _) in TABLES.items()})

    def put(name: str, df: DataFrame) -> None:
        schema, key, mirror = TABLES[name]
        store.append(name, df.select(*schema.fieldNames()), key, "skip", mirror_csv=mirror)

    # One pass over the feed: watchlist bars, candidate benchmark bars and the
    # volatility index, each over a superset of its window, written once.
    spark = store.spark
    watchlist = land.watchlist if symbols is None else symbols
    symbols = B.requested_symbols(watchlist)
    lookup = BM.benchmark_lookup(land.benchmark_dim if lookup_lines is None else lookup_lines)
    index = spark.createDataFrame([(M.VOLATILITY_INDEX,)], "ticker string")
    slack = dt.timedelta(days=3)
    bench_start = B.trailing_start(as_of, BM.TRAILING_MONTHS) - slack
    index_start = B.trailing_start(as_of, M.VIX_MONTHS) - slack
    after = as_of + dt.timedelta(days=1)
    requests = (
        B.range_request(symbols, start, end)
        .unionByName(B.range_request(BM.lookup_symbols(lookup), bench_start, after))
        .unionByName(B.range_request(index, index_start, after))
    )
    lo, hi = min(start, bench_start, index_start), max(end, after)
    staged, parsed = together(
        lambda: store.write_snapshot("_run_bars", B.requested_bars(land.bar_feed, requests, lo, hi)),
        lambda: store.write_snapshot("_run_profiles", P.parse_profiles(land.profile_responses)),
    )

    def run_bars() -> DataFrame:
        return B.in_date_range(staged.join(broadcast_if_small(symbols), "ticker", "left_semi"), start, end)

    def macro() -> DataFrame:
        parsed_macro = M.parse_macro_series(land.macro_observations)
        vix = M.vix_from_bars(staged, as_of)
        return M.macro_dataset(M.inflation_yoy(parsed_macro), M.interest_rate(parsed_macro), vix)

    rejected = [
        lambda: store.write_snapshot("profile_rejects", P.rejected_profile_responses(land.profile_responses)),
        lambda: store.write_snapshot("macro_rejects", M.macro_date_rejects(land.macro_observations)),
        lambda: store.write_snapshot("bar_quarantine", Q.invalid_bars(land.bar_feed)),
        lambda: store.write_snapshot(
            "ingest_rejects", Q.ingest_rejects(watchlist, land.bar_feed, land.profile_responses, parsed)
        ),
    ]
    together(
        lambda: put("prices", run_bars()),
        lambda: put("features", I.price_features(run_bars())),
        lambda: put("targets", I.forward_targets(run_bars())),
        lambda: put("fundamentals", P.fundamentals_snapshot(parsed)),
        lambda: put("assets", BM.attach_benchmarks(P.latest_profiles(parsed), lookup)),
        lambda: put("macro", macro()),
        *(rejected if reports else []),
    )

    assets = store.read("assets", ASSETS)
    together(
        *[
            (lambda k=kind: put(f"{k}_prices", BM.benchmark_prices_from(staged, assets, k, as_of)))
            for kind in BENCHMARK_KINDS
        ],
        *[
            (lambda k=kind: put(f"etf_features_{k}", BM.etf_features_from(staged, assets, [k], as_of).drop("kind")))
            for kind in BENCHMARK_KINDS
        ],
    )


def together(*writes):
    """Runs independent writes as concurrent Spark jobs; returns their results, raises the first failure.

    Each write is its own Spark job; submitting them from a few threads lets
    the scheduler overlap their small stages instead of running them one by one.
    """
    with ThreadPoolExecutor(max_workers=WRITE_CONCURRENCY) as pool:
        futures = [pool.submit(w) for w in writes]
        return [f.result() for f in futures]


def stored_shapes(store: TableStore) -> DataFrame:
    """Row and column counts of every stored table.

    Rows were counted while they were written; only tables with corrected rows are read.
    """
    rows = {name: store.row_count(name) for name in TABLES}
    known = [(name, n, len(TABLES[name][0])) for name, n in rows.items() if n is not None]
    shapes = store.spark.createDataFrame(known, "table_name string, row_count bigint, column_count int")
    unknown = {name: store.read(name, TABLES[name][0]) for name, n in rows.items() if n is None}
    return shapes.unionByName(ST.table_shapes(unknown)) if unknown else shapes


def write_dataset_csv(df: DataFrame, path: str) -> str:
    """Writes a dataset as CSV with a header into a new version folder under ``path``.

    Each write lands in ``<path>/version-<n>``, ``n`` increasing, so the newest
    folder replaces earlier ones for readers (``read_dataset_csv``) while
    nothing already at ``path`` is deleted. The output is a folder of part
    files; for a sorted dataset the parts are in sort order. A single physical
    file would funnel every row through one task, so it is not produced here.
    Returns the folder written.
    """
    folder = f"{path.rstrip('/')}/version-{time.time_ns():020d}"
    df.write.mode("errorifexists").option("header", True).csv(folder)
    return folder


def read_dataset_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest version written by ``write_dataset_csv`` under ``path``."""
    versions = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(f"{path.rstrip('/')}/version-*")
    newest = versions.select(F.max(F.regexp_extract("path", r"/(version-\d+)/", 1)).alias("v")).first().v
    return spark.read.schema(schema).option("header", True).csv(f"{path.rstrip('/')}/{newest}")


def refresh_tables(spark: SparkSession, root: str) -> DataFrame:
    """One refresh run on a store that already holds the landed prices; returns table shapes."""
    land = Landing(spark, root)
    store = TableStore(spark, fresh_dir(spark, "refresh"))
    store.write_snapshot("prices", land.stored_prices.select(*PRICES.fieldNames()))
    refresh(store, land)
    return stored_shapes(store)


def rebuild_tables(spark: SparkSession, root: str) -> DataFrame:
    """Refresh from an empty store, then rebuild and export the model dataset; returns table shapes."""
    land = Landing(spark, root)
    store = TableStore(spark, fresh_dir(spark, "rebuild"))
    refresh(store, land)
    bars = store.read("prices", PRICES)
    model = DS.model_dataset(bars, store.read("fundamentals", FUNDAMENTALS))
    folder = write_dataset_csv(model, f"{store.root}/exports/model_dataset")
    exported = spark.read.schema(model.schema).option("header", True).csv(folder)
    return stored_shapes(store).unionByName(ST.table_shapes({"model_dataset": exported}))
