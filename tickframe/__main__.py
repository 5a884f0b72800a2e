"""Command line: run a job on a landing folder.

    python -m tickframe training-dataset LANDING OUT   write the training CSV, print preview and shape
    python -m tickframe model-dataset LANDING OUT      write the model CSV, print preview and shape
    python -m tickframe refresh LANDING STORE          add new rows to every table in the folder STORE, print table shapes
    python -m tickframe refresh LANDING                the same on a new store
    python -m tickframe rebuild LANDING                rebuild from an empty store, print table shapes

A refresh takes ``--start`` and ``--end`` (excluded) of the bars, the run day ``--as-of``, and
``--lookup KIND=FILE`` for each semicolon-separated lookup file to use instead of the landed one.
Without STORE, tables go under ``spark.checkpoint.dir``. Datasets go to a new version folder
under OUT; nothing already under OUT or STORE is deleted.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from tickframe.operators.bars import DEFAULT_END, DEFAULT_START
from tickframe.operators.benchmarks import DEFAULT_AS_OF
from tickframe.operators.datasets import preview
from tickframe.plans import market, refresh
from tickframe.sources.landing import Landing
from tickframe.sources.lookup_files import read_lookup_files
from tickframe.sources.tables import TableStore


def _dataset(spark: SparkSession, df, out: str, rows: int) -> None:
    folder = refresh.write_dataset_csv(df, out)
    written = spark.read.option("header", True).schema(df.schema).csv(folder)
    print(f"written: {folder}")
    preview(written, rows).show(truncate=False)
    print(f"shape: ({written.count()}, {len(written.columns)})")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickframe")
    parser.add_argument("job", choices=["training-dataset", "model-dataset", "refresh", "rebuild"])
    parser.add_argument("landing")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--rows", type=int, default=5)
    parser.add_argument("--start", type=dt.date.fromisoformat, default=DEFAULT_START)
    parser.add_argument("--end", type=dt.date.fromisoformat, default=DEFAULT_END)
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=DEFAULT_AS_OF)
    parser.add_argument("--lookup", action="append", default=[], metavar="KIND=FILE")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tickframe-{args.job}").getOrCreate()
    if args.job in ("training-dataset", "model-dataset"):
        if not args.out:
            parser.error("OUT is required for datasets")
        job = market.training_dataset if args.job == "training-dataset" else market.model_dataset
        _dataset(spark, job(spark, args.landing), args.out, args.rows)
    elif args.job == "refresh" and args.out:
        store = TableStore(spark, args.out)
        files = dict(pair.split("=", 1) for pair in args.lookup)
        lookup = read_lookup_files(spark, files) if files else None
        refresh.refresh(store, Landing(spark, args.landing), args.start, args.end, args.as_of, lookup)
        refresh.stored_shapes(store).show(truncate=False)
    else:
        job = refresh.refresh_tables if args.job == "refresh" else refresh.rebuild_tables
        job(spark, args.landing).show(truncate=False)


if __name__ == "__main__":
    main()
