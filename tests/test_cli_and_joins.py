"""The size-checked broadcast and the command line."""

from __future__ import annotations

import os

from tickframe.__main__ import main
from tickframe.functions.joins import broadcast_if_small


def _has_broadcast_hint(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().logical().toString().lower()


def test_broadcast_only_under_the_limit(spark):
    small = spark.range(3).toDF("ticker")
    assert _has_broadcast_hint(broadcast_if_small(small, limit=5))
    assert not _has_broadcast_hint(broadcast_if_small(small, limit=2))


def test_training_dataset_command_writes_csv_and_prints_shape(spark, tmp_path, capsys):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "training")
    main(["training-dataset", root, out, "--rows", "2"])
    printed = capsys.readouterr().out
    assert "shape: (" in printed and ", 23)" in printed
    from tickframe.operators.datasets import TRAINING_COLUMNS
    from tickframe.plans.market import training_dataset
    from tickframe.plans.refresh import read_dataset_csv

    schema = training_dataset(spark, root).schema
    main(["training-dataset", root, out, "--rows", "0"])
    back = read_dataset_csv(spark, out, schema)
    assert back.columns == TRAINING_COLUMNS
    assert back.count() == training_dataset(spark, root).count()
    assert len([p for p in os.listdir(out) if p.startswith("version-")]) == 2


def test_refresh_command_adds_new_rows_to_a_lasting_store(spark, tmp_path):
    from tickframe.plans.market import watchlist_bars
    from tickframe.schemas import PRICES
    from tickframe.sources.tables import TableStore

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = str(tmp_path / "store")
    bars = watchlist_bars(spark, root)
    lookup = tmp_path / "sectors.csv"
    lookup.write_text("label;symbol\nNowhere;NONE\n")
    main(["refresh", root, folder, "--end", "2023-01-01", "--lookup", f"sector={lookup}"])
    store = TableStore(spark, folder)
    assert store.read("prices", PRICES).count() == bars.where("date < '2023-01-01'").count()
    main(["refresh", root, folder])
    stored = TableStore(spark, folder).read("prices", PRICES)
    assert stored.count() == stored.select("ticker", "date").distinct().count() == bars.count()
