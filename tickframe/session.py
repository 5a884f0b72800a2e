"""Session-level helpers: where jobs keep durable intermediate output.

Jobs that write tables or cut lineage use the shared folder named by the
cluster in ``spark.checkpoint.dir``. Only when that setting is absent and the
session runs in local mode (tests, a laptop) does the library pick a fresh
scratch folder of its own; on a cluster a missing setting is an error, since a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared durable folder of this session, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickframe-"))
    else:
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and returns it read from there.

    Used for an intermediate that several branches of one job read: the
    branches then share one computation (Catalyst would otherwise push each
    branch's filters into its own copy of the plan), and its lineage is cut.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def joins_within_series(spark: SparkSession) -> Iterator[None]:
    """Lets joins by symbol and day use rows as window functions leave them, dealt by symbol alone.

    Otherwise Spark shuffles them once more by both columns.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)
