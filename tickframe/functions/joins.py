"""Join helpers with an explicit size check before any broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side above this many rows is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks ``df`` for broadcast only after counting it under ``limit`` rows.

    Used for sides whose size is bounded by the data model (the lookup files,
    one row per calendar day, the benchmark symbols in use). The count is a
    small job on such a side; past the limit the plain DataFrame is returned
    and Spark picks a shuffle join.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df
