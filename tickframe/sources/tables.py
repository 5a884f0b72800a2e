"""Keyed Parquet tables with whole-or-absent writes.

A store is a folder with one sub-folder per table. Every write is a *commit*:
one Spark write into its own data folder named ``<sequence>-<kind>-<id>``,
followed, once that write has finished, by a one-row commit record naming the
folder. Readers only see folders that have a commit record, so a write that
stopped part-way is invisible and a rerun simply writes again. A ``snapshot``
commit holds the whole table and hides every earlier commit; an ``append``
commit adds rows; a ``replace`` commit holds the rows of one date span and
hides that span in earlier commits; a ``change`` commit holds corrected rows and
the keys of removed ones, and hides those keys in earlier commits.

Appends check the table key before writing. ``on_conflict="error"`` writes
nothing when a batch key is null, repeated, or already stored;
``on_conflict="skip"`` writes only the batch rows whose key is not stored yet,
so a rerun adds nothing. Accepted rows can be mirrored to a headerless CSV
folder. Checks run as Spark jobs (``limit(1)`` probes and anti joins), never by
collecting rows to the driver.

Snapshots and appends count their rows while they write them and keep the number in the commit
record, so the size of a table is known without reading it.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from tickframe.session import fresh_dir

# Change commits that readers put together before a table is written anew.
MAX_CHANGES = 8
_RECORD = "commit string, written_rows bigint"


def _replace_span(folder: str) -> tuple[dt.date, dt.date] | None:
    """The date span a ``replace`` commit covers, read from its folder name."""
    parts = folder.rsplit("/", 1)[1].split("-")
    if len(parts) == 5 and parts[1] == "replace":
        return dt.datetime.strptime(parts[2], "%Y%m%d").date(), dt.datetime.strptime(parts[3], "%Y%m%d").date()
    return None


def _changed_key(folder: str) -> list[str] | None:
    """The key columns of a ``change`` commit, read from its folder name."""
    parts = folder.rsplit("/", 1)[1].split("-")
    return parts[2].split(".") if parts[1] == "change" else None


def changes(fresh: DataFrame, stored: DataFrame, key: list[str], removing: bool = True) -> DataFrame:
    """The rows of ``fresh`` that are not in ``stored``, and the keys only ``stored`` has.

    Besides the columns of ``fresh`` there are ``_gone`` for removed keys, ``_new`` for added
    ones and ``_differs`` where a value differs visibly: doubles by more than 1e-6, others at
    all. With ``removing=False`` stored rows without a fresh one stay.
    """
    values = [f for f in fresh.schema.fields if f.name not in key]
    pack = F.struct(*[f.name for f in values])
    both = fresh.select(*key, pack.alias("_fresh")).join(
        stored.select(*key, pack.alias("_stored")), key, "full" if removing else "left")

    def differs(f: T.StructField) -> Column:
        new, old = F.col("_fresh")[f.name], F.col("_stored")[f.name]
        if isinstance(f.dataType, T.DoubleType):
            return F.coalesce(F.abs(new - old) > 1e-6, new.isNull() != old.isNull())
        return ~new.eqNullSafe(old)

    gone, new = F.col("_fresh").isNull(), F.col("_stored").isNull()
    return both.where(~F.col("_fresh").eqNullSafe(F.col("_stored"))).select(
        *key, *[F.col("_fresh")[f.name].alias(f.name) for f in values], gone.alias("_gone"), new.alias("_new"),
        (~gone & ~new & reduce(lambda a, b: a | b, map(differs, values))).alias("_differs"))


def with_changes(rows: DataFrame, changed: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` after ``changed``, as :func:`changes` gives it, is applied.

    New keys hide nothing, so only corrected and removed ones are looked up.
    """
    kept = rows.join(broadcast_if_small(changed.where(~F.col("_new")).select(*key)), key, "left_anti")
    return kept.select(rows.columns).unionByName(changed.where(~F.col("_gone")).select(rows.columns))


class KeyConflictError(ValueError):
    """A strict append found a null, repeated or already stored key; nothing was written."""


class TableStore:
    """A store with one writer at a time; readers in other sessions see committed writes only."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commits per table with the rows each wrote, read from the records once and then
        # kept current by this writer's own commits.
        self._known: dict[str, dict[str, int | None]] = {}
        # How many earlier rows each change commit hides, by folder.
        self._hides: dict[str, int] = {}
        self._lock = threading.Lock()

    # ------------------------------------------------------------ layout

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def csv_dir(self, table: str) -> str:
        return f"{self.root}/_csv/{table}"

    def _commit_names(self, table: str) -> list[str]:
        with self._lock:
            if table not in self._known:
                try:
                    records = self.spark.read.schema(_RECORD).json(f"{self.table_dir(table)}/commits/*")
                    self._known[table] = {row.commit: row.written_rows for row in records.collect()}
                except AnalysisException:
                    self._known[table] = {}
            return sorted(self._known[table])

    def _commits(self, table: str) -> list[str]:
        """Committed data folders of a table from the latest snapshot on, oldest first.

        Only the commit records (one short row per write) reach the driver.
        """
        names = self._commit_names(table)
        if not names:
            return []
        start = max((i for i, n in enumerate(names) if "-snapshot-" in n), default=0)
        return [f"{self.table_dir(table)}/data/{n}" for n in names[start:]]

    def exists(self, table: str) -> bool:
        return bool(self._commits(table))

    def row_count(self, table: str) -> int | None:
        """Rows of a table by its commit records; None where only reading it can tell.

        That is so after a commit that replaces or corrects rows, and for commits without a count.
        """
        names = [folder.rsplit("/", 1)[1] for folder in self._commits(table)]
        counts = [self._known[table][n] if n.split("-")[1] in ("snapshot", "append") else None for n in names]
        return None if None in counts else sum(counts)

    def read(self, table: str, schema: T.StructType | str) -> DataFrame:
        """The committed rows of a table; an absent table reads as empty.

        Commits whose rows the same later commits hide are read as one scan. A ``replace``
        commit hides the rows of earlier commits whose date lies in its span, by date filters
        that Parquet can use to skip row groups; a ``change`` commit hides the rows of earlier
        commits that share a key. Each row is compared with all later keys at once.
        """
        if not self._commits(table):
            return self.spark.createDataFrame([], schema)
        layers: list[tuple[list[str], list[str], list[str]]] = []
        spans, changed = [], []
        for folder in reversed(self._commits(table)):
            if not layers or layers[-1][1:] != (spans, changed):
                layers.append(([], spans, changed))
            layers[-1][0].append(folder)
            if _replace_span(folder):
                spans = [*spans, folder]
            elif _changed_key(folder) and self._hidden_rows(folder):
                changed = [*changed, folder]
        return reduce(DataFrame.unionByName, [self._layer(schema, *layer) for layer in reversed(layers)])

    def _layer(self, schema: T.StructType | str, folders: list[str], spans: list[str], changed: list[str]) -> DataFrame:
        """The rows of ``folders`` that the later commits ``spans`` and ``changed`` do not hide."""
        rows = self.spark.read.schema(schema).parquet(*folders)
        if any(map(_changed_key, folders)):
            columns, flagged = rows.columns, T.StructType([*rows.schema.fields, T.StructField("_gone", T.BooleanType())])
            rows = self.spark.read.schema(flagged).parquet(*folders).where(~F.coalesce("_gone", F.lit(False))).select(columns)
        for folder in spans:
            rows = rows.where(~F.col("date").between(*map(F.lit, _replace_span(folder))) | F.col("date").isNull())
        if changed:
            key = _changed_key(changed[0])
            hidden = self._hiding_keys(rows.schema, key, changed)
            few = sum(map(self._hidden_rows, changed)) <= BROADCAST_ROW_LIMIT
            rows = rows.join(F.broadcast(hidden) if few else hidden, key, "left_anti")
        return rows

    def _hiding_keys(self, schema: T.StructType, key: list[str], changed: list[str]) -> DataFrame:
        """Keys of corrected and removed rows; new keys hide nothing."""
        fields = [schema[k] for k in key]
        keys = self.spark.read.schema(T.StructType([*fields, T.StructField("_new", T.BooleanType())])).parquet(*changed)
        return keys.where(~F.col("_new")).select(*key)

    def _hidden_rows(self, folder: str) -> int:
        if folder not in self._hides:
            self._hides[folder] = self.spark.read.schema("_new boolean").parquet(folder).where(~F.col("_new")).count()
        return self._hides[folder]

    # ------------------------------------------------------------ writes

    def _write(self, table: str, kind: str, df: DataFrame, mirror_csv: bool = False, count: bool = False) -> str:
        """Writes the rows, then their CSV mirror, then the record that makes both count."""
        written = Observation()
        name, folder = self._write_data(table, kind, df.observe(written, F.count(F.lit(1)).alias("rows")) if count else df)
        if mirror_csv:
            self._mirror(table, name, df.schema)
        self._record(table, name, written.get.get("rows") if count else None)
        return folder

    def _mirror(self, table: str, name: str, schema: T.StructType) -> None:
        rows = self.spark.read.schema(schema).parquet(f"{self.table_dir(table)}/data/{name}")
        rows.write.mode("errorifexists").option("header", False).csv(f"{self.csv_dir(table)}/{name}")

    def _write_data(self, table: str, kind: str, df: DataFrame) -> tuple[str, str]:
        """Writes rows that count only once their commit is recorded; returns its name and folder."""
        self._commit_names(table)
        name = f"{time.time_ns():020d}-{kind}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.table_dir(table)}/data/{name}"
        df.write.mode("errorifexists").parquet(folder)
        return name, folder

    def _record(self, table: str, name: str, rows: int | None = None) -> None:
        record = self.spark.createDataFrame([(name, rows)], _RECORD).coalesce(1)
        record.write.mode("errorifexists").json(f"{self.table_dir(table)}/commits/{name}")
        with self._lock:
            self._known[table][name] = rows

    def write_snapshot(self, table: str, df: DataFrame) -> DataFrame:
        """Replaces the whole table by ``df``; returns the written rows, read back."""
        folder = self._write(table, "snapshot", df, count=True)
        return self.spark.read.schema(df.schema).parquet(folder)

    def append(
        self,
        table: str,
        batch: DataFrame,
        key: list[str],
        on_conflict: str = "skip",
        mirror_csv: bool = False,
    ) -> DataFrame:
        """Appends ``batch`` under key ``key``; returns the accepted rows as written.

        A batch with a null or repeated key is refused. Stored keys are skipped or, with
        ``on_conflict="error"``, refused as well. The batch is computed once: new rows of a series
        go straight to the table, other batches to the shared checkpoint folder first.
        """
        if on_conflict not in ("skip", "error"):
            raise ValueError("on_conflict must be 'skip' or 'error'")
        if on_conflict == "skip" and len(key) == 2 and key[1] == "date":
            return self._append_series(table, batch, key[0], mirror_csv)
        staged = fresh_dir(self.spark, f"staged-{table}")
        batch.write.parquet(staged)
        batch = self.spark.read.schema(batch.schema).parquet(staged)
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        if not batch.where(any_null).isEmpty():
            raise KeyConflictError(f"{table}: batch has a null key")
        if not batch.groupBy(*key).count().where(F.col("count") > 1).isEmpty():
            raise KeyConflictError(f"{table}: batch repeats a key")
        stored_keys = self._overlap(self.read(table, batch.schema), batch, key)[0].select(*key)
        if on_conflict == "error" and not batch.join(stored_keys, key, "left_semi").isEmpty():
            raise KeyConflictError(f"{table}: batch has keys that are already stored")
        accepted = batch if on_conflict == "error" else batch.join(stored_keys, key, "left_anti")
        folder = self._write(table, "append", accepted, mirror_csv, count=True)
        return self.spark.read.schema(batch.schema).parquet(folder)

    def _append_series(self, table: str, batch: DataFrame, series: str, mirror_csv: bool) -> DataFrame:
        """Appends the rows of ``batch`` whose (``series``, date) is not stored, writing only those.

        The stored days of each series meet its rows as one list. So the batch is only ever dealt
        by series, as window functions leave it, and is not shuffled again to compare keys.
        """
        stored = self.read(table, batch.schema).groupBy(series).agg(F.collect_set("date").alias("_stored"))
        again = F.lag("date").over(Window.partitionBy(series).orderBy("date")) == F.col("date")
        known = F.coalesce(F.array_contains("_stored", F.col("date")), F.lit(False))
        fresh = batch.withColumn("_again", F.coalesce(again, F.lit(False))).join(stored, series, "left").where(F.col("_again") | ~known)
        written = Observation()
        name, folder = self._write_data(table, "append", fresh.observe(
            written, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(series).isNull() | F.col("date").isNull()).alias("null_keys"),
            F.count_if("_again").alias("repeated")).select(batch.columns))
        found = written.get
        if found.get("null_keys"):
            raise KeyConflictError(f"{table}: batch has a null key")
        if found.get("repeated"):
            raise KeyConflictError(f"{table}: batch repeats a key")
        if mirror_csv:
            self._mirror(table, name, batch.schema)
        self._record(table, name, found.get("rows"))
        return self.spark.read.schema(batch.schema).parquet(folder)

    @staticmethod
    def _overlap(stored: DataFrame, batch: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
        """Splits stored rows into those inside the batch's date span and the rest.

        Only rows inside the span can share a key with the batch, so key checks
        shuffle those alone; the date filter also lets Parquet skip row groups
        by their statistics. Keys without a date compare against every row.
        """
        if "date" not in key:
            return stored, stored.limit(0)
        span = batch.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        if span.lo is None:
            return stored.limit(0), stored
        inside = F.col("date").between(F.lit(span.lo), F.lit(span.hi))
        return stored.where(inside), stored.where(~inside | F.col("date").isNull())

    def append_log(self, table: str, rows: DataFrame) -> None:
        """Appends rows without a key check, for change logs that readers reduce by key."""
        self._write(table, "append", rows)

    def upsert(self, table: str, batch: DataFrame, key: list[str]) -> DataFrame:
        """Batch rows replace stored rows of the same key; new keys are added.

        For a date key only the batch's date span is rewritten: stored rows in
        the span that the batch does not replace, plus the batch, form one
        ``replace`` commit that hides the span in earlier commits. Rows outside
        the span are neither shuffled nor copied. A stop part-way leaves the
        previous version in place, and merging the same batch twice gives the
        same table. Without a date in the key the merged table is a new snapshot.
        """
        stored = self.read(table, batch.schema)
        if "date" in key:
            span = batch.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
            if span.lo is None:
                return stored
            inside = stored.where(F.col("date").between(F.lit(span.lo), F.lit(span.hi)))
            kept = inside.join(batch.select(*key), key, "left_anti")
            kind = f"replace-{span.lo:%Y%m%d}-{span.hi:%Y%m%d}"
            self._write(table, kind, kept.unionByName(batch))
        else:
            kept = stored.join(batch.select(*key), key, "left_anti")
            self.write_snapshot(table, kept.unionByName(batch))
        return self.read(table, batch.schema)

    def revise(self, table: str, changed: DataFrame, key: list[str]) -> dict[str, int]:
        """Applies ``changed``, as :func:`changes` gives it, in one commit.

        Returns how many rows were added, changed and removed, counted on the written rows so
        that a repeated task counts once. Without any row there is no commit. After
        ``MAX_CHANGES`` such commits the table is written anew as one snapshot.
        """
        return self.commit_revision(table, *self.stage_revision(table, changed, key))

    def stage_revision(self, table: str, changed: DataFrame, key: list[str]) -> tuple[str, DataFrame]:
        """Writes ``changed`` without applying it yet; returns its name and the written rows."""
        name, folder = self._write_data(table, f"change-{'.'.join(key)}", changed)
        return name, self.spark.read.schema(changed.schema).parquet(folder)

    def commit_revision(self, table: str, name: str, changed: DataFrame) -> dict[str, int]:
        """Applies rows that :meth:`stage_revision` wrote."""
        counts = {"added": F.col("_new"), "changed": F.col("_differs"), "removed": F.col("_gone")}
        found = changed.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(flag).alias(n) for n, flag in counts.items()]).first().asDict()
        if rows := found.pop("rows"):
            self._hides[f"{self.table_dir(table)}/data/{name}"] = rows - found["added"]
            self._record(table, name)
        if sum(_changed_key(f) is not None for f in self._commits(table)) > MAX_CHANGES:
            self.write_snapshot(table, self.read(table, changed.drop("_gone", "_new", "_differs").schema))
        return found

    def create_tables(self, tables: dict[str, T.StructType]) -> list[str]:
        """Creates each named table as an empty typed snapshot if it has no commit yet.

        Existing tables keep their rows. Returns the names of the tables created.
        """
        created = []
        for name, schema in tables.items():
            if not self.exists(name):
                self.write_snapshot(name, self.spark.createDataFrame([], schema))
                created.append(name)
        return created

    def sql(self, query: str, tables: dict[str, T.StructType]) -> DataFrame:
        """Runs Spark SQL over the stored tables, each visible as a view under its name."""
        for name, schema in tables.items():
            self.read(name, schema).createOrReplaceTempView(name)
        return self.spark.sql(query)

    def read_csv_mirror(self, table: str, schema: T.StructType) -> DataFrame:
        """The mirrored rows of committed appends."""
        mirrors = [f"{self.csv_dir(table)}/{n}" for n in self._commit_names(table) if "-append-" in n]
        try:
            return self.spark.read.schema(schema).option("header", False).csv(mirrors)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
