"""Parquet tables written in numbered batches with exactly-once semantics.

A batch is written to ``batch_no=N/attempt=ID`` and is committed once Spark writes its ``_SUCCESS`` marker. Writes are
idempotent per batch number, and output from failed attempts is never read. A table supports one writer at a time.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from riskloom.runtime import create_local_df
from riskloom.sources import files

BATCH_NO = "batch_no"
SNAPSHOT = "snapshot"
MAX_LISTED_KEYS = 1000
RUNS_PER_LEVEL = 4
ROWS_PER_WRITE_TASK = 2_000_000


def build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate for Parquet row group pruning: an IN list for small key sets, otherwise a min/max range."""
    n_keys, min_key, max_key = keys_df.agg(count("*"), F.min(key), F.max(key)).first()
    if n_keys > MAX_LISTED_KEYS:
        return col(key).between(min_key, max_key)
    return col(key).isin([value for (value,) in keys_df.select(key).collect()])


def get_or_store_setting(spark: SparkSession, path: str, value: object) -> object:
    """Read a setting that stored data depends on from ``path``, initializing it to ``value`` if it is absent."""
    if not files.exists(spark, path):
        files.write_json(spark, path, value)
    return files.read_json(spark, path)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table containing the union of its committed batches."""

    spark: SparkSession
    folder: str
    schema: str

    def committed(self, batch_no: int | str = "*") -> dict[int, str]:
        """Map each committed batch number to its directory, in ascending order."""
        markers = files.find(
            self.spark, self.folder, f"{BATCH_NO}={batch_no}/attempt=*/_SUCCESS"
        )
        batch_dirs = [marker.rpartition("/")[0] for marker in markers]
        return dict(
            sorted(
                (int(path.split("/")[-2].partition("=")[2]), path)
                for path in batch_dirs
            )
        )

    def batch_numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return list(self.committed())

    def append(
        self,
        df: DataFrame,
        batch_no: int,
        tag: str = "rows",
        partition_by: str | None = None,
    ) -> None:
        """Append ``df`` as batch ``batch_no``, unless that batch is already committed."""
        if not self.committed(batch_no):
            conformed_df = df.to(StructType.fromDDL(self.schema))
            writer = conformed_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            attempt_dir = (
                f"{self.folder}/{BATCH_NO}={batch_no}/attempt={uuid.uuid4().hex}-{tag}"
            )
            writer.parquet(attempt_dir, partitionBy=partition_by)

    def read(self, batch_dirs: Sequence[str] | None = None) -> DataFrame:
        """Read all committed batches, or only ``batch_dirs``, including the ``batch_no`` column."""
        batch_dirs = (
            list(self.committed().values()) if batch_dirs is None else batch_dirs
        )
        schema = f"{self.schema}, {BATCH_NO} bigint"
        if not batch_dirs:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*batch_dirs)
            .drop("attempt")
        )


class UpsertTable:
    """A merge-on-read table in which each batch upserts rows by key.

    A batch stores only the changed rows. Every ``snapshot_every`` batches a full snapshot is written instead, which
    bounds the merge cost of a read and lets a retention policy drop earlier batches. The writer caches the active
    batch directories after each write, so a stream lists the table directory only at startup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 20,
    ):
        self._batches = AppendTable(spark, path, schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._live_after: dict[int, list[str]] = {}

    def batch_numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return self._batches.batch_numbers()

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Upsert ``df`` (at most one row per key) as batch ``batch_no``, unless that batch is already committed."""
        active_dirs = self._live_folders(batch_no - 1)
        if len(active_dirs) < self._snapshot_every:
            self._batches.append(df, batch_no)
        else:
            existing_df = self._batches.read(active_dirs)
            versions_df = existing_df.union(
                df.withColumn(BATCH_NO, lit(batch_no)).select(*existing_df.columns)
            )
            self._batches.append(self._newest(versions_df), batch_no, SNAPSHOT)
        batch_dir = self._batches.committed(batch_no)[batch_no]
        self._live_after = {
            batch_no: (
                [batch_dir]
                if batch_dir.endswith(SNAPSHOT)
                else [*active_dirs, batch_dir]
            )
        }

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the latest row for each key, optionally as of batch ``as_of`` (inclusive)."""
        active_dirs = self._live_folders(as_of)
        versions_df = self._batches.read(active_dirs)
        return (
            self._newest(versions_df)
            if len(active_dirs) > 1
            else versions_df.drop(BATCH_NO)
        )

    def _live_folders(self, as_of: int | None) -> list[str]:
        """Return the batch directories from the latest snapshot onward, scanning newest first to skip older batches."""
        if as_of in self._live_after:
            return self._live_after[as_of]
        names = files.names_in(self._batches.spark, self._batches.folder)
        active_dirs = []
        batch_numbers = [
            int(name.partition("=")[2]) for name in names if name.startswith(BATCH_NO)
        ]
        for batch_no in sorted(
            (n for n in batch_numbers if as_of is None or n <= as_of), reverse=True
        ):
            active_dirs[:0] = self._batches.committed(batch_no).values()
            if active_dirs and active_dirs[0].endswith(SNAPSHOT):
                break
        return active_dirs

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc(BATCH_NO))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age", BATCH_NO)
        )


class _CompactionRun(NamedTuple):
    """A sorted run covering batches ``first`` through ``last`` at compaction level ``level``."""

    first: int
    last: int
    level: int
    folder: str


class BucketedTable:
    """An append-only table that prunes key lookups to the relevant buckets and row groups, regardless of table size.

    Rows must have a ``bucket`` column of bounded cardinality. Data is partitioned by bucket and sorted by ``key``.
    Appends periodically compact earlier runs into the new batch, so a read opens only a logarithmic number of runs.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self._spark = spark
        self._schema = schema
        self._key = key
        self._batches = AppendTable(spark, path, f"{schema}, bucket bigint")
        self._live_after: dict[int, list[_CompactionRun]] = {}

    def batch_numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return self._batches.batch_numbers()

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Append ``df`` as batch ``batch_no``, unless that batch is already committed."""
        retained_runs, merged_runs, level = list(self._runs(batch_no - 1)), [], 0
        while (
            len(level_runs := [run for run in retained_runs if run.level == level])
            >= RUNS_PER_LEVEL - 1
        ):
            retained_runs, merged_runs, level = (
                retained_runs[: -len(level_runs)],
                level_runs + merged_runs,
                level + 1,
            )
        first_batch = merged_runs[0].first if merged_runs else batch_no
        if not self._batches.committed(batch_no):
            df = df.to(StructType.fromDDL(self._batches.schema))
            for run in merged_runs:
                df = df.union(
                    self._spark.read.schema(self._batches.schema).parquet(run.folder)
                )
            # Salt with a hash of the whole row to spread a hot key across several tasks.
            n_tasks = 1 + df.count() // ROWS_PER_WRITE_TASK
            sort_cols = ("bucket", self._key)
            sorted_df = df.repartitionByRange(
                n_tasks, *sort_cols, xxhash64(*df.columns)
            ).sortWithinPartitions(*sort_cols)
            self._batches.append(
                sorted_df, batch_no, f"{level}-{first_batch}", partition_by="bucket"
            )
        new_run = _CompactionRun(
            first_batch, batch_no, level, self._batches.committed(batch_no)[batch_no]
        )
        self._live_after = {
            batch_no: [*retained_runs, new_run],
            batch_no - 1: [*retained_runs, *merged_runs],
        }

    def around(self, keys_df: DataFrame, as_of: int) -> DataFrame:
        """Read rows matching the buckets and keys in ``keys_df`` as of batch ``as_of``. May include extra rows."""
        runs = self._runs(as_of)
        buckets = (
            ",".join(
                str(bucket)
                for (bucket,) in keys_df.select("bucket").distinct().collect()
            )
            if runs
            else ""
        )
        pattern = f"bucket={{{buckets}}}"
        paths = [
            path
            for run in runs
            if buckets
            for path in files.find(self._spark, run.folder, pattern)
        ]
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(*paths)
            .filter(build_pushdown_filter(keys_df, self._key))
        )

    def _runs(self, as_of: int) -> list[_CompactionRun]:
        """Return the active runs as of batch ``as_of``. The writer caches them, so it lists the table only once."""
        for cached_batch, cached_runs in self._live_after.items():
            if cached_batch <= as_of:
                return cached_runs
        active_runs = []
        for last_batch, batch_dir in reversed(self._batches.committed().items()):
            if last_batch <= as_of and (
                not active_runs or last_batch < active_runs[0].first
            ):
                level, first_batch = map(int, batch_dir.split("-")[-2:])
                active_runs.insert(
                    0, _CompactionRun(first_batch, last_batch, level, batch_dir)
                )
        return active_runs
