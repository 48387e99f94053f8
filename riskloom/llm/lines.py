"""Line-level deduplication of boilerplate, using an LSM-style index of sorted runs of line hashes.

Documents are ingested in batches, largest ids first. Each batch is sort-merge anti-joined against the existing runs,
and its new lines are written as a new run, each with its owner document. When a level accumulates enough runs, they
are compacted into one run at the next level, so each batch is joined against only a logarithmic number of runs.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    percentile_approx,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm import kernels
from riskloom.llm.columns import (
    inclusive_range,
    select_id_and_text,
    bind_once,
    text_or_empty,
    make_unique_column_name,
)
from riskloom.runtime import (
    prepare_lookup,
    materialize,
    ship_package_for,
    new_scratch_dir,
    get_shuffle_partitions,
    create_local_df,
)
from riskloom.sources import files

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
RUNS_PER_LEVEL = 3
RUN_SCHEMA = "line_hash binary, doc_id bigint"
LINE_SCHEMA = (
    "doc_id bigint, text_hash bigint, line_no int, line_hash binary, batch int"
)


@dataclass(frozen=True, order=True)
class IndexRun:
    """A sorted run of the line hashes first seen in batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    path: str


class LineIndex:
    """An index from line hash to owner document, stored in ``index_dir`` as immutable runs.

    A run is a Parquet table, bucketed and sorted by line hash, so joins and compactions never shuffle it. It becomes
    visible only once fully written, so partial output from a failed job is never read. Superseded runs are not deleted.
    """

    def __init__(
        self, spark: SparkSession, index_dir: str, runs_per_level: int = RUNS_PER_LEVEL
    ):
        if runs_per_level < 2:
            raise ValueError("a compaction merges at least two runs")
        self.spark = spark
        self.folder = index_dir.rstrip("/")
        self.runs_per_level = runs_per_level
        if not files.exists(spark, layout_path := f"{self.folder}/layout.json"):
            files.write_json(
                spark, layout_path, {"buckets": get_shuffle_partitions(spark)}
            )
        self.buckets = files.read_json(spark, layout_path)["buckets"]

    def runs(self) -> list[IndexRun]:
        """Return the runs that have not been superseded by compaction, oldest first."""
        paths = [
            marker.removesuffix("/_SUCCESS")
            for marker in files.find(self.spark, self.folder, "run-*/_SUCCESS")
        ]
        all_runs = [
            IndexRun(
                *map(int, re.search(r"run-(\d+)-(\d+)-level(\d+)-\w+$", path).groups()),
                path,
            )
            for path in paths
        ]
        active_runs = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def owners(self, lines: DataFrame | None = None) -> DataFrame:
        """Return one row per indexed ``line_hash`` with its owner ``doc_id``, limited to hashes in ``lines`` if given."""
        run_dfs = list(map(self._read, self.runs()))
        if lines is not None:
            lookup_hashes = self._by_hash(lines).hint("merge")
            run_dfs = [
                run_df.join(lookup_hashes, "line_hash", "left_semi")
                for run_df in run_dfs
            ]
        return reduce(
            DataFrame.union, run_dfs, create_local_df(self.spark, [], RUN_SCHEMA)
        )

    def next_holders(self) -> "LineIndex":
        """Return a nested index that tracks the next document, after the owner, to contain each line."""
        return LineIndex(self.spark, f"{self.folder}/next", self.runs_per_level)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the distinct hashes in ``lines`` that are not yet indexed, each with its largest ``doc_id``."""
        new_hashes = self._by_hash(lines)
        for run in self.runs():
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        return new_hashes

    def add(self, lines: DataFrame) -> None:
        """Write a batch's unseen lines as a new run and compact any full levels. Replaying a batch adds no lines."""
        runs = self.runs()
        batch_id = runs[-1].last + 1 if runs else 0
        runs.append(self._write(self.unseen(lines), batch_id, batch_id, 0))
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self.runs_per_level
        ):
            merged = reduce(DataFrame.union, map(self._read, level_runs)).repartition(
                self.buckets, "line_hash"
            )
            runs[-len(level_runs) :] = [
                self._write(
                    merged,
                    level_runs[0].first,
                    level_runs[-1].last,
                    level_runs[0].level + 1,
                )
            ]

    def _by_hash(self, lines: DataFrame) -> DataFrame:
        """Return the largest ``doc_id`` per line hash, partitioned to match the runs' buckets."""
        max_doc_ids = lines.groupBy("line_hash").agg(F.max("doc_id").alias("doc_id"))
        is_aligned = self.buckets == get_shuffle_partitions(self.spark)
        return (
            max_doc_ids
            if is_aligned
            else max_doc_ids.repartition(self.buckets, "line_hash")
        )

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> IndexRun:
        path = files.qualify_path(
            self.spark,
            f"{self.folder}/run-{first_batch}-{last_batch}-level{level}-{uuid.uuid4().hex}",
        )
        with self._table_name() as table_name:
            writer = df.write.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
            writer.saveAsTable(table_name, format="parquet", path=path)
        return IndexRun(first_batch, last_batch, level, path)

    def _read(self, run: IndexRun) -> DataFrame:
        with self._table_name() as table_name:
            bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS"
            self.spark.sql(
                f"CREATE TABLE {table_name} ({RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION {{path}}",
                path=run.path,
            )
            return self.spark.table(table_name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
    index: LineIndex | None = None,
    counts: bool = True,
) -> DataFrame:
    """Remove ``text`` lines found in at least ``min_documents`` documents, except in the one with the largest id.

    Lines are split on line feeds and compared by a 128-bit hash after ASCII whitespace trimming and ASCII lowercasing.
    Lines shorter than ``min_chars`` after normalization are always kept. ``batches`` does not affect the result. Given
    an ``index`` from earlier loads, an indexed line keeps its original owner, and the earlier documents that contained
    it count toward the threshold.

    All rows and columns are preserved. With ``counts``, ``n_lines`` (before deduplication) and ``n_dropped`` are added,
    replacing columns of the same names. Null or empty text counts as one empty line and is left unchanged; long texts
    are never truncated. Rows with the same id count as one document, and rows with a null id are excluded from
    deduplication. Empty input produces empty output.
    """
    spark = docs.sparkSession
    scratch_dir = new_scratch_dir(spark, "lines")
    is_incremental = index is not None
    index = index or LineIndex(spark, f"{scratch_dir}/index")
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    quantiles = [i / batches for i in range(batches)]
    bounds = sorted(
        set((texts.agg(percentile_approx("doc_id", quantiles)).first()[0] or [])[1:])
    )
    batch_col = sum(((col("doc_id") <= bound).cast("int") for bound in bounds), lit(0))
    keyed = texts.withColumns({"text_hash": xxhash64("text"), "batch": batch_col})
    hashed = keyed.mapInArrow(
        ship_package_for(partial(_hash_lines, min_chars=min_chars)), LINE_SCHEMA
    )
    hashed.write.partitionBy("batch").parquet(f"{scratch_dir}/lines")
    lines = spark.read.schema(LINE_SCHEMA).parquet(f"{scratch_dir}/lines")
    for batch_id in range(len(bounds) + 1):
        index.add(lines.filter(col("batch") == batch_id))

    non_owner_lines = occurrences = remaining = _find_non_owner_lines(
        lines.drop("batch"), index
    )
    # The owner and a document in the current load count as two; track enough others to reach the threshold.
    for _ in range(min_documents - 2 if is_incremental else 0):
        index = index.next_holders()
        index.add(remaining)
        occurrences = occurrences.unionByName(
            index.owners(non_owner_lines), allowMissingColumns=True
        )
        remaining = _find_non_owner_lines(remaining, index)
    frequent_hashes = occurrences.groupBy("line_hash").agg(
        count_distinct("doc_id").alias("borrowers")
    )
    frequent_hashes = frequent_hashes.filter(
        col("borrowers") + 1 >= min_documents
    ).select("line_hash")
    dropped_col_name = make_unique_column_name(docs, "dropped")
    lines_to_drop = (
        non_owner_lines.join(prepare_lookup(frequent_hashes), "line_hash", "left_semi")
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("line_no").alias("line_nos"))
        .select(struct("*").alias(dropped_col_name))
    )
    dropped = col(dropped_col_name)
    all_lines = split(text_or_empty(), "\n")
    join_condition = (col("doc_id") == dropped["doc_id"]) & (
        xxhash64(text_or_empty()) == dropped["text_hash"]
    )
    retained_lines = bind_once(
        all_lines,
        lambda arr: transform(
            array_except(inclusive_range(0, size(arr) - 1), dropped["line_nos"]),
            lambda i: arr[i],
        ),
    )
    output_columns = {
        "text": when(dropped.isNull(), col("text")).otherwise(
            array_join(retained_lines, "\n")
        )
    }
    if counts:
        output_columns["n_lines"] = size(all_lines).cast("bigint")
        output_columns["n_dropped"] = coalesce(
            array_size(dropped["line_nos"]), lit(0)
        ).cast("bigint")
    return (
        docs.join(prepare_lookup(lines_to_drop), join_condition, "left")
        .withColumns(output_columns)
        .drop(dropped_col_name)
    )


def _find_non_owner_lines(lines: DataFrame, index: LineIndex) -> DataFrame:
    """Return the occurrences of each line outside its owner document.

    The composite join key (hash and id) avoids skew by spreading very frequent lines across all tasks.
    """
    return materialize(
        lines.join(index.owners(lines), ["line_hash", "doc_id"], "left_anti")
    )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in kernels.slice_by_bytes(batch["text"]):
            rows = batch[row_slice]
            lines = pc.split_pattern(pc.ascii_lower(rows["text"]), "\n")
            normalized = pc.ascii_trim_whitespace(lines.flatten())
            eligible_indices = np.flatnonzero(
                pc.utf8_length(normalized).to_numpy() >= min_chars
            )
            row_indices = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
            hashes = map(
                xxhash.xxh3_128_digest,
                normalized.take(eligible_indices).cast(pa.binary()).to_numpy(False),
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "text_hash": rows["text_hash"].take(row_indices),
                    "line_no": (
                        eligible_indices - lines.offsets.to_numpy()[row_indices]
                    ).astype(np.int32),
                    "line_hash": pa.array(list(hashes), pa.binary()),
                    "batch": rows["batch"].take(row_indices),
                }
            )
