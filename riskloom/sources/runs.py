"""Store job output in immutable run directories.

Each job run writes to a new subdirectory of the output directory and adds a completion marker last. Reruns therefore
never duplicate or overwrite rows, and readers that use :func:`get_latest_run` never see partial output.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import run_concurrently
from riskloom.sources import files

COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Run:
    """The output directory of a single job run."""

    spark: SparkSession
    folder: str

    @property
    def trials_folder(self) -> str:
        """Directory of completed search trials, stored next to the runs so that a restarted job can reuse them."""
        return f"{self.folder.rpartition('/')[0]}/trials"

    def path(self, name: str) -> str:
        """Return the path of ``name`` within this run."""
        return f"{self.folder}/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads the written files."""
        df.write.parquet(self.path(name), partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_tables(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write several tables concurrently and return DataFrames that read the written files."""
        return run_concurrently(
            self.spark, [partial(self.write_table, *table) for table in tables.items()]
        )

    def build_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Like :meth:`write_tables`, but also build the tables concurrently, for builders that trigger Spark jobs."""

        def build_and_write(name: str) -> DataFrame:
            return self.write_table(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, [partial(build_and_write, name) for name in builders]
                ),
            )
        )

    def write_report(self, name: str, df: DataFrame, *order_by: str) -> None:
        """Write a small report, such as one row per model or feature, as a single CSV file with a header."""
        sorted_df = df.repartition(1).sortWithinPartitions(
            *(order_by or df.columns[:1])
        )
        sorted_df.write.csv(self.path(f"{name}.csv"), header=True, escape='"')

    def write_json(self, name: str, data: object) -> None:
        """Write a small set of metrics or settings as a JSON file."""
        files.write_json(self.spark, self.path(f"{name}.json"), data)


@contextmanager
def new_run(spark: SparkSession, output: str) -> Iterator[Run]:
    """Start a run in ``output`` and mark it complete if the ``with`` block exits without an exception."""
    run = Run(
        spark,
        f"{output.rstrip('/')}/run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}",
    )
    yield run
    files.write_json(
        spark, run.path(COMPLETE_MARKER), {"finished_at": datetime.now(UTC).isoformat()}
    )


def get_latest_run(spark: SparkSession, output: str) -> Run:
    """Return the latest completed run in ``output``. Pass a run directory to pin that specific run."""
    markers = files.find(spark, output, COMPLETE_MARKER) or files.find(
        spark, output, f"run-*/{COMPLETE_MARKER}"
    )
    if not markers:
        raise FileNotFoundError(f"no complete run in {output}")
    return Run(spark, markers[-1].rpartition("/")[0])
