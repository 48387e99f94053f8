"""Batch and streaming readers for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import parallelism
from riskloom.sources import files

REPARTITION_BYTES_PER_TASK = 256 * 1024
MIN_SPLIT_BYTES = 4 * 1024**2
MAX_BATCH_BYTES = 64 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory. Raise ``FileNotFoundError`` if it does not exist."""
    return spark.read.parquet(files.require_path(spark, path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name))


def read_bank_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the loans and ledger tables from ``data_dir``."""
    return read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "ledger")


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet file or a (possibly partitioned) Parquet directory."""
    return path.rstrip("/").endswith(".parquet") or bool(
        files.find(spark, path, "{*.parquet,*=*}")
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan ahead of CPU-heavy work if it is too small for Spark to split. Other scans are unchanged."""
    spark = df.sparkSession
    paths = df.inputFiles()
    n_cores = parallelism(spark)
    if len(paths) >= n_cores:
        return df
    total_bytes = sum(
        files.size_in_bytes(spark, path) for path in paths if files.exists(spark, path)
    )
    n_partitions = min(n_cores, total_bytes // REPARTITION_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions > len(paths) and total_bytes < n_cores * MIN_SPLIT_BYTES
        else df
    )


def read_stream(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet directory or a single file, processing any backlog in size-limited micro-batches."""
    if files.is_file(spark, files.require_path(spark, path)):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{files.escape_glob(parent_dir)}{separator}{{{files.escape_glob(filename)}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )
