"""Spark session setup and execution helpers shared by the operators."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from statistics import median_low

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.sizes import estimate_row_bytes
from riskloom.sources import files

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods; above this limit, wide stages run 10x faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
MAX_BROADCAST_BYTES = 64 * 1024**2
MAX_CONCURRENT_JOBS = 16

_setup_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default config the jobs are tuned for, overridden by ``settings``."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set("spark.sql.shuffle.partitions", parallelism(spark))
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not _is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def ship_package_for(func: Callable) -> Callable:
    """Ship this package to the executors so it need not be installed on them, and return ``func`` unchanged."""
    spark = SparkSession.active()
    package_dir = Path(__file__).parent
    with _setup_lock:
        # If the package is not a directory, it was imported from an archive that spark-submit already shipped.
        if package_dir.is_dir() and spark.sparkContext not in _contexts_with_package:
            buffer = io.BytesIO()
            zip_path = f"{new_scratch_dir(spark, package_dir.name)}.zip"
            with zipfile.ZipFile(buffer, "w") as archive:
                for source_file in package_dir.rglob("*.py"):
                    archive.writestr(
                        source_file.relative_to(package_dir.parent).as_posix(),
                        source_file.read_bytes(),
                    )
            files.write_bytes(spark, zip_path, buffer.getvalue())
            spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
            _contexts_with_package.add(spark.sparkContext)
    return func


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so results stay consistent even after executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def pin_scan(rows: DataFrame) -> DataFrame:
    """Plan a file scan once, without persisting it, so every consumer sees the same rows, partitions and order."""
    jdf, spark = rows._jdf, rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def named_jobs(spark: SparkSession, name: str) -> Iterator[None]:
    """Set the call site for this thread's Spark jobs. Otherwise each operation walks the call stack to infer one."""
    sc = spark.sparkContext
    previous_properties = {
        key: sc.getLocalProperty(key) for key in ("callSite.short", "callSite.long")
    }
    for key in previous_properties:
        sc.setLocalProperty(key, name)
    try:
        yield
    finally:
        for key, value in previous_properties.items():
            sc.setLocalProperty(key, value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its estimated size is within :data:`MAX_BROADCAST_BYTES`."""
    return broadcast(df) if _fits_broadcast(df) else df


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join (one row per key) and broadcast it if it is small.

    A larger lookup is shuffled from its checkpoint, which lets adaptive query execution (AQE) split the other side's
    skewed partitions. That is not possible when an aggregate feeds the join directly.
    """
    return broadcast_if_small(materialize(rows))


def get_broadcast_join_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the distinct join keys of ``df`` with a broadcast hint, or ``None`` if they exceed the broadcast limit."""
    keys_df = materialize(df.select(key).distinct())
    return broadcast(keys_df) if _fits_broadcast(keys_df) else None


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    """Prefilter a join input with a shuffle-free semi join on the keys from :func:`get_broadcast_join_keys`, if any."""
    return rows if keys_df is None else rows.join(keys_df, keys_df.columns, "left_semi")


def _fits_broadcast(df: DataFrame) -> bool:
    return (
        df.agg(F.sum(estimate_row_bytes(df.schema))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def cache_bytes(spark: SparkSession) -> int:
    """Estimate total executor storage memory. Assumes identical executors and excludes the driver, which Spark lists."""
    memory_statuses = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    capacities = [memory_statuses.apply(i)._1() for i in range(memory_statuses.size())]
    return max(1, len(capacities) - 1) * median_low(capacities)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], object]],
    limit: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Run independent Spark actions concurrently, up to ``limit`` at a time, and return their results in order."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from small driver-side data, such as fitted values. Reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
