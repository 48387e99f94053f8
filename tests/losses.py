"""Fault injection that simulates executor state loss in a Spark session."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

SECONDS_BETWEEN_LOSSES = 0.7
LOSSES = 40


@contextmanager
def losing_executor_state(spark) -> Iterator[list[int]]:
    """Periodically drop all shuffle output and cached blocks. Yield a list of evicted RDD counts, one per round."""
    java_context = spark.sparkContext._jsc
    stop_event = threading.Event()
    eviction_counts = []
    map_output_tracker = java_context.env().mapOutputTracker()
    block_master = java_context.env().blockManager().master()

    def drop_executor_state() -> None:
        while len(eviction_counts) < LOSSES and not stop_event.wait(
            SECONDS_BETWEEN_LOSSES
        ):
            map_output_tracker.removeOutputsOnExecutor(java_context.env().executorId())
            cached_rdd_ids = list(java_context.getPersistentRDDs())
            for rdd_id in cached_rdd_ids:
                block_master.removeRdd(rdd_id, False)
            eviction_counts.append(len(cached_rdd_ids))

    thread = threading.Thread(target=drop_executor_state)
    thread.start()
    try:
        yield eviction_counts
    finally:
        stop_event.set()
        thread.join()
