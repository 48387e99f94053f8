"""Start streaming queries that write each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.runtime import cached
from riskloom.sources import files
from riskloom.sources.batches import AppendTable, UpsertTable

MIN_ROWS_PER_FILE = 2000

BatchWriter = Callable[[DataFrame, int], None]


def write_coalesced(write_batch: BatchWriter, df: DataFrame, batch_no: int) -> None:
    """Materialize ``df`` at full parallelism, then coalesce and write it to avoid small files."""
    with cached(df):
        write_batch(df.coalesce(1 + df.count() // MIN_ROWS_PER_FILE), batch_no)


def start(
    stream_df: DataFrame,
    table: AppendTable | UpsertTable,
    write_batch: BatchWriter,
    checkpoint: str,
    every: str | None,
    merge_tasks: bool = True,
) -> StreamingQuery:
    """Start a query that writes each micro-batch's new and updated rows to ``table`` through ``write_batch``.

    ``every`` is the trigger interval, such as ``"30 seconds"``. Without it, the query processes the available data
    and stops. Writes are keyed by batch number, so a table that is ahead of ``checkpoint`` is rejected because it
    would ignore the upcoming batches. Set ``merge_tasks=False`` to skip coalescing when ``write_batch`` does expensive
    work. The writer must then size its own output files, and is not called for empty batches.
    """
    committed = table.batch_numbers()
    if committed and not files.exists(
        stream_df.sparkSession, f"{checkpoint}/offsets/{committed[-1]}"
    ):
        raise ValueError(
            f"the output holds batch {committed[-1]}, which the checkpoint {checkpoint} does not know"
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        # State is committed only if the batch is fully consumed, so count it even if it was written before a restart.
        if merge_tasks:
            write_coalesced(write_batch, batch_df, batch_no)
        else:
            with cached(batch_df):
                if batch_df.count():
                    write_batch(batch_df, batch_no)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
