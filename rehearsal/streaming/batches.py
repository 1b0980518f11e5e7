"""Write streaming micro-batches to a table store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rehearsal.sources.folders import scratch_scope
from rehearsal.sources.table_store import TableStore


def foreach_batch_idempotent(
    stream_df: DataFrame,
    store: TableStore,
    batch_handler: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Return a writer that calls ``batch_handler(batch_df, label)`` for each uncommitted batch.

    The handler must commit to ``store`` with that label. Spark retries the last batch after a
    crash, and the label shows whether it was already committed. The checkpoint is kept inside the
    store so that batch IDs and commits stay in sync.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if not store.has_commit(label):
            with scratch_scope():
                batch_handler(batch_df, label)

    writer = stream_df.writeStream.foreachBatch(process_if_uncommitted)
    return writer.option("checkpointLocation", f"{store.path}/_checkpoint")


def catch_up(writer: DataStreamWriter) -> None:
    """Start or resume a streaming query, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
