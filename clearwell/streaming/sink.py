"""Streaming sink that commits each micro-batch to the warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clearwell.storage.warehouse import Transaction, Warehouse


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Transaction], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` in one transaction per micro-batch.

    The query resumes from the checkpoint for ``name``. ``every`` is the trigger interval, such as
    ``"5 minutes"``; if omitted, the query stops after processing all available data. Spark replays
    the last micro-batch after a crash, so the batch ID is committed with the data to detect replays.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as txn:
            if txn.marks.get(name) == batch_id:
                # Force evaluation: stateful operators save state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(batch_df, txn)
                txn.marks[name] = batch_id

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", str(warehouse.root / "streams" / name)
    ).start()
