"""Process a stream in micro-batches with idempotent writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from answerlake.sinks.workspace import Workspace
from answerlake.storage import staging_scope


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], object],
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, label)`` for each micro-batch, checkpointing in the workspace.

    After a failure, Spark replays the incomplete batch with the same rows and label, so a handler
    that labels its writes gets exactly-once semantics. With an ``interval`` such as "5 minutes",
    the query keeps running; otherwise it stops after processing all available input.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart if the checkpoint is discarded; the new query ID keeps labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with staging_scope():
            handler(batch_df, f"batch-{batch_id}-{query_id}")

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", workspace.path("progress"))
        .trigger(**trigger)
        .start()
    )
