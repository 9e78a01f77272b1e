"""A streaming sink that commits every micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tiffin.sources.store import Commit, Store


def build_micro_batch_writer(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    apply_batch: Callable[[Commit, DataFrame], object],
    output_mode: str = "append",
    afterwards: Callable[[], object] | None = None,
) -> DataStreamWriter:
    """Build a writer that calls ``apply_batch`` for each micro-batch. The caller sets a trigger and starts it.

    Spark replays a micro-batch if the query stopped before checkpointing its completion. The store
    updates its batch counters in the same commit as the data, so a replay is detected and skipped.
    ``afterwards`` runs after every micro-batch, including replays, so downstream consumers can catch up.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # With a new checkpoint, the query gets a new ID and its batch IDs restart from 0.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        stream_counter_key = f"{stream_name} increments"
        query_counter_key = f"{stream_name} increments of {query_id}"
        if store.counter(query_counter_key) != store.counter(stream_counter_key):
            raise RuntimeError(
                f"the tables of stream {stream_name} were written under another checkpoint"
            )
        if batch_id >= store.counter(query_counter_key):
            with store.commit() as commit:
                apply_batch(commit, batch_df)
                commit.set_counter(stream_counter_key, batch_id + 1)
                commit.set_counter(query_counter_key, batch_id + 1)
        elif output_mode != "append":
            # Force evaluation: a stateful query only saves its state when the micro-batch is computed.
            batch_df.write.format("noop").mode("append").save()
        if afterwards:
            afterwards()
        store.compact_if_due()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", get_checkpoint_path(store, stream_name))


def get_checkpoint_path(store: Store, stream_name: str) -> str:
    """Return the stream's checkpoint location. Resetting the store starts a new checkpoint."""
    return store.folder.child(f"_checkpoints/{stream_name}-{store.generation}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query and block until it has processed all available data and stopped."""
    writer.trigger(availableNow=True).start().awaitTermination()
