"""Write streams to versioned tables with exactly-once semantics per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.operators.joins import salt_join_inputs
from milepost.settings import BROADCAST_ROWS
from milepost.sources.scratch import counted, releasing_staged, stage
from milepost.sources.snapshots import TableChange, SnapshotStore

_SALT_BUCKETS = 16


def run_stream(
    stream: DataFrame,
    store: SnapshotStore,
    build_changes: Callable[[DataFrame], dict[str, TableChange]],
    mode: str = "append",
) -> StreamingQuery:
    """Publish ``build_changes(batch)`` for every available micro-batch, then stop.

    A batch's changes and its ID are committed atomically. Spark replays a batch if the query stopped
    before checkpointing it as complete; the stored ID prevents it from being applied twice.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with releasing_staged():
            # Staging evaluates the batch once, however often it is read, and commits any streaming state.
            staged_batch = stage(batch, reader=store.spark)
            if batch_id > store.last_batch:
                store.publish(build_changes(staged_batch), batch=batch_id)

    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{store.folder}/progress")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if store.last_batch < 0:
        # No input has arrived yet. Publish an empty batch so that the tables exist for readers.
        store.publish(build_changes(store.spark.createDataFrame([], stream.schema)))
    return query


def join_static(
    stream: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed stream to a narrow static table that is read once per run.

    Adaptive query execution does not split skewed joins in streaming queries, so the table is
    broadcast if it is small enough. Otherwise the join is salted, replicating the table per bucket.
    """
    lookup, row_count = counted(lookup)
    if row_count <= BROADCAST_ROWS.get(lookup.sparkSession):
        return stream.join(F.broadcast(lookup), list(join_keys), how)
    salted_stream, replicated_lookup = salt_join_inputs(stream, lookup, _SALT_BUCKETS)
    return salted_stream.join(
        replicated_lookup.hint("merge"), [*join_keys, "_lane"], how
    ).drop("_lane")
