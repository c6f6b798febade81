"""Write micro-batches to a table store with exactly-once semantics.

On restart, Spark replays the last batch unless its completion was checkpointed. The batch ID is
therefore committed atomically with the batch's tables, and already committed batches are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.session import session_settings, get_shuffle_partitions
from tillhouse.sources.store import Transaction, TableStore

# Message IDs are retained indefinitely, so use RocksDB to keep state on disk instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and partition settings for a streaming query.

    With an ``interval`` such as '1 minute', the query runs until stopped; otherwise it processes the
    available data and terminates. ``partitions`` sets the number of state partitions and table buckets.
    It is fixed by the first run and defaults to the session's shuffle partitions.
    """

    interval: str | None = None
    partitions: int | None = None


AVAILABLE_NOW = Pace()


class BucketedTable:
    """A table that is hash-partitioned by key, so each batch rewrites only the affected buckets."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: StructType,
        key: Sequence[str],
        config: Pace,
    ) -> None:
        store.ensure(
            name,
            schema,
            buckets=config.partitions or get_shuffle_partitions(store.spark),
        )
        self.bucket = F.pmod(F.xxhash64(*key), F.lit(store.notes(name)["buckets"]))

    def touched_by(self, df: DataFrame) -> list[str]:
        """Return the partition labels of the buckets that the rows hash to."""
        return [
            str(bucket) for (bucket,) in df.select(self.bucket).distinct().collect()
        ]


def start_foreach_batch(
    stream: DataFrame,
    store: TableStore,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    config: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Start the stream ``name``, or resume it from its checkpoint under the store's root directory."""
    spark = stream.sparkSession
    settings = {
        key: spark.conf.get(key, default)
        for key, default in STATE_STORE_SETTINGS.items()
    }
    if config.partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.partitions)
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{store.root}/streams/{name}"
    )
    with session_settings(spark, settings):
        return writer.foreachBatch(on_batch).trigger(**trigger).start()


def start_transactional_stream(
    stream: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[DataFrame, Transaction], object],
    config: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Start a stream that applies ``write_batch`` to each micro-batch in its own transaction."""
    progress_key = f"_stream_{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.change() as txn:
            last_committed_id = store.notes(progress_key).get("batch", -1)
            if batch_id < last_committed_id:
                raise RuntimeError(
                    f"The checkpoint of {name} is at batch {batch_id}, but its tables are at {last_committed_id}"
                )
            if batch_id == last_committed_id:
                # The batch is already committed, but Spark's state store advances only if it is evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            write_batch(batch_df, txn)
            txn.note(progress_key, batch=batch_id)

    return start_foreach_batch(stream, store, name, commit_batch, config, mode)
