"""Shared streaming helpers for query startup and exactly-once micro-batch writes.

The cost of a batch is proportional to the data it changes. Keyed state lives in Spark's state store, where a batch
looks up only its own keys. Tables are append-only, and their specs merge the changes on read. Arbitrarily late
rows are accepted, so there is no watermark, and RocksDB keeps the state on disk.

The checkpoint is stored in the warehouse alongside the tables; they must be retained or dropped together.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from streetledger.session import apply_default_settings
from streetledger.sources.scratch import materialized
from streetledger.sources.warehouse import Table, Warehouse

# Compact a table once it has more than this many appended batches.
MOST_APPENDS = 16

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a stream or resume it from its checkpoint. ``write_batch`` receives each batch's new or updated rows.

    With a trigger ``interval`` such as "5 minutes", the query runs indefinitely. Without one, it stops after
    processing all available data. After a crash, Spark replays the last batch to ``write_batch`` with the same id.
    """
    apply_default_settings(df.sparkSession, _STATE_STORE_CONFIG)

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch commits its state, so it must be evaluated exactly once.
        with materialized(batch_df) as materialized_df:
            write_batch(materialized_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(materialize_and_write)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{warehouse.path}/checkpoints/{name}")


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add a ``batch_time`` column that identifies the micro-batch and is stable across retries."""
    return df.withColumn("batch_time", current_timestamp())


def is_first_arrival() -> Column:
    """Return an aggregate expression that is true if the group had no rows in any earlier batch."""
    return F.min("batch_time") == F.max("batch_time")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side before they are shuffled to one task.
    """
    flagged_df = (
        with_batch_time(df).groupBy(df.columns).agg(is_first_arrival().alias("is_new"))
    )
    return flagged_df.filter("is_new").drop("is_new")


def append_idempotent(table: Table, df: DataFrame, batch_id: int) -> Table:
    """Append a batch's rows unless an earlier attempt already committed the same batch."""
    if table.note("batch_id") == batch_id:
        return table
    return table.compact(MOST_APPENDS).append(df, batch_id=batch_id)
