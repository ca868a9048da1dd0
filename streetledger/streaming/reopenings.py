"""Detect requests that are reopened after completion.

A request is a candidate only if it was open after its first completion, which the state store tracks with
two timestamps. Status history is looked up only for those few candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from streetledger.operators.changes import (
    SIGN_COLUMN,
    compute_changes,
    net,
    to_changelog_schema,
)
from streetledger.operators.cleaning import is_open_or_completed
from streetledger.operators.periods import reopenings
from streetledger.operators.skew import build_key_filter
from streetledger.schemas import OPEN, RAW, select_fields
from streetledger.sources.scratch import workspace
from streetledger.sources.warehouse import TableSpec, Warehouse
from streetledger.streaming.running import (
    append_idempotent,
    is_first_arrival,
    start_stream,
    with_batch_time,
)

_REOPENING_SCHEMA = {
    "sr_number": "string",
    "reopened_at": "timestamp_ntz",
    "completed_at": "timestamp_ntz",
    "completed_again_at": "timestamp_ntz",
}

STATUSES = TableSpec(
    "request_statuses",
    select_fields(RAW, "sr_number", "last_modified_date", "status"),
    order=("sr_number",),
)
REOPENINGS = TableSpec(
    "reopenings", to_changelog_schema(_REOPENING_SCHEMA), order=("sr_number",), fold=net
)


def _aggregate_statuses_and_requests(versions_df: DataFrame) -> DataFrame:
    """Aggregate per status event and per request (null ``sighting``) together, as a stream can aggregate only once."""
    modified_at = col("last_modified_date")
    is_open = col("status") == OPEN
    timestamped_df = with_batch_time(
        versions_df.filter(is_open_or_completed() & modified_at.isNotNull())
    )
    exploded_df = timestamped_df.withColumn(
        "sighting", explode(array(struct(modified_at, "status"), lit(None)))
    )
    return exploded_df.groupBy("sr_number", "sighting").agg(
        is_first_arrival().alias("is_new"),
        (F.min(when(~is_open, modified_at)) < F.max(when(is_open, modified_at))).alias(
            "may_have_reopened"
        ),
    )


def start_reopening_detection(
    warehouse: Warehouse,
    raw_df: DataFrame,
    updates_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the reopenings table from the request versions in the ``raw_df`` and ``updates_df`` streams.

    Each candidate in a micro-batch is recomputed from its full status history, so a late version can add, update or
    retract a reopening.
    """
    statuses_table = warehouse[STATUSES]
    reopenings_table = warehouse[REOPENINGS]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = batch_df.filter(col("is_new") & isnotnull("sighting"))
        append_idempotent(
            statuses_table, new_events_df.select("sr_number", "sighting.*"), batch_id
        )
        with workspace() as materialize:
            filter_candidates = build_key_filter(
                materialize(batch_df.filter("may_have_reopened").select("sr_number")),
                "sr_number",
            )
            detected_df = reopenings(
                materialize(statuses_table.read(narrow=filter_candidates))
            )
            append_idempotent(
                reopenings_table,
                compute_changes(
                    reopenings_table.read(narrow=filter_candidates), detected_df
                ),
                batch_id,
            )

    versions_df = raw_df.select(*STATUSES.schema).union(
        updates_df.select(*STATUSES.schema)
    )
    return start_stream(
        _aggregate_statuses_and_requests(versions_df),
        warehouse,
        "reopenings",
        write_batch,
        interval,
    )


def read_reopenings(warehouse: Warehouse) -> DataFrame:
    """Read the reopenings as of the latest micro-batch."""
    return warehouse[REOPENINGS].read().drop(SIGN_COLUMN)
