"""Streaming request counts by department and current status.

A new current version of a request emits two deltas: -1 for the (department, status) group of the version it
replaces and +1 for its own group. Each batch's deltas are added to the board. Earlier deltas are re-read only when
a group loses its oldest request, and then only for the day on which its next oldest request was created.
"""

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    create_map,
    explode,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from streetledger.functions.dates import start_of_day
from streetledger.operators.changes import net_requests
from streetledger.operators.joins import broadcast_if_small, join_null_safe
from streetledger.operators.versions import (
    to_initial_delivery,
    latest_first_sort_key,
    version_order_columns,
)
from streetledger.schemas import RAW, UPDATES, select_fields
from streetledger.sources.scratch import materialized
from streetledger.sources.warehouse import TableSpec, Warehouse
from streetledger.streaming.running import (
    append_idempotent,
    start_stream,
    with_batch_time,
)

_BOARD_KEY_SCHEMA = select_fields(RAW, "owner_department", "status")

# The board's columns, plus every column that precedes them in the version ordering.
_VERSION_SCHEMA = select_fields(
    UPDATES, *list(RAW)[: list(RAW).index("closed_date")], "fetched_at"
)

STATUS_DELTAS = TableSpec(
    "status_moves",
    {**_BOARD_KEY_SCHEMA, "created_date": "timestamp_ntz", "request_count": "bigint"},
    month_of="created_date",
    order=("created_date",),
    fold=net_requests,
)
DAILY_STATUS_COUNTS = TableSpec(
    "status_tallies",
    {**_BOARD_KEY_SCHEMA, "created_date": "date", "request_count": "bigint"},
    fold=net_requests,
)
STATUS_BOARD = TableSpec(
    "status_board",
    {**_BOARD_KEY_SCHEMA, "request_count": "bigint", "oldest_created": "timestamp_ntz"},
)


def _prune_superseded_versions(versions: DataFrame) -> DataFrame:
    """Drop versions superseded within the same Arrow batch. A streaming DataFrame can't be sorted or ranked."""
    recency_cols, tiebreak_cols = version_order_columns(versions.columns)
    sort_keys = [
        *((name, "descending") for name in recency_cols),
        *((name, "ascending") for name in tiebreak_cols),
    ]

    def keep_latest_versions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(sort_keys)
            request_codes = (
                sorted_batch["sr_number"]
                .dictionary_encode(null_encoding="encode")
                .indices
            )
            yield sorted_batch.take(np.unique(request_codes, return_index=True)[1])

    return versions.mapInArrow(keep_latest_versions, versions.schema)


def _compute_status_deltas(versions: DataFrame) -> DataFrame:
    """Compute count deltas from a stream of versions. State holds each request's latest version from every batch."""
    candidates = with_batch_time(
        _prune_superseded_versions(
            _prune_superseded_versions(versions).repartition("sr_number")
        )
    )
    seen_versions = collect_set(
        struct(latest_first_sort_key(_VERSION_SCHEMA).alias("version"), "batch_time")
    ).alias("seen")
    requests = with_batch_time(candidates.groupBy("sr_number").agg(seen_versions))
    prior_entries = F.filter(
        "seen", lambda entry: entry.batch_time != col("batch_time")
    )
    version_by_delta = create_map(
        lit(-1), array_min(prior_entries.version), lit(1), array_min("seen.version")
    )
    deltas = requests.select(
        explode(version_by_delta).alias("request_count", "version")
    ).dropna()
    return deltas.select("version.*", "request_count").select(*STATUS_DELTAS.schema)


def _with_oldest_created(groups: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Recompute each group's ``oldest_created``, taking the day from daily counts and the time from that day's deltas."""

    def filter_to_groups(df: DataFrame) -> DataFrame:
        return join_null_safe(
            df,
            broadcast_if_small(groups.select(*_BOARD_KEY_SCHEMA)),
            list(_BOARD_KEY_SCHEMA),
            "left_semi",
        )

    first_days = (
        warehouse[DAILY_STATUS_COUNTS]
        .read(narrow=filter_to_groups)
        .groupBy(*_BOARD_KEY_SCHEMA)
        .agg(F.min("created_date").alias("day"))
    )
    days = [day for (day,) in first_days.select("day").distinct().collect()]
    created = col("created_date")
    one_day = expr("INTERVAL 1 DAY")
    day_filter = reduce(
        or_,
        (
            created.between(start_of_day(day), start_of_day(day) + one_day)
            for day in days
        ),
        lit(False),
    )
    deltas = warehouse[STATUS_DELTAS].read(
        {day.replace(day=1) for day in days},
        lambda df: filter_to_groups(df.filter(day_filter)),
    )
    oldest = deltas.groupBy(*_BOARD_KEY_SCHEMA).agg(
        F.min(created).alias("oldest_created")
    )
    return join_null_safe(
        groups.drop("oldest_created"), oldest, list(_BOARD_KEY_SCHEMA)
    )


def _update_board(warehouse: Warehouse, deltas: DataFrame, batch_id: int) -> None:
    board = warehouse[STATUS_BOARD]
    has_positive_count = col("request_count") > 0
    created = col("created_date")
    oldest_cols = {
        "oldest_created": when(has_positive_count, created),
        "oldest_gone": when(~has_positive_count, created),
    }
    combined = board.read().unionByName(
        deltas.withColumns(oldest_cols), allowMissingColumns=True
    )
    totals = combined.groupBy(*_BOARD_KEY_SCHEMA).agg(
        F.sum("request_count").alias("request_count"),
        F.min("oldest_created").alias("oldest_created"),
        F.min("oldest_created").eqNullSafe(F.min("oldest_gone")).alias("lost_oldest"),
    )
    with materialized(totals.filter(has_positive_count)) as groups:
        if not (stale_groups := groups.filter("lost_oldest")).isEmpty():
            groups = groups.filter("NOT lost_oldest").unionByName(
                _with_oldest_created(stale_groups, warehouse)
            )
        board.replace(groups, batch_id=batch_id)


def start_status_board_stream(
    warehouse: Warehouse,
    raw: DataFrame,
    updates: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the query that maintains the status board from the ``raw`` request stream and its ``updates``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = append_idempotent(
            warehouse[STATUS_DELTAS], net_requests(batch_df), batch_id
        ).read_added()
        daily_deltas = deltas.withColumn(
            "created_date", col("created_date").cast("date")
        )
        append_idempotent(
            warehouse[DAILY_STATUS_COUNTS], net_requests(daily_deltas), batch_id
        )
        if warehouse[STATUS_BOARD].note("batch_id") != batch_id:
            _update_board(warehouse, deltas, batch_id)

    versions = (
        to_initial_delivery(raw)
        .select(*_VERSION_SCHEMA)
        .union(updates.select(*_VERSION_SCHEMA))
    )
    return start_stream(
        _compute_status_deltas(versions),
        warehouse,
        "status_board",
        write_batch,
        interval,
    )
