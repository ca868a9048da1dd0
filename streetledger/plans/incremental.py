"""Incrementally update the processed batch from changed requests.

Deduplication keeps only the top-ranked request per group, and an update can restore a previously dropped one, so
the job stores the current requests alongside the processed rows. Both tables are written in full once per batch.
Later merges append only inserts and deletes, and ``open_days`` is computed on read.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from streetledger import schemas
from streetledger.operators.changes import (
    SIGN_COLUMN,
    compute_changes,
    compute_table_digest,
    as_inserts,
    net,
    net_in_place,
    to_changelog_schema,
)
from streetledger.operators.cleaning import stage
from streetledger.operators.issues import distinct_issues, filter_by_issues
from streetledger.operators.processing import keep_slowest, with_open_days
from streetledger.operators.skew import build_key_filter
from streetledger.operators.versions import (
    to_initial_delivery,
    latest_versions,
    latest_versions_low_shuffle,
)
from streetledger.plans.current_state import filter_by_deliveries, pending_deliveries
from streetledger.sources.scratch import workspace
from streetledger.sources.warehouse import TableSpec, Warehouse

# Deliveries touch requests of any age, so partitioning by month would not be worth the shuffle and sort.
REQUESTS = TableSpec("merged_requests", to_changelog_schema(schemas.UPDATES), fold=net)
PROCESSED = TableSpec(
    "merged_processed",
    to_changelog_schema(schemas.PROCESSED_WITHOUT_OPEN_DAYS),
    fold=net_in_place,
)

# Compact a table once it holds the changes of more than this many merges.
_MAX_APPENDS = 8

# These columns are used to select a request's latest version, but do not affect its processed rows.
_DETAIL_COLUMNS = [
    name for name in schemas.UPDATES if name not in (*schemas.STAGED, "community_area")
]


def _nullify_details(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {name: lit(None).cast(schemas.UPDATES[name]) for name in _DETAIL_COLUMNS}
    )


def start(warehouse: Warehouse, raw: DataFrame, categories: DataFrame) -> None:
    """Initialise both tables from the raw batch, unless they were already built from the same batch and categories."""
    requests = warehouse[REQUESTS]
    processed = warehouse[PROCESSED]
    batch_digest = f"{compute_table_digest(raw)} {compute_table_digest(categories)}"
    if not batch_digest == requests.note("batch") == processed.note("batch"):
        requests.replace(
            as_inserts(latest_versions_low_shuffle(to_initial_delivery(raw))),
            batch=batch_digest,
            deliveries={},
        )
        processed.replace(
            as_inserts(keep_slowest(stage(requests.read(), categories))),
            batch=batch_digest,
        )


def merge_updates(
    warehouse: Warehouse, updates: DataFrame, categories: DataFrame
) -> None:
    """Recompute only the issues affected by pending deliveries, and publish the result atomically.

    An update may move a request to another issue. Both the old and new issue are deduplicated over all their current
    requests, so the next-ranked request replaces a removed one. The requests table is written last, so a job that
    fails before then finds the same affected issues on retry.
    """
    requests = warehouse[REQUESTS].compact(_MAX_APPENDS)
    processed = warehouse[PROCESSED].compact(_MAX_APPENDS)
    batch_digest = requests.note("batch")
    applied = requests.note("deliveries", {})
    if not (pending := pending_deliveries(updates, applied)):
        return
    incoming = filter_by_deliveries(updates, pending)
    with workspace() as checkpoint:
        incoming_keys = checkpoint(incoming.select("sr_number").distinct())
        existing = checkpoint(
            requests.read(narrow=build_key_filter(incoming_keys, "sr_number")).drop(
                SIGN_COLUMN
            )
        )
        versions = existing.unionByName(incoming)
        request_changes = checkpoint(
            compute_changes(existing, latest_versions(versions))
        )
        affected_issues = checkpoint(distinct_issues(versions))
        stored_requests = requests.read(
            narrow=lambda df: _nullify_details(filter_by_issues(df, affected_issues))
        )
        candidates = net(stored_requests.unionByName(_nullify_details(request_changes)))
        new_processed = keep_slowest(stage(candidates, categories))
        old_processed = processed.read(
            narrow=lambda df: checkpoint(filter_by_issues(df, affected_issues))
        )
        processed.append(
            compute_changes(old_processed, new_processed), batch=batch_digest
        )
        requests.append(
            request_changes, batch=batch_digest, deliveries=applied | pending
        )


def read(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return the processed rows after the last merge, with ``open_days`` as of the run date."""
    return with_open_days(warehouse[PROCESSED].read(), run_date)
