"""Maintain the current state of each request from weekly deliveries of changes.

Deliveries are small but touch requests of any age, so merging in place would rewrite the whole table
every week. The table is merge-on-read instead: deliveries are appended, and readers select the latest
row per request. ``fold`` compacts any number of appended deliveries in a single rewrite.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from streetledger import schemas
from streetledger.operators.changes import content_digest, compute_table_digest
from streetledger.operators.versions import to_initial_delivery, latest_versions
from streetledger.sources.warehouse import TableSpec, Table, Warehouse

CURRENT = TableSpec("requests_current", schemas.UPDATES)


def pending_deliveries(
    updates: DataFrame, applied: Mapping[str, str]
) -> dict[str, str]:
    """Map fetch time to digest for each delivery that is new or has gained rows since it was applied, oldest first."""
    digests = updates.groupBy("fetched_at").agg(content_digest(updates))
    available = digests.withColumn(
        "fetched_at", col("fetched_at").cast("string")
    ).collect()
    return {
        fetched_at: digest
        for fetched_at, digest in sorted(available)
        if applied.get(fetched_at) != digest
    }


def filter_by_deliveries(updates: DataFrame, fetch_times: Collection[str]) -> DataFrame:
    """Return the rows of the deliveries with the given fetch times."""
    return updates.filter(
        col("fetched_at").isin(
            [lit(time).cast("timestamp_ntz") for time in fetch_times]
        )
    )


def start(warehouse: Warehouse, raw: DataFrame) -> Table:
    """Initialise the table with the raw batch as its first delivery, unless it was already built from this batch.

    A batch is a full extract, so a new one supersedes the old one and deliveries are reapplied on top of it.
    """
    current = warehouse[CURRENT]
    batch_digest = compute_table_digest(raw)
    if current.note("batch") == batch_digest:
        return current
    return current.replace(
        to_initial_delivery(raw), batch=batch_digest, deliveries={}, unfolded=True
    )


def apply_deliveries(warehouse: Warehouse, updates: DataFrame) -> list[str]:
    """Append each of the ``pending_deliveries`` atomically and return their fetch times."""
    current = warehouse[CURRENT]
    batch_digest = current.note("batch")
    applied = current.note("deliveries", {})
    pending = pending_deliveries(updates, applied)
    for fetched_at, digest in pending.items():
        applied[fetched_at] = digest
        current.append(
            filter_by_deliveries(updates, [fetched_at]),
            batch=batch_digest,
            deliveries=applied,
            unfolded=True,
        )
    return list(pending)


def read(warehouse: Warehouse) -> DataFrame:
    """Return the current row for each request, whether or not the latest deliveries have been compacted."""
    current = warehouse[CURRENT]
    return (
        latest_versions(current.read()) if current.note("unfolded") else current.read()
    )


def fold(warehouse: Warehouse) -> Table:
    """Compact the table to one row per request, if it has uncompacted deliveries."""
    current = warehouse[CURRENT]
    if not current.note("unfolded"):
        return current
    return current.replace(
        read(warehouse),
        batch=current.note("batch"),
        deliveries=current.note("deliveries"),
    )
