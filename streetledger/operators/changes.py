"""Changelogs of signed rows, where +1 is an insert and -1 is a delete.

The cost of appending to a changelog scales with the size of the change, not the size of the table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, xxhash64

from streetledger.functions.ordering import nulls_last
from streetledger.operators.joins import split_by_bloom_filter
from streetledger.schemas import Schema

SIGN_COLUMN = "sign"


def to_changelog_schema(schema: Schema) -> Schema:
    """Return the table schema with the sign column added."""
    return {**schema, SIGN_COLUMN: "bigint"}


def net(rows: DataFrame, amount: str = SIGN_COLUMN) -> DataFrame:
    """Sum ``amount`` over otherwise identical rows and drop those that net to zero."""
    totals = rows.groupBy(rows.drop(amount).columns).agg(F.sum(amount).alias(amount))
    return totals.filter(col(amount) != 0)


def net_in_place(rows: DataFrame) -> DataFrame:
    """Apply ``net`` to the changelog of a duplicate-free table. Most requests without deletes skip the shuffle."""
    deleted_keys = rows.filter(col(SIGN_COLUMN) < 0).select(
        xxhash64("sr_number").alias("key_hash")
    )
    changed, unchanged = split_by_bloom_filter(rows, ["sr_number"], deleted_keys)
    return unchanged.unionByName(net(changed))


def net_requests(rows: DataFrame) -> DataFrame:
    """Apply ``net`` to ``request_count`` deltas."""
    return net(rows, "request_count")


def as_inserts(rows: DataFrame) -> DataFrame:
    """Mark every row as a changelog insert."""
    return rows.withColumn(SIGN_COLUMN, lit(1))


def compute_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts and deletes that turn ``old`` into ``new``, omitting unchanged rows."""
    return net(old.withColumn(SIGN_COLUMN, lit(-1)).unionByName(as_inserts(new)))


def content_digest(rows: DataFrame) -> Column:
    """Return an order-independent checksum aggregate that changes on any insert, update or delete."""
    hashes = xxhash64(*nulls_last(rows.columns)).cast("decimal(28, 0)")
    return concat_ws(":", count("*"), F.sum(hashes))


def compute_table_digest(rows: DataFrame) -> str:
    """Compute the ``content_digest`` of a whole table."""
    return rows.agg(content_digest(rows)).first()[0]
