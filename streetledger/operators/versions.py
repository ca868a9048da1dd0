"""Select the latest version of each request.

Source pages are unordered and overlap, and later deliveries resend requests, so the same request
number can appear in many rows.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

from streetledger.functions.dates import start_of_day
from streetledger.functions.ordering import hash_prefixed_keys, nulls_last
from streetledger.operators.joins import split_by_bloom_filter
from streetledger.schemas import RAW

# Timestamps that determine which version is newer, in order of precedence.
_RECENCY_COLUMNS = ["last_modified_date", "fetched_at"]


def version_order_columns(columns: Collection[str]) -> tuple[list[str], list[str]]:
    """Return the recency columns and the tie-breaker columns used to order versions."""
    recency_columns = [name for name in _RECENCY_COLUMNS if name in columns]
    return recency_columns, [
        name for name in columns if name not in ("sr_number", *recency_columns)
    ]


def latest_first_sort_key(columns: Collection[str]) -> Column:
    """Return a struct of all columns except ``sr_number`` that sorts the row chosen by ``latest_versions`` first."""
    recency_columns, tie_breakers = version_order_columns(columns)
    recency_terms = (
        term
        for name in recency_columns
        for term in (isnull(name), start_of_day(date.max) - col(name), col(name))
    )
    return struct(*recency_terms, *nulls_last(tie_breakers))


def to_initial_delivery(raw: DataFrame) -> DataFrame:
    """Convert the raw batch to the delivery schema. Its null ``fetched_at`` ranks as older than any other."""
    return raw.withColumn("fetched_at", lit(None).cast("timestamp_ntz"))


def latest_versions(requests: DataFrame, through: str | None = None) -> DataFrame:
    """Return the latest row for each request, by modification time and then fetch time.

    Ties are broken by the remaining columns, ascending in table order, so a column can't affect the values chosen
    for earlier ones. Pass ``through`` to drop the raw columns after it and avoid reading and shuffling them.

    Spark also applies the rank limit before the shuffle, so each task emits one row per request, however
    many duplicates it has.
    """
    if through:
        requests = requests.drop(*list(RAW)[list(RAW).index(through) + 1 :])
    recency_columns, tie_breakers = version_order_columns(requests.columns)
    request_window = Window.partitionBy(hash_prefixed_keys("sr_number"))
    latest_first = request_window.orderBy(
        *map(desc_nulls_last, recency_columns), *map(asc_nulls_last, tie_breakers)
    )
    return (
        requests.withColumn("rank", row_number().over(latest_first))
        .filter(col("rank") == 1)
        .drop("rank")
    )


def latest_versions_low_shuffle(requests: DataFrame) -> DataFrame:
    """Like ``latest_versions``, for wide rows: shuffle all key hashes, but full rows only for possible duplicates."""
    duplicate_hashes = (
        requests.groupBy(xxhash64("sr_number").alias("key_hash"))
        .count()
        .filter("count > 1")
    )
    possible_duplicates, unique_rows = split_by_bloom_filter(
        requests, ["sr_number"], duplicate_hashes
    )
    return unique_rows.unionByName(latest_versions(possible_duplicates))


def latest_versions_with_counts(raw: DataFrame) -> DataFrame:
    """Return the rows of ``latest_versions`` with each request's total and distinct row counts."""
    versions = raw.groupBy(*RAW).agg(count("*").alias("copies"))
    requests = versions.groupBy(hash_prefixed_keys("sr_number")).agg(
        F.min(latest_first_sort_key(RAW)).alias("latest"),
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
    )
    count_columns = ["row_count", "version_count"]
    return requests.select("sr_number", "latest.*", *count_columns).select(
        *RAW, *count_columns
    )
