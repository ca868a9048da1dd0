"""Mitigate data skew by distributing hot keys across tasks.

One fallback address accounts for a tenth of all requests, and a stuck feed can repeat a request indefinitely.
Aggregations handle this with partial aggregation before the shuffle. Joins and windows can't, so they need salting.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from streetledger.operators.joins import is_small, split_by_bloom_filter

# A key with more than ROWS_PER_SALT rows is hot and gets one salt per ROWS_PER_SALT rows, up to MAX_SALTS.
ROWS_PER_SALT = 10_000
MAX_SALTS = 4_096

# The hot key list is broadcast, so its length is capped. Any key excluded by the cap accounts for
# less than 0.01% of the rows.
MOST_BUSY_KEYS = 10_000

# Maximum number of keys to look up with a filter that is pushed down to the scan.
MOST_LOOKUPS = 1_000


def ensure_parallelism(df: DataFrame, *by: str) -> DataFrame:
    """Repartition scanned data before expensive per-row work if it has too few partitions to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *by)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``key_hash`` and ``count`` of the hottest keys. Keys with colliding hashes are counted together."""
    key_counts = df.groupBy(xxhash64(*keys).alias("key_hash")).count()
    return (
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "key_hash")
        .limit(MOST_BUSY_KEYS)
    )


class Salting:
    """Key salting for a table: hot keys get multiple salts, and all other keys get one.

    The salt includes the key's hash, so using it as the first join or window key also speeds up the sort.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        num_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS))
        self._keys = keys
        self._busy = broadcast(
            find_hot_keys(df, keys).select("key_hash", num_salts.alias("salts"))
        )

    def spread(self, df: DataFrame, by: Column | str) -> DataFrame:
        """Assign each row one ``salt`` of its key by hashing ``by``, so the choice is deterministic across retries."""
        return self._salted(df, pmod(xxhash64(by), "salts"))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``salt`` of its key."""
        return self._salted(df, explode(sequence(lit(0), col("salts") - 1)))

    def _salted(self, df: DataFrame, salt_index: Column) -> DataFrame:
        with_salt_counts = df.withColumn("key_hash", xxhash64(*self._keys)).join(
            self._busy, "key_hash", "left"
        )
        salted = with_salt_counts.fillna(1, "salts").withColumn("salt", salt_index)
        return salted.select(
            *df.columns, col("salt").bitwiseXOR(col("key_hash")).alias("salt")
        )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup with one row per key, using a broadcast join if it is small and a salted join otherwise.

    Semi joins use a Bloom filter to drop most unmatched rows before the shuffle.
    """
    if is_small(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    if how == "left_semi":
        df, _ = split_by_bloom_filter(
            df, keys, lookup.select(xxhash64(*keys).alias("key_hash"))
        )
    salting = Salting(df, keys)
    return (
        salting.spread(df, by)
        .join(salting.repeat(lookup), ["salt", *keys], how)
        .drop("salt")
    )


def build_key_filter(lookup: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the rows whose key occurs in ``lookup``.

    A small key set becomes a pushed-down predicate, so scans of a table sorted by that key skip non-matching pages.
    """
    keys = lookup.select(key).distinct()
    key_values = [value for (value,) in keys.limit(MOST_LOOKUPS + 1).collect()]
    if len(key_values) <= MOST_LOOKUPS:
        predicate = col(key).isin(key_values)
        return lambda df: df.filter(predicate)
    return lambda df: skew_join(df, keys, [key], struct(df.columns), "left_semi")


def prefilter_by_requests(df: DataFrame, others: DataFrame) -> DataFrame:
    """Keep the rows whose request number also occurs in ``others``, treating nulls as equal.

    Numbers are matched by hash, so collisions may let a few extra requests through, each with all its rows.
    """
    request_hash = xxhash64("sr_number").alias("request")
    lookup = others.select(request_hash).distinct()
    row_struct = struct(df.columns)
    return skew_join(
        df.select("*", request_hash), lookup, ["request"], row_struct, "left_semi"
    ).drop("request")


def with_group_aggregates(
    df: DataFrame, key: str, by: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without sending a whole group to one task."""
    return skew_join(df, df.groupBy(key).agg(*aggregates), [key], by)
