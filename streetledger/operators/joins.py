"""Join helpers for lookup tables, which are broadcast only after a size check."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 10 * 2**20

# Maximum number of 64-bit words in the Bloom filter. Each key sets three bits of one word.
SIEVE_WORDS = 2**20


def is_small(lookup: DataFrame) -> bool:
    """Return whether a lookup's source files are small enough to broadcast. An unknown size counts as large."""
    size = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small lookup to avoid shuffling the large side of the join.

    Larger lookups are left to adaptive query execution, which shuffles both sides and splits skewed partitions.
    """
    return broadcast(lookup) if is_small(lookup) else lookup


def _word_and_bits(key_hash: Column) -> tuple[Column, Column]:
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    return pmod(key_hash, lit(SIEVE_WORDS)), first.bitwiseOR(second).bitwiseOR(third)


def split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches without shuffling them.

    ``hashes`` holds the ``xxhash64`` of the keys to match in ``key_hash``, and is broadcast as a Bloom filter of
    bounded size. There are no false negatives, and rows with the same key stay together. The false positive rate
    is about 5% at ten million hashes and rises beyond that.
    """
    word_index, mask = _word_and_bits(col("key_hash"))
    bloom_filter = hashes.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    word_index, mask = _word_and_bits(xxhash64(*keys))
    joined = df.join(broadcast(bloom_filter), word_index == col("sieve_word"), "left")
    might_match = coalesce("sieve_bits", lit(0)).bitwiseAND(mask) == mask
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_match_flag(df: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` that flags rows with a null-safe match on all of the lookup's columns."""
    flagged_lookup = broadcast_if_small(lookup.distinct().withColumn(name, lit(True)))
    return join_null_safe(df, flagged_lookup, lookup.columns, "left").withColumn(
        name, isnotnull(name)
    )


def with_side(
    df: DataFrame, population: DataFrame, how: str = "left", area: str = "area_number"
) -> DataFrame:
    """Add the ``side`` of each row's area. An inner join drops rows without a matching area."""
    sides = population.select(col("area_number").alias(area), "side")
    return df.join(broadcast_if_small(sides), area, how)
