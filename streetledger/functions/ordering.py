"""Sort expressions with deterministic tie-breaking, so results never depend on input order."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when, xxhash64


def nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return nulls-last sort keys for the given columns that also work as struct fields.

    ``min(struct(*sort_keys))`` selects each group's first row as an aggregate, so partial aggregation reduces even
    the largest group to one row per task before the shuffle. The columns keep their names in the resulting struct.
    """
    return [sort_key for name in columns for sort_key in (isnull(name), col(name))]


def hash_prefixed_keys(*keys: str) -> list[Column]:
    """Prepend ``key_hash`` to the grouping keys. The groups are unchanged, but Spark sorts them much faster.

    Spark's sort prefix is the first eight bytes of the first key, which are the same for all request numbers.
    """
    return [xxhash64(*keys).alias("key_hash"), *map(col, keys)]


def top_name_by_amount(name: Column, amount: Column) -> Column:
    """Aggregate to the non-null name with the largest amount, breaking ties by ascending name."""
    return F.min(when(name.isNotNull(), struct(-amount, name.alias("name"))))["name"]
