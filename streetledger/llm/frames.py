"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count_distinct,
    from_json,
    get,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from streetledger.operators.joins import broadcast_if_small

MAX_LABELS = 1_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def wrap_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unwrap_row(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Undo ``wrap_row``, appending the result columns or replacing existing columns of the same name."""
    row = col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def bigint_array_literal(values: Sequence[int]) -> Column:
    """Build a bigint array from a single literal, which is much faster to plan than one literal per element."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def bucket_index(value: Column, bounds: Sequence[int]) -> Column:
    """Count the bounds less than or equal to ``value`` using binary search. Bounds must be in ascending order."""
    steps = bigint_array_literal(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))]
    ).cast("array<int>")

    def advance(rank: Column, step: Column) -> Column:
        return when(
            get(bigint_array_literal(bounds), rank + step - 1) <= value, rank + step
        ).otherwise(rank)

    return aggregate(steps, lit(0), advance)


def document_key() -> list[Column]:
    """Return the key (``doc_id``, ``text_digest``), which distinguishes documents even with null or duplicate ids."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_digest"),
    ]


def filter_documents_by_key(
    documents: DataFrame, keys: DataFrame, how: str
) -> DataFrame:
    """Return the documents whose ``document_key`` is present in (``semi``) or absent from (``anti``) ``keys``."""
    join_keys = keys.select(struct("doc_id", "text_digest").alias("identity"))
    keyed_docs = documents.select(wrap_row(), struct(document_key()).alias("identity"))
    return keyed_docs.join(broadcast_if_small(join_keys), "identity", how).select(
        "row.*"
    )


def sample_training_data(df: DataFrame, sample_size: int) -> list[tuple[str, bytes]]:
    """Collect at most ``sample_size`` distinct (``label``, ``text``) pairs, balanced across labels.

    Texts are selected and ordered by hash, so the sample is independent of the input partitioning
    and of how often a text is duplicated.
    """
    counts = dict(
        df.groupBy("label")
        .agg(count_distinct(xxhash64("text")))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} labels.")
    if not counts:
        return []
    # Redistribute the unused quota of rare labels to the other labels.
    remaining = quota = sample_size
    for i, count in enumerate(sorted(counts.values())):
        quota = remaining / (len(counts) - i)
        remaining -= min(count, quota)
    count_by_label = from_json(lit(json.dumps(counts)), "map<string, bigint>")
    rank = pmod(xxhash64("text"), lit(2**52)) / 2**52 * count_by_label[col("label")]
    sampled = (
        df.select("label", col("text").cast("binary")).filter(rank < quota).distinct()
    )
    return [
        (label, bytes(text))
        for label, text in sampled.orderBy(rank, "label").limit(sample_size).collect()
    ]
