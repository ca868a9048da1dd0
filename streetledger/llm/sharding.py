"""Partition documents into shards of equal byte size using histogram sort and only DataFrame operations.

Each pass counts the exact bytes below a set of probe keys across all partitions. A splitter is resolved once a
probe is within tolerance of its target. Otherwise, the next pass refines the range between the two probes
around the target. These passes read only keys and sizes; the full rows are shuffled once, at the end
(Solomonik and Kalé, "Highly Scalable Parallel Sorting", 2010).

The sort key is a hash of the text followed by a hash of the id. This keeps shards well mixed and duplicate texts
adjacent, while still allowing an oversized group of duplicates to be split.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from streetledger.llm.frames import (
    bigint_array_literal,
    bucket_index,
    get_shuffle_partitions,
)
from streetledger.sources.scratch import materialized

TOLERANCE = 0.001

# Each shard is sorted in several subpartitions to keep parallelism high when there are few shards. The number of
# subpartitions bounds the size of the histogram collected in each pass.
MAX_SUBPARTITIONS = 16_384
_SUBPARTITION_TOLERANCE = 0.2

_TEXT_BITS, _ID_BITS = 36, 24
_PROBE_BITS = 6


class Splitter(NamedTuple):
    """A range boundary key and the number of rows below it."""

    key: int
    rows_below: int


class _SplitTarget(NamedTuple):
    """The target number of bytes below a splitter and the allowed deviation in bytes."""

    target: float
    slack: float


@dataclass(frozen=True)
class _Bin:
    """A histogram bin covering the rows between two adjacent probe keys."""

    lowest: int
    highest: int
    size: int
    rows: int
    size_below: int = 0
    rows_below: int = 0

    def settle(self, split: _SplitTarget, max_row_size: int) -> Splitter | None:
        """Return the bin edge nearest a target inside the bin, or None if the bin needs further refinement."""
        undershoot = split.target - self.size_below
        overshoot = self.size_below + self.size - split.target
        is_single_text = self.lowest >> _ID_BITS == self.highest >> _ID_BITS
        slack = max(split.slack, max_row_size) if is_single_text else split.slack
        if min(undershoot, overshoot) > slack and self.lowest < self.highest:
            return None
        if undershoot <= overshoot:
            return Splitter(self.lowest, self.rows_below)
        return Splitter(self.highest + 1, self.rows_below + self.rows)


def size_of(text: Column) -> Column:
    """Return the bytes a text occupies in a shard: its UTF-8 length plus one separator."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def _sort_key() -> Column:
    text_hash = shiftrightunsigned(xxhash64("text"), 64 - _TEXT_BITS)
    return shiftleft(text_hash, _ID_BITS) + shiftrightunsigned(
        xxhash64("doc_id"), 64 - _ID_BITS
    )


def _bin_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), F.sum("size"), count("*")]


def _refine_bins(
    sizes: DataFrame, bins: Collection[_Bin], shift: int
) -> dict[_Bin, list[_Bin]]:
    """Split bins at evenly spaced probes in one pass. Keys in a bin must match above the low ``shift`` bits."""
    parents = {parent.lowest >> shift: parent for parent in bins}
    filtered = sizes.filter(
        f"shiftright(key, {shift}) IN ({', '.join(map(str, parents))})"
    )
    histogram = sorted(
        filtered.groupBy(shiftright("key", shift - _PROBE_BITS))
        .agg(*_bin_aggregates())
        .collect()
    )
    children = {}
    for prefix, bin_stats in groupby(histogram, lambda row: row[0] >> _PROBE_BITS):
        parent = parents[prefix]
        children[parent], size_below, rows_below = (
            [],
            parent.size_below,
            parent.rows_below,
        )
        for _, min_key, max_key, size, num_rows in bin_stats:
            children[parent].append(
                _Bin(min_key, max_key, size, num_rows, size_below, rows_below)
            )
            size_below = size_below + size
            rows_below = rows_below + num_rows
    return children


def _find_splitters(
    sizes: DataFrame, num_shards: int, num_subparts: int, tolerance: float
) -> tuple[list[Splitter], list[Splitter]]:
    """Return the splitters between shards and those between the ``num_subparts`` subpartitions of each shard."""
    *totals, max_row_size = sizes.agg(*_bin_aggregates(), F.max("size")).first()
    if max_row_size is None:
        return [], []
    root_bin = _Bin(*totals)
    shard_size = root_bin.size / num_shards
    subpart_size = root_bin.size / num_shards / num_subparts
    shard_targets = [
        _SplitTarget(n * shard_size, tolerance * shard_size)
        for n in range(1, num_shards)
    ]
    subpart_targets = [
        _SplitTarget(n * subpart_size, _SUBPARTITION_TOLERANCE * subpart_size)
        for n in range(num_shards * num_subparts)
        if n % num_subparts
    ]

    resolved: dict[_SplitTarget, Splitter | None] = {}
    pending, shift = (
        dict.fromkeys(shard_targets + subpart_targets, root_bin),
        _TEXT_BITS + _ID_BITS,
    )
    while pending:
        children = _refine_bins(sizes, set(pending.values()), shift)
        for split, parent in pending.items():
            pending[split] = next(
                child
                for child in reversed(children[parent])
                if child.size_below <= split.target
            )
            resolved[split] = pending[split].settle(split, max_row_size)
        pending, shift = {
            split: child for split, child in pending.items() if not resolved[split]
        }, shift - _PROBE_BITS
    return [resolved[split] for split in shard_targets], [
        resolved[split] for split in subpart_targets
    ]


def assign_shards(
    documents: DataFrame, num_shards: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add each document's zero-based ``shard`` and its ``slot`` in that shard, numbered consecutively from 0.

    The bytes below each boundary deviate from an even split by at most ``tolerance`` times the shard size, or by
    the size of the largest document if that is greater. Duplicate texts share a shard unless that would violate
    this bound. The result is independent of input partitioning and row order.

    Null text has zero length, and a null id is hashed like any other. Rows with the same id and text get adjacent
    slots in the same shard. If there are fewer documents than shards, some shards are empty. Other columns are
    preserved, and existing ``shard`` or ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    num_subparts = max(
        1, min(get_shuffle_partitions(documents), MAX_SUBPARTITIONS) // num_shards
    )
    with materialized(
        documents.select(_sort_key().alias("key"), size_of(col("text")).alias("size"))
    ) as sizes:
        shard_splitters, subpart_splitters = _find_splitters(
            sizes, num_shards, num_subparts, tolerance
        )

    # The histogram gives the row count before each subpartition, so each can number its rows independently.
    bounds = []
    shard_ids = [0]
    slot_offsets = [0]
    shard_start = 0
    for splitter, starts_shard in sorted(
        [(s, True) for s in shard_splitters] + [(s, False) for s in subpart_splitters]
    ):
        shard_start = splitter.rows_below if starts_shard else shard_start
        bounds.append(splitter.key)
        shard_ids.append(shard_ids[-1] + starts_shard)
        slot_offsets.append(splitter.rows_below - shard_start)

    # Make the temporary column names longer than any existing name to avoid collisions.
    key_col, subpart_col = (
        name.ljust(max(map(len, documents.columns)) + 1, "_")
        for name in ("key", "lane")
    )
    keyed = documents.withColumn(key_col, _sort_key()).withColumn(
        subpart_col, bucket_index(col(key_col), bounds)
    )
    row_index = (
        row_number().over(Window.partitionBy(subpart_col).orderBy(key_col, "doc_id"))
        - 1
    )
    output_columns = {
        "shard": get(bigint_array_literal(shard_ids), subpart_col).cast("int"),
        "slot": get(bigint_array_literal(slot_offsets), subpart_col) + row_index,
    }
    return keyed.withColumns(output_columns).drop(key_col, subpart_col)


def write_shards(
    documents: DataFrame, path: str, num_shards: int, tolerance: float = TOLERANCE
) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded = assign_shards(documents, num_shards, tolerance)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
