"""Detect near-duplicate documents using SimHash and pigeonhole blocking.

If two fingerprints differ in at most ``k`` bits and are split into more than ``k`` blocks, at most ``k`` blocks
differ. Fingerprints are therefore joined on blocks, and Hamming distance is computed only for the resulting
candidates. Larger inputs use more blocks per join key, which keeps buckets small at any scale (Manku et al.,
"Detecting Near-Duplicates for Web Crawling", 2007).

Fingerprints are deduplicated before the join. A bucket that is still oversized due to near duplicates is split
recursively on its remaining bits in the same way. Connectivity is preserved, and each bucket emits a spanning
forest rather than all of its pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
)
from xxhash import xxh64_digest

from streetledger.llm.arrays import concat_ranges, iter_batch_slices
from streetledger.llm.frames import (
    bigint_array_literal,
    document_key,
    filter_documents_by_key,
)
from streetledger.llm.texts import map_texts
from streetledger.operators.components import min_component_labels, with_component
from streetledger.operators.joins import broadcast_if_small
from streetledger.operators.skew import skew_join
from streetledger.sources.scratch import Materializer, materialize, workspace

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Join keys are made wide enough to reach the typical bucket size. Buckets above the maximum size are split.
TYPICAL_BUCKET_SIZE = 64
LARGEST_BUCKET = 1_024

_FINGERPRINT_BITS = 64
_SEED = 42
_COMPARISONS_PER_SLICE = 2**21


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a bigint.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes, including duplicates. Text shorter than a shingle is treated as one shingle.
    Text that is null or has no words has fingerprint zero.
    """

    def compute_fingerprint(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bits = np.unpackbits(hashes).reshape(-1, _FINGERPRINT_BITS)
        return int.from_bytes(
            np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2), signed=True
        )

    return map_texts(
        lambda texts: list(map(compute_fingerprint, texts)), text, "bigint"
    )


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    num_blocks = max_distance + 1
    while (
        num_blocks < 2 * max_distance
        and num_fingerprints
        > TYPICAL_BUCKET_SIZE
        * 2 ** (_FINGERPRINT_BITS * (1 - max_distance / num_blocks))
    ):
        num_blocks += 1
    blocks = [
        2 ** (_FINGERPRINT_BITS * (n + 1) // num_blocks)
        - 2 ** (_FINGERPRINT_BITS * n // num_blocks)
        for n in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refine_mask(mask: Column, num_blocks: int) -> Column:
    """Assign the mask's unset bits round-robin to ``num_blocks`` blocks and return one extended mask per block."""
    bits = bigint_array_literal(
        [2**index for index in range(_FINGERPRINT_BITS - 1)]
        + [-(2 ** (_FINGERPRINT_BITS - 1))]
    )
    unset_bits = F.filter(bits, lambda bit: bit.bitwiseAND(mask) == 0)

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(
            unset_bits, lambda bit, index: index % num_blocks == block
        )
        return aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(num_blocks - 1)), extend_mask)


def _find_spanning_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare the members of each bucket and return a spanning forest connecting those within ``max_distance``."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bits = members.view(np.uint64)
    position_in_bucket = concat_ranges(np.zeros_like(sizes), sizes)
    indices = np.arange(len(members))
    lefts = []
    rights = []
    for lag in range(1, sizes.max()):
        indices = indices[position_in_bucket[indices] >= lag]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices - lag]) <= max_distance
        ]
        lefts.append(matches - lag)
        rights.append(matches)
    nodes, codes = np.unique(members, return_inverse=True)
    roots = nodes[
        min_component_labels(
            len(nodes), codes[np.concatenate(lefts)], codes[np.concatenate(rights)]
        )
    ]
    return pa.record_batch(
        {"source": nodes[roots != nodes], "target": roots[roots != nodes]}
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, materializer: Materializer = materialize
) -> DataFrame:
    """Build edges that connect distinct ``fingerprint`` values if and only if a chain of near duplicates links them."""
    # Above this size, a bucket's distinct members differ in enough bits to give each refined block at least one.
    max_bucket_size = max(LARGEST_BUCKET, 2**max_distance)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["members"]
            for batch_slice in iter_batch_slices(
                buckets.value_lengths().to_numpy().astype(np.int64) ** 2,
                _COMPARISONS_PER_SLICE,
            ):
                yield _find_spanning_edges(buckets[batch_slice], max_distance)

    bucket_keys, edges = ["mask", "block"], []
    pending = fingerprints.withColumn(
        "masks",
        bigint_array_literal(build_block_masks(fingerprints.count(), max_distance)),
    )
    while True:
        exploded = pending.select("fingerprint", explode("masks").alias("mask"))
        keyed = exploded.withColumn("block", col("fingerprint").bitwiseAND(col("mask")))
        oversized = materializer(
            keyed.groupBy(bucket_keys)
            .count()
            .filter(col("count") > max_bucket_size)
            .select(bucket_keys)
        )
        within_limit = keyed.join(broadcast_if_small(oversized), bucket_keys, "anti")
        buckets = (
            within_limit.groupBy(bucket_keys)
            .agg(collect_list("fingerprint").alias("members"))
            .select("members")
        )
        edges.append(
            buckets.filter(size("members") > 1).mapInArrow(
                verify_candidates, "source bigint, target bigint"
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, edges)
        refined_masks = oversized.withColumn(
            "masks", _refine_mask(col("mask"), max_distance + 1)
        )
        refined = keyed.join(broadcast_if_small(refined_masks), bucket_keys).select(
            "fingerprint", explode("masks").alias("mask")
        )
        pending = materializer(
            refined.groupBy("fingerprint").agg(collect_set("mask").alias("masks"))
        )


def _with_group_representative(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and group representative's key (``first``, null for singletons)."""
    fingerprints = materialize(
        documents.select(
            *document_key(), simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_digest")
    with workspace() as materializer:
        distinct = materializer(
            fingerprints.groupBy("fingerprint").agg(
                F.min(sort_key).alias("first"), count("*").alias("members")
            )
        )
        labelled = with_component(
            distinct,
            "fingerprint",
            build_fingerprint_edges(distinct, max_distance, materializer),
            materializer,
        )
        components = labelled.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("members").alias("members")
        )
        groups = materializer(components.filter(col("members") > 1).drop("members"))
        grouped = skew_join(
            labelled.select("fingerprint", "component"),
            groups,
            ["component"],
            "fingerprint",
        )
        representatives = materialize(grouped.select("fingerprint", "first"))
    return skew_join(fingerprints, representatives, ["fingerprint"], "doc_id", "left")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``simhash`` as ``fingerprint``, and its group's ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Each connected component is
    labelled with its smallest id, or null if all its ids are null. Texts with no words are grouped like any others.
    Duplicate rows are preserved, other columns are ignored, and empty input yields no rows.
    """
    grouped = _with_group_representative(documents, shingle_words, max_distance)
    return grouped.select(
        "doc_id",
        "fingerprint",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    grouped = _with_group_representative(documents, shingle_words, max_distance).filter(
        isnotnull("first")
    )
    is_first = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("text_digest") == col("first.text_digest")
    )
    key_counts = grouped.groupBy(
        "doc_id", "text_digest", is_first.alias("is_first")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~col("is_first") | (col("count") > 1))
    )
    deduplicated = filter_documents_by_key(documents, duplicate_keys, "anti")
    duplicate_representatives = duplicate_keys.filter("is_first")
    if duplicate_representatives.isEmpty():
        return deduplicated
    return deduplicated.union(
        filter_documents_by_key(
            documents, duplicate_representatives, "semi"
        ).dropDuplicates(["doc_id", "text"])
    )
