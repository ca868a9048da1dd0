"""Document fingerprints based on a randomised edit distance embedding.

A random walk scans a text from the start. At each step it emits the current character, and a random bit that
depends only on the step and that character decides whether to advance. All texts share the random bits, so walks
over two similar texts resynchronise soon after each edit: edit distance becomes Hamming distance between the outputs
(Chakraborty et al., "Streaming Algorithms for Embedding and Computing Edit Distance in the Low Distance Regime",
2016).

A fingerprint stores an 8-bit hash for each sampled step of several walks. Each sample takes the first step in its
own random permutation of all steps, so samples cover the whole text uniformly, and texts of similar length sample
the same steps. Texts that match on an LSH band of samples become candidate pairs, which are verified by edit
distance (Zhang and Zhang, "EmbedJoin", 2017).

Walks offset by ``d`` characters take about ``d * d`` steps to resynchronise, so banding misses near-duplicates with
many edits or an inserted sentence. Texts are therefore also candidates if they share a short passage sampled by
minimum hash. The probability of that depends on the fraction of the text that is edited, regardless of its length.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log1p,
    map_keys,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from streetledger.llm.arrays import get_lengths, lengths_to_offsets, mix64
from streetledger.llm.edit_distance import (
    compute_gram_sketch,
    select_gram_widths,
    passes_gram_filter,
    passes_parity_filter,
    is_parity_filter_useful,
    sample_passage_hashes,
    sketch_of,
    sketch_words,
    gram_filter_mask,
    parity_filter_mask,
    within_edit_distance,
)
from streetledger.llm.frames import get_shuffle_partitions
from streetledger.llm.texts import code_points, map_texts
from streetledger.operators.components import with_component
from streetledger.operators.joins import broadcast_if_small, split_by_bloom_filter
from streetledger.operators.skew import skew_join, ensure_parallelism
from streetledger.sources.scratch import Materializer, materialize, workspace

NUM_WALKS = 8
SAMPLES_PER_WALK = 32
BAND_SAMPLES = 8
MAX_EDITS = 8
MAX_EDIT_RATIO = 0.08
NUM_PASSAGES = 64

NUM_SAMPLES = NUM_WALKS * SAMPLES_PER_WALK

# Walks are vectorised across the texts in a slice, one character at a time. The last few finish faster individually.
_SLICE_BYTES = 2**22
_SMALL_BATCH_THRESHOLD = 3

# Step counters are 16-bit, so the random bits repeat after this many steps.
_RANDOM_TABLE_SIZE = 2**16
_RECORDS = 80

# Passages are sized to average this many edits at the full edit budget, which leaves a fifth of them unchanged.
_PASSAGE_EDITS = 1.6

# A text at most this many passages long may have edits in all of them, so half-length passages are sampled too.
_FEW_PASSAGES = 16

# Buckets with at most this many texts outside their largest component generate pairs with a join. The rest are
# split into tiles of two blocks of texts, and each task compares a few rows of a tile at a time.
_FEW_STRAYS = 32
_BLOCK_TEXTS = 4_096
_TILE_ROWS = 64

_TEXT_FEATURES_SCHEMA = "struct<chars: int, passages: array<bigint>, sketch: array<bigint>, grams: map<int, array<bigint>>>"


class EditEmbedding:
    """An embedding whose random bits and sampled steps are shared by all texts. Each task derives them from the seed."""

    def __init__(self, seed: int):
        self._seed = seed

    def _draw(self, stream_id: int, *shape: int) -> np.ndarray:
        stream_seed = mix64(np.array([3 * self._seed + stream_id]))
        return mix64(stream_seed + np.arange(np.prod(shape), dtype=np.uint64)).reshape(
            shape
        )

    @cached_property
    def _waits(self) -> np.ndarray:
        """The number of steps from each position in the circular random bit table through the next "advance" bit."""
        advance_positions = np.flatnonzero(
            np.tile(self._draw(0, _RANDOM_TABLE_SIZE) & 1, 2)
        )
        positions = np.arange(_RANDOM_TABLE_SIZE)
        return (
            advance_positions[np.searchsorted(advance_positions, positions)]
            - positions
            + 1
        ).astype(np.uint8)

    @cached_property
    def _shifts(self) -> np.ndarray:
        """The offset into the random bit table for each character and walk."""
        return self._draw(1, _RANDOM_TABLE_SIZE, NUM_WALKS).astype(np.uint16)

    @cached_property
    def _records(self) -> np.ndarray:
        """For each walk and sample, the steps that set a new running minimum in its random permutation."""
        uniforms = (self._draw(2, NUM_WALKS, SAMPLES_PER_WALK, _RECORDS) + 1.0) / 2**64
        records = np.zeros_like(uniforms)
        for i in range(1, _RECORDS):
            records[..., i] = np.minimum(
                (records[..., i - 1] + 1) // uniforms[..., i], 2**53
            )
        return records.astype(np.int64)

    def walk(self, codepoints: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of steps each walk spends on each character. Texts must be sorted by descending length."""
        symbols = codepoints.astype(np.uint16)
        starts = lengths_to_offsets(lengths)
        step_counts = np.empty((len(codepoints), NUM_WALKS), np.uint8)
        elapsed_steps = np.zeros((len(lengths), NUM_WALKS), np.uint16)
        packed_counts = step_counts.view(f"V{NUM_WALKS}").ravel()
        num_processed = 0
        for num_active in range(len(lengths), _SMALL_BATCH_THRESHOLD, -1):
            elapsed = elapsed_steps[:num_active]
            active_starts = starts[:num_active]
            for position in range(num_processed, lengths[num_active - 1]):
                steps = self._waits.take(
                    self._shifts.take(symbols[position:].take(active_starts), axis=0)
                    + elapsed
                )
                elapsed += steps
                packed_counts[position:].put(
                    active_starts, steps.view(packed_counts.dtype)
                )
            num_processed = lengths[num_active - 1]
        for start, end, elapsed in zip(
            starts[:_SMALL_BATCH_THRESHOLD] + num_processed,
            starts[1:],
            elapsed_steps.tolist(),
        ):
            for walk in range(NUM_WALKS):
                step_counts[start:end, walk] = self._walk_alone(
                    self._shifts[symbols[start:end], walk], elapsed[walk]
                )
        return step_counts

    def _walk_alone(self, shifts: np.ndarray, start_step: int) -> np.ndarray:
        waits = self._waits.tobytes()
        elapsed_steps = accumulate(
            memoryview(shifts),
            lambda step, shift: step + waits[(step + shift) % _RANDOM_TABLE_SIZE],
            initial=start_step,
        )
        return np.diff(np.fromiter(elapsed_steps, np.int64, len(shifts) + 1))

    def fingerprints(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's fingerprint, with one byte per sample. An empty text gets all zeros."""
        decoded = [text.decode(errors="replace") for text in texts]
        rows = sorted(
            (row for row, text in enumerate(decoded) if text),
            key=lambda row: -len(decoded[row]),
        )
        sorted_texts = [decoded[row] for row in rows]
        codepoints = code_points("".join(sorted_texts))
        lengths = get_lengths(sorted_texts)
        samples = np.zeros((len(texts), NUM_WALKS, SAMPLES_PER_WALK), np.uint8)
        for walk, step_counts in enumerate(self.walk(codepoints, lengths).T):
            cumulative_steps = np.cumsum(step_counts, dtype=np.int64)
            ends = cumulative_steps[np.cumsum(lengths) - 1]
            walk_lengths = np.diff(ends, prepend=0)
            steps = np.stack(
                [
                    records[np.searchsorted(records, walk_lengths) - 1]
                    for records in self._records[walk]
                ],
                axis=1,
            )
            sampled_chars = codepoints[
                np.searchsorted(
                    cumulative_steps, (ends - walk_lengths)[:, None] + steps, "right"
                )
            ]
            samples[rows, walk] = mix64(steps << 21 | sampled_chars)
        return [fingerprint.tobytes() for fingerprint in samples]


def edit_fingerprint(text: Column, seed: int = 0) -> Column:
    """Compute a deterministic ``NUM_SAMPLES``-byte fingerprint of the whole text. Null is treated as empty."""
    return map_texts(EditEmbedding(seed).fingerprints, text, "binary", _SLICE_BYTES)


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching samples (0 to 1), which estimates the fraction of steps where the walks agree."""

    def count_matches(acc: Column, position: Column) -> Column:
        return acc + (
            substring(fingerprint, position, 1) == substring(other, position, 1)
        ).cast("int")

    return (
        aggregate(sequence(lit(1), lit(NUM_SAMPLES)), lit(0), count_matches)
        / NUM_SAMPLES
    )


@dataclass(frozen=True)
class _EditBudget:
    """The maximum edit distance for a pair: the greater of ``edits`` and ``share`` times the longer text's length."""

    edits: int
    share: float

    def between(self, chars: Column, other_chars: Column) -> Column:
        return greatest(
            lit(self.edits), floor(greatest(chars, other_chars) * self.share)
        )

    def length_class(self, chars: Column) -> Column:
        """Return a text's length bin. Each bin is about twice as wide as the edit budget of its texts."""
        linear_bin = greatest(chars, lit(0)) / (2 * self.edits + 1)
        return floor(
            log1p(linear_bin * 2 * self.share) / (2 * self.share)
            if self.share
            else linear_bin
        )

    def classes_in_reach(self, chars: Column) -> Column:
        """Return the length bins of a text and of any longer text that could be within the edit budget."""
        max_length = greatest(chars + self.edits, F.ceil(chars / (1 - self.share)))
        return sequence(self.length_class(chars), self.length_class(max_length))

    def passages(self, text: bytes) -> list[int]:
        """Sample passage hashes. A near-duplicate within the edit ratio is very likely to share at least one."""
        if not self.share:
            return []
        codepoints = code_points(text.decode(errors="replace"))
        base_width = round(_PASSAGE_EDITS / self.share)
        widths = (
            [base_width]
            if len(codepoints) > _FEW_PASSAGES * base_width
            else [base_width, base_width // 2]
        )
        return np.concatenate(
            [sample_passage_hashes(codepoints, width, NUM_PASSAGES) for width in widths]
        ).tolist()

    def describe(self, text: bytes) -> dict:
        """Compute a text's length, passage hashes and sketches. Pairs are compared at the longer text's gram width."""
        chars = len(text.decode(errors="replace"))
        widths = select_gram_widths(
            chars, max(chars + self.edits, ceil(chars / (1 - self.share)))
        )
        return {
            "chars": chars,
            "passages": self.passages(text),
            "sketch": sketch_of(
                text
                if is_parity_filter_useful(max(self.edits, int(chars * self.share)))
                else b""
            ),
            "grams": [(width, compute_gram_sketch(text, width)) for width in widths],
        }


def _min_gram_width(grams: Column) -> Column:
    return array_min(map_keys(grams))


def _passes_length_filter(budget: _EditBudget) -> Column:
    lengths = col("source.chars"), col("target.chars")
    return F.abs(lengths[0] - lengths[1]) <= budget.between(*lengths)


def _verified(
    pairs: DataFrame, texts: DataFrame, budget: _EditBudget, keep: Materializer
) -> DataFrame:
    """Return the (``source``, ``target``) pairs whose edit distance is within the budget."""
    pairs = keep(
        pairs.select(
            col("source.node").alias("source"), col("target.node").alias("target")
        ).distinct()
    )
    endpoints = keep(
        pairs.select(explode(array("source", "target")).alias("node")).distinct()
    )
    endpoint_texts = keep(
        texts.select("node", "text").join(broadcast_if_small(endpoints), "node", "semi")
    )
    pairs = ensure_parallelism(pairs, "source", "target")
    # Many pairs share a target, so partitioning by source distributes the work more evenly.
    for side, other_side in ("target", "source"), ("source", "target"):
        pairs = skew_join(
            pairs, endpoint_texts.toDF(side, f"{side}_text"), [side], other_side
        )
    text_cols = col("source_text"), col("target_text")
    is_within_budget = within_edit_distance(
        *text_cols, budget.between(*map(length, text_cols))
    )
    return keep(pairs.filter(is_within_budget).select("source", "target"))


def _filter_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, budget: _EditBudget, keep: Materializer
) -> DataFrame:
    """Deduplicate (``source``, ``target``) pairs and return those that pass the length and sketch filters."""
    node_pairs = (
        pairs.filter(_passes_length_filter(budget))
        .select("source.node", "target.node")
        .toDF("source_node", "target_node")
    )
    pairs = keep(node_pairs.distinct())
    sketches = texts.select("node", struct("node", "chars", "sketch", "grams"))
    for side, other_side in ("target", "source"), ("source", "target"):
        pairs = skew_join(
            pairs,
            sketches.toDF(f"{side}_node", side),
            [f"{side}_node"],
            f"{other_side}_node",
        )
    source, target = col("source"), col("target")
    max_edits = budget.between(source.chars, target.chars)
    width = greatest(_min_gram_width(source.grams), _min_gram_width(target.grams))
    gram_condition = passes_gram_filter(
        source.grams[width],
        target.grams[width],
        source.chars + target.chars,
        max_edits,
        width,
    )
    candidates = pairs.filter(
        passes_parity_filter(source.sketch, target.sketch, max_edits) & gram_condition
    )
    return candidates.select(
        struct("source.node").alias("source"), struct("target.node").alias("target")
    )


def _find_leader_candidates(
    members: DataFrame, texts: DataFrame, budget: _EditBudget, keep: Materializer
) -> DataFrame:
    """Return candidate pairs between each text and the leaders of its buckets."""
    pairs = members.filter("node != target.node").select(
        struct("node", "chars").alias("source"), "target"
    )
    return _filter_candidate_pairs(pairs, texts, budget, keep)


def _split_buckets_into_tiles(
    large_buckets: DataFrame, texts: DataFrame, budget: _EditBudget, keep: Materializer
) -> DataFrame:
    """Split buckets into bounded-size tiles that pair each minority text with every text of similar length.

    Minority texts (``is_stray``) are those outside their bucket's largest component. A bucket larger than one block
    is split into cells by length bin, and shorter texts are replicated to every bin they could match. Minority texts
    fill the first blocks of a cell. The largest component fills the rest, which are never paired with each other.
    """
    length_bins = when(
        col("size") > _BLOCK_TEXTS, budget.classes_in_reach(col("chars"))
    ).otherwise(array(lit(0)))
    binned = large_buckets.select(
        "bucket",
        "node",
        "component",
        "is_stray",
        posexplode(length_bins).alias("visit", "cell"),
    )
    minority_blocks = col("stray_blocks")
    other_blocks = col("other_blocks")
    is_minority = col("is_stray")
    block_counts = binned.groupBy("bucket", "cell").agg(
        F.ceil(count_if(is_minority) / _BLOCK_TEXTS).alias("stray_blocks"),
        F.ceil(count_if(~is_minority) / _BLOCK_TEXTS).alias("other_blocks"),
    )
    binned = skew_join(
        binned,
        keep(block_counts.filter(minority_blocks > 0)),
        ["bucket", "cell"],
        "node",
    )
    with_sketches = binned.join(
        broadcast_if_small(texts.select("node", "chars", "sketch", "grams")), "node"
    )
    block = when(is_minority, pmod(xxhash64("node"), minority_blocks)).otherwise(
        minority_blocks + pmod(xxhash64("node"), other_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_minority, minority_blocks + other_blocks).otherwise(minority_blocks)
        - 1,
    )
    replicated = with_sketches.withColumn("block", block).withColumn(
        "partner", explode(paired_blocks)
    )
    return replicated.select("*", explode("grams").alias("width", "words")).select(
        *(
            "bucket",
            "cell",
            "width",
            "block",
            "node",
            "component",
            "chars",
            "sketch",
            "words",
        ),
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        ((col("visit") == 0) & (col("width") == _min_gram_width(col("grams")))).alias(
            "is_home"
        ),
    )


def _find_tile_candidates(tiles: DataFrame, budget: _EditBudget) -> DataFrame:
    """Return cross-component pairs that pass the length and sketch filters. Other pairs are pruned within each task."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("chars", "ascending"), ("node", "ascending")])
        nodes, components, blocks, chars = (
            tile[name].to_numpy() for name in ("node", "component", "block", "chars")
        )
        width, low, high = (tile[name][0].as_py() for name in ("width", "low", "high"))
        parities = sketch_words(tile["sketch"])
        grams = sketch_words(tile["words"])
        max_edits = np.maximum(budget.edits, np.floor(chars * budget.share))
        window_starts = np.searchsorted(chars, chars - max_edits)
        probe_rows = np.flatnonzero(tile["is_home"].to_numpy())
        pair_batches = [np.empty((2, 0), np.int64)]
        for start in range(0, len(probe_rows), _TILE_ROWS):
            longer = probe_rows[start : start + _TILE_ROWS, None]
            shorter = np.arange(window_starts[longer].min(), longer.max())[None]
            mask = (
                (window_starts[longer] <= shorter)
                & (shorter < longer)
                & (components[longer] != components[shorter])
            )
            mask &= blocks[longer] + blocks[shorter] == low + high
            mask &= parity_filter_mask(
                parities[:, longer], parities[:, shorter], max_edits[longer]
            )
            if mask.any():
                gram_sketches = grams.take(longer, axis=1), grams.take(shorter, axis=1)
                mask &= gram_filter_mask(
                    *gram_sketches,
                    chars[longer] + chars[shorter],
                    max_edits[longer],
                    width,
                )
                rows, columns = np.nonzero(mask)
                pair_batches.append(nodes[[longer[rows, 0], shorter[0, columns]]])
        return pa.table(
            [
                pa.StructArray.from_arrays([node_ids], ["node"])
                for node_ids in np.hstack(pair_batches)
            ],
            ["source", "target"],
        )

    # Cost scales with the number of pairs rather than bytes, so partitions must not be coalesced by size.
    keys = "bucket", "cell", "width", "low", "high"
    by_tile = tiles.repartition(get_shuffle_partitions(tiles), *keys).groupBy(*keys)
    return by_tile.applyInArrow(
        compare_tile, "source struct<node: bigint>, target struct<node: bigint>"
    )


def _stray_candidates(
    mixed: DataFrame, texts: DataFrame, budget: _EditBudget, keep: Materializer
) -> DataFrame:
    """Return candidate pairs between texts outside a bucket's largest component and its texts in any other component.

    The longer text is always the ``source``, so a pair is identical regardless of which bucket produced it.
    """
    needs_tiling = col("strays") > _FEW_STRAYS
    member = struct("chars", "node")
    untiled = mixed.filter(~needs_tiling)
    minority_members = untiled.filter("is_stray").select(
        "bucket", col("component").alias("own"), member.alias("stray")
    )
    joined = skew_join(untiled, minority_members, ["bucket"], "node").filter(
        "NOT is_stray OR component < own"
    )
    pairs = joined.select(
        greatest(member, "stray").alias("source"),
        least(member, "stray").alias("target"),
    )
    tiles = _split_buckets_into_tiles(mixed.filter(needs_tiling), texts, budget, keep)
    return _filter_candidate_pairs(pairs, texts, budget, keep).union(
        _find_tile_candidates(tiles, budget)
    )


def _build_verified_edges(
    texts: DataFrame, budget: _EditBudget, band_samples: int, keep: Materializer
) -> DataFrame:
    """Build verified edges that yield the same connected components as verifying all pairs within each bucket.

    Each text is first compared with its bucket's leader, which connects a large group of near-duplicates with one
    comparison each. Then only texts outside the bucket's largest component are matched against its other components.
    """
    bands = [
        substring("fingerprint", start + 1, band_samples)
        for start in range(0, NUM_SAMPLES, band_samples)
    ]
    buckets = array(
        [xxhash64(lit(band_index), band) for band_index, band in enumerate(bands)]
    )
    banded = texts.select(
        "node", "chars", explode(concat(buckets, "passages")).alias("bucket")
    )
    # Most buckets are singletons, for which only the hash needs to be shuffled.
    repeated_hashes = (
        banded.groupBy(xxhash64("bucket").alias("key_hash")).count().filter("count > 1")
    )
    banded = keep(split_by_bloom_filter(banded, ["bucket"], repeated_hashes)[0])
    member = struct("node", "chars")
    leaders = (
        banded.groupBy("bucket")
        .agg(F.min(member).alias("target"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = keep(skew_join(banded, keep(leaders), ["bucket"], "node"))
    leader_edges = _verified(
        _find_leader_candidates(members, texts, budget, keep), texts, budget, keep
    )

    clustered = keep(
        with_component(
            members.select("bucket", "node", "chars"), "node", leader_edges, keep
        )
    )
    by_bucket = clustered.groupBy("bucket", "component").count().groupBy("bucket")
    largest_component = max_by("component", struct("count", "component")).alias(
        "largest"
    )
    sizes = F.sum("count").alias("size"), (F.sum("count") - F.max("count")).alias(
        "strays"
    )
    unresolved_buckets = keep(
        by_bucket.agg(largest_component, *sizes).filter("strays > 0")
    )
    unresolved_members = skew_join(
        clustered, unresolved_buckets, ["bucket"], "node"
    ).withColumn("is_stray", expr("component != largest"))
    candidates = _stray_candidates(
        keep(unresolved_members.drop("largest")), texts, budget, keep
    )
    return leader_edges.union(_verified(candidates, texts, budget, keep))


def cluster_by_edit_distance(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    band_samples: int = BAND_SAMPLES,
    seed: int = 0,
    edit_share: float = MAX_EDIT_RATIO,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``doc_id`` and its component's smallest id as ``class_id``.

    Two texts match if they share an LSH band or a sampled passage, and their edit distance is at most ``edit_share``
    of the longer text's length or at most ``max_edits``. There are no false positives, but false negatives are
    possible, especially for short texts or edits at short, regular intervals. Use longer bands for a larger corpus.

    Identical texts always share a cluster, and null text is treated as empty. Duplicate rows are preserved, a cluster
    with only null ids gets a null ``class_id``, other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= edit_share < 1:
        raise ValueError("The share of edits must be at least 0 and below 1.")
    budget = _EditBudget(max_edits, edit_share)
    text = coalesce("text", lit(""))
    hashed_docs = documents.select(
        "doc_id", unhex(md5(text)).alias("digest"), text.alias("text")
    )
    distinct_texts = hashed_docs.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), any_value("text").alias("text")
    )
    # Node ids are non-deterministic, so they are materialised to keep them stable.
    feature_cols = {
        "node": monotonically_increasing_id(),
        "fingerprint": edit_fingerprint(col("text"), seed),
        "description": map_texts(
            lambda texts: list(map(budget.describe, texts)),
            col("text"),
            _TEXT_FEATURES_SCHEMA,
        ),
    }
    with workspace() as keep:
        texts = keep(
            distinct_texts.withColumns(feature_cols)
            .select("*", "description.*")
            .drop("description")
        )
        edges = _build_verified_edges(texts, budget, band_samples, keep)
        clustered = keep(
            with_component(
                texts.select("node", "digest", "first_id"), "node", edges, keep
            )
        )
        cluster_ids = clustered.groupBy("component").agg(
            F.min("first_id").alias("class_id")
        )
        assignments = materialize(
            skew_join(clustered, cluster_ids, ["component"], "node").select(
                "digest", "class_id"
            )
        )
    return skew_join(
        hashed_docs.drop("text"), assignments, ["digest"], "doc_id"
    ).select("doc_id", "class_id")
