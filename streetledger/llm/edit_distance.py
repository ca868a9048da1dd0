"""Edit distance threshold checks: cheap prefilters for small and large thresholds, and exact verification."""

from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bit_count, lit

from streetledger.llm.arrays import (
    MIX_FIRST,
    KeySet,
    get_lengths,
    lengths_to_offsets,
    run_offsets,
    mix64,
    iter_batch_slices,
    rolling_hashes,
)
from streetledger.llm.texts import ROW_BYTES, code_points, map_texts, encode_utf8

_SKETCH_WORDS = 4
_SKETCH_BITS = 64 * _SKETCH_WORDS

# An edit removes at most two character bigrams and adds at most two.
_BITS_PER_EDIT = 4

# Long texts in the same language share many short q-grams by chance, so the width increases above each of these lengths.
_GRAM_LENGTH_THRESHOLDS = 300, 1_200, 8_000
_GRAM_WIDTHS = 3, 4, 6, 8

_GRAM_CHARS = 5
_GRAM_WORDS = 32
_GRAM_BITS = 64 * _GRAM_WORDS
_MAX_STD_DEVS = 5
_HASH_SENTINEL = np.uint64(2**64 - 1)

# A band shifts down after each block of columns. The block size is about a third of the band width.
_LEAST_BLOCK, _MOST_BLOCK = 16, 128

# Batch limits: the total rows of the bands computed together, and the total bytes of their input text.
_COLUMN_BITS = 2**15
_PAIR_BYTES = 2**23

# Setting up the banded algorithm costs about as much as running Ukkonen's algorithm on one pair for this many edits.
_EDITS_PER_CALL = 16

# At or above this edit threshold, the q-gram count filter runs before the banded algorithm. The q-gram width is
# chosen so that the allowed edits can affect this fraction of the q-grams.
_LARGE_EDIT_THRESHOLD = 800
_AFFECTED_GRAM_RATIO = 0.8


def sketch_of(text: bytes) -> list[int]:
    """Compute a parity sketch: hash character bigrams into bins and set the bit of each bin with an odd count."""
    bins = (
        mix64(rolling_hashes(code_points(text.decode(errors="replace")), 2))
        % _SKETCH_BITS
    )
    return (
        np.packbits(np.bincount(bins.astype(np.intp), minlength=_SKETCH_BITS) & 1)
        .view(np.int64)
        .tolist()
    )


def parity_sketch(text: Column) -> Column:
    """Apply ``sketch_of`` to a text column, returning an array of bigints. Null is treated as empty."""
    return map_texts(lambda texts: list(map(sketch_of, texts)), text, "array<bigint>")


def is_parity_filter_useful(max_edits: int) -> bool:
    """Return whether ``max_edits`` edits are too few to flip every bit of a parity sketch."""
    return _BITS_PER_EDIT * max_edits < _SKETCH_BITS


def passes_parity_filter(
    sketch: Column, other: Column, max_edits: Column | int
) -> Column:
    """Compare two parity sketches, returning false only if the edit distance is guaranteed to exceed ``max_edits``."""
    hamming_distance = reduce(
        add,
        (
            bit_count(sketch[word].bitwiseXOR(other[word]))
            for word in range(_SKETCH_WORDS)
        ),
    )
    return hamming_distance <= _BITS_PER_EDIT * max_edits


def _min_hash_per_bin(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    min_hashes = np.full(num_bins, _HASH_SENTINEL)
    # In NumPy, division by a constant is much faster than modulo.
    np.minimum.at(
        min_hashes, (hashes - hashes // num_bins * num_bins).view(np.int64), hashes
    )
    return min_hashes


def sample_passage_hashes(codepoints: np.ndarray, width: int, count: int) -> np.ndarray:
    """Sample up to ``count`` passage hashes from across a text, selected by content rather than position."""
    min_hashes = _min_hash_per_bin(mix64(rolling_hashes(codepoints, width)), count)
    return min_hashes[min_hashes != _HASH_SENTINEL].view(np.int64)


def select_gram_widths(min_length: int, max_length: int) -> tuple[int, ...]:
    """Return the most selective q-gram widths for a range of text lengths, in ascending order."""
    return _GRAM_WIDTHS[
        bisect_left(_GRAM_LENGTH_THRESHOLDS, min_length) : bisect_left(
            _GRAM_LENGTH_THRESHOLDS, max_length
        )
        + 1
    ]


def compute_gram_sketch(text: bytes, width: int = _GRAM_CHARS) -> list[int]:
    """Compute a MinHash sketch of a text's q-grams, with one bit per bin. Repeated q-grams count as distinct."""
    grams = np.sort(rolling_hashes(code_points(text.decode(errors="replace")), width))
    duplicates = np.flatnonzero(grams[1:] == grams[:-1])
    offsets = run_offsets(grams[duplicates])
    ranks = np.arange(1, len(duplicates) + 1) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    grams[duplicates] += ranks.view(np.uint64) * MIX_FIRST
    min_hashes = _min_hash_per_bin(mix64(grams), _GRAM_BITS)
    return np.packbits((min_hashes & _GRAM_BITS) != 0).view(np.int64).tolist()


def gram_sketch(text: Column, width: int = _GRAM_CHARS) -> Column:
    """Apply ``compute_gram_sketch`` to a text column, returning an array of bigints. Null is treated as empty."""
    return map_texts(
        lambda texts: [compute_gram_sketch(value, width) for value in texts],
        text,
        "array<bigint>",
    )


def sketch_words(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert sketches of the same type to a uint64 matrix with one column per sketch."""
    return (
        pc.list_flatten(sketches)
        .to_numpy()
        .reshape(len(sketches), -1)
        .T.astype(np.uint64, order="C")
    )


def _hamming_distances(sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
    return sum(
        (np.bitwise_count(word ^ other) for word, other in zip(sketches, others)),
        np.int16(0),
    )


def parity_filter_mask(
    sketches: np.ndarray, others: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Apply the ``passes_parity_filter`` check to matrices from ``sketch_words``."""
    return _hamming_distances(sketches, others) <= _BITS_PER_EDIT * max_edits


def gram_filter_mask(
    sketches: np.ndarray,
    others: np.ndarray,
    total_chars: np.ndarray,
    max_edits: np.ndarray,
    width: np.ndarray | int,
) -> np.ndarray:
    """Apply the ``passes_gram_filter`` check to matrices from ``sketch_words``."""
    changed_grams = 2.0 * width * max_edits
    union_size = np.maximum(
        (total_chars + changed_grams) / 2 - width + 1, np.maximum(changed_grams, 1)
    )
    flip_prob = changed_grams / union_size * -np.expm1(-union_size / _GRAM_BITS) / 2
    max_distance = _GRAM_BITS * flip_prob + _MAX_STD_DEVS * np.sqrt(
        _GRAM_BITS * flip_prob * (1 - flip_prob)
    )
    return _hamming_distances(sketches, others) <= max_distance


def passes_gram_filter(
    sketch: Column,
    other: Column,
    total_chars: Column,
    max_edits: Column,
    width: Column | int = _GRAM_CHARS,
) -> Column:
    """Return false if two q-gram sketches differ by over five standard deviations above the worst-case mean for ``max_edits``.

    These sketches measure relative difference, so they remain selective at thresholds that saturate a parity sketch.
    """

    def compare(
        sketches: pa.Array,
        others: pa.Array,
        chars: pa.Array,
        edits: pa.Array,
        widths: pa.Array,
    ) -> pa.Array:
        numeric_args = (array.to_numpy() for array in (chars, edits, widths))
        return pa.array(
            gram_filter_mask(
                sketch_words(sketches), sketch_words(others), *numeric_args
            )
        )

    return arrow_udf(compare, "boolean")(
        sketch, other, total_chars, max_edits, lit(width)
    )


def _find_match_end(text: str, other: str, pos: int, shift: int) -> int:
    """Return the first index at or after ``pos`` where ``text`` ends or differs from ``other`` offset by ``shift``."""
    step = 1
    while step:
        if pos + step <= len(text) and other.startswith(
            text[pos : pos + step], pos + shift
        ):
            pos, step = pos + step, step * 2
        else:
            step //= 2
    return pos


def _within_distance_ukkonen(text: str, other: str, max_edits: int) -> bool:
    """Check the edit distance by tracking the furthest position on each diagonal, in time quadratic in the edit count.

    Matching substrings cost one memory comparison (Ukkonen, "Algorithms for Approximate String Matching", 1985).
    """
    target_diag = len(other) - len(text)
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        previous = furthest
        furthest = {}
        remaining = max_edits - edits
        for diag in range(
            max(-edits, target_diag - remaining),
            min(edits, target_diag + remaining) + 1,
        ):
            pos_after_edit = max(
                previous.get(diag, -2) + 1,
                previous.get(diag - 1, -1),
                previous.get(diag + 1, -2) + 1,
            )
            pos = min(pos_after_edit, len(text), len(other) - diag)
            if pos >= max(0, -diag):
                furthest[diag] = _find_match_end(text, other, pos, diag)
        if furthest.get(target_diag) == len(text):
            return True
    return False


def _passes_gram_count_filter(shorter: str, longer: str, max_edits: int) -> bool:
    """Return false only if more q-grams of ``longer`` are missing from ``shorter`` than ``max_edits`` edits can affect."""
    width = max(1, int(_AFFECTED_GRAM_RATIO * len(longer) / max_edits))
    shorter_grams, longer_grams = (
        rolling_hashes(code_points(text), width) for text in (shorter, longer)
    )
    shorter_grams = np.sort(shorter_grams)
    shared, _ = KeySet(shorter_grams[run_offsets(shorter_grams)[:-1]]).find(
        longer_grams
    )
    return len(longer_grams) - len(shared) <= width * max_edits


def _bits_to_int(bits: np.ndarray) -> int:
    return int.from_bytes(bits.tobytes(), "little")


def _top_row_masks(counts: np.ndarray, height: int) -> np.ndarray:
    """Return packed bitmasks that select the top ``counts`` rows of each band."""
    return np.packbits(np.arange(height) < counts[:, None], axis=1, bitorder="little")


def _band_cost_deltas(vp: np.ndarray, vn: np.ndarray) -> np.ndarray:
    """Return each band's net cost change from its positive (``vp``) and negative (``vn``) vertical deltas."""
    return (np.bitwise_count(vp) - np.bitwise_count(vn)).view(np.int8).sum(axis=1)


def _advance_bit_vectors(
    vp: np.ndarray, vn: np.ndarray, matches: np.ndarray
) -> list[np.ndarray]:
    """Advance the positive (``vp``) and negative (``vn``) vertical delta bit vectors through a block of columns.

    All bands are packed into one integer, each ending in a guard bit that stops carry propagation (Myers, "A Fast
    Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming", 1999).
    """
    num_bands, band_bytes = vp.shape
    top_bits = int.from_bytes((1).to_bytes(band_bytes, "little") * num_bands, "little")
    row_mask, vp, vn = (
        (top_bits << 8 * band_bytes - 1) - top_bits,
        _bits_to_int(vp),
        _bits_to_int(vn),
    )
    for column in matches:
        xv = _bits_to_int(column) | vn
        diag_zero = (((xv & vp) + vp) ^ vp) | xv
        hp = (vn | (row_mask ^ (diag_zero | vp))) << 1 | top_bits
        hn = (diag_zero & vp) << 1
        vp, vn = (hn | (row_mask ^ (diag_zero | hp))) & row_mask, diag_zero & hp
    buffers = (
        vector.to_bytes(num_bands * band_bytes, "little")
        for vector in (vp, vn & row_mask)
    )
    return [
        np.frombuffer(buffer, np.uint8).reshape(num_bands, band_bytes)
        for buffer in buffers
    ]


def _within_distance_banded_batch(
    pairs: np.ndarray, thresholds: np.ndarray, margins: np.ndarray, block_size: int
) -> np.ndarray:
    """Evaluate one bit-parallel batch for ``_within_distance_banded``, dropping each pair once its result is known."""
    # Pad the shorter text to a multiple of the block size. Adding the same suffix to both texts preserves their distance.
    texts = [
        text + " " * (-len(shorter) % block_size)
        for shorter, longer in pairs.tolist()
        for text in (shorter, longer)
    ]
    lengths = get_lengths(texts)
    num_columns = lengths[::2]
    target_diags = lengths[1::2] - lengths[::2]
    height = int((target_diags + 2 * margins).max() + block_size) // 8 * 8 + 8
    codepoints = code_points("".join([" " * height, *texts, " " * height]))
    is_used = np.bincount(codepoints) > 0
    symbols = (
        np.cumsum(is_used).astype(np.min_scalar_type(is_used.sum())).take(codepoints)
    )
    blocks = sliding_window_view(symbols, block_size)
    bands = sliding_window_view(symbols, height)
    starts = lengths_to_offsets(lengths)[:-1] + height
    column_starts = starts[::2]
    row_starts = starts[1::2] - margins
    block_bytes = block_size // 8

    is_within = np.ones(len(pairs), bool)
    active = np.flatnonzero(num_columns)
    [row_mask, overlap_mask] = _top_row_masks(
        np.array([height - 1, height - 1 - block_size]), height
    )
    target_masks = _top_row_masks((margins + block_size + target_diags)[active], height)
    # Each band starts above its DP matrix, with costs decreasing to zero. No path from there is cheaper than a real one.
    top_costs = margins[active]
    vn = _top_row_masks(margins[active], height)
    vp, offset = row_mask ^ vn, 0
    while len(active):
        matches = (
            blocks[column_starts[active] + offset].T.copy()[:, :, None]
            == bands[row_starts[active] + offset]
        )
        vp, vn = _advance_bit_vectors(
            vp,
            vn,
            np.packbits(matches.reshape(block_size, -1), axis=1, bitorder="little"),
        )
        offset = offset + block_size
        top_costs = top_costs + block_size
        # Costs never decrease along the diagonal ending at the last cell, so a pair can be rejected early.
        is_within[active] = (
            top_costs + _band_cost_deltas(vp & target_masks, vn & target_masks)
            <= thresholds[active]
        )
        top_costs += _band_cost_deltas(vp[:, :block_bytes], vn[:, :block_bytes])
        padding = np.zeros((len(active), block_bytes), np.uint8)
        vp = np.hstack([vp[:, block_bytes:], padding]) | (row_mask ^ overlap_mask)
        vn = np.hstack([vn[:, block_bytes:], padding])
        if not (is_pending := is_within[active] & (num_columns[active] > offset)).all():
            active = active[is_pending]
            top_costs = top_costs[is_pending]
            target_masks = target_masks[is_pending]
            vp, vn = vp[is_pending], vn[is_pending]
    return is_within


def _within_distance_banded(
    pairs: np.ndarray, thresholds: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return whether each (shorter, longer) pair has an alignment within its edit threshold that stays inside a band.

    The band spans the diagonals between the first and last cells of the DP matrix, plus ``margins`` on either side.
    """
    widths = get_lengths(pairs[:, 1]) - get_lengths(pairs[:, 0]) + 2 * margins
    buckets = np.log2(widths + _LEAST_BLOCK).astype(int)
    is_within = np.zeros(len(pairs), bool)
    order = np.argsort(widths)
    for bucket in np.unique(buckets):
        bucket_rows = order[buckets[order] == bucket]
        block_size = int(np.clip(2**bucket // 2, _LEAST_BLOCK, _MOST_BLOCK))
        for batch in iter_batch_slices(widths[bucket_rows] + block_size, _COLUMN_BITS):
            rows = bucket_rows[batch]
            is_within[rows] = _within_distance_banded_batch(
                pairs[rows], thresholds[rows], margins[rows], block_size
            )
    return is_within


def within_edit_distance_mask(
    texts: Sequence[str], others: Sequence[str], max_edits: Sequence[int]
) -> np.ndarray:
    """Vectorized ``is_within_edit_distance`` for a batch of text pairs.

    Most near-duplicates are confirmed by Ukkonen's algorithm with a low edit limit, or by a narrow band. The remaining
    pairs fall back to the full band that their threshold allows.
    """
    pairs = np.array(
        [sorted(pair, key=len) for pair in zip(texts, others)], object
    ).reshape(-1, 2)
    thresholds = np.asarray(max_edits, np.int64)
    max_lengths = get_lengths(pairs[:, 1])
    full_margins = (thresholds - max_lengths + get_lengths(pairs[:, 0])) // 2
    narrow_margins = np.sqrt(max_lengths).astype(np.int64) // 2
    ukkonen_limits = np.minimum(
        thresholds,
        np.maximum(narrow_margins // 8, _EDITS_PER_CALL // max(len(pairs), 1)),
    )
    is_within = thresholds >= max_lengths
    is_pending = full_margins >= 0
    for row in np.flatnonzero(
        ~is_within & is_pending & (thresholds >= _LARGE_EDIT_THRESHOLD)
    ):
        is_pending[row] = _passes_gram_count_filter(*pairs[row], int(thresholds[row]))
    for row in np.flatnonzero(~is_within & is_pending & (ukkonen_limits > 0)):
        is_within[row] = _within_distance_ukkonen(*pairs[row], int(ukkonen_limits[row]))
        is_pending[row] = ukkonen_limits[row] < thresholds[row]
    for is_eligible, margins in (
        is_pending & (full_margins > 3 * narrow_margins),
        narrow_margins,
    ), (is_pending, full_margins):
        rows = np.flatnonzero(~is_within & is_eligible)
        is_within[rows] = _within_distance_banded(
            pairs[rows], thresholds[rows], margins[rows]
        )
    return is_within


def is_within_edit_distance(text: str, other: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``max_edits``."""
    return bool(within_edit_distance_mask([text], [other], [max_edits])[0])


def within_edit_distance(
    text: Column, other: Column, max_edits: Column | int
) -> Column:
    """Apply the ``is_within_edit_distance`` check to two text columns. Null is treated as empty.

    Spark's built-in ``levenshtein`` takes time quadratic in the text length, even when given a threshold.
    """

    def decode_texts(texts: pa.Array) -> list[str]:
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def compare(texts: pa.Array, others: pa.Array, thresholds: pa.Array) -> pa.Array:
        sizes = sum(
            pc.binary_length(array).to_numpy().astype(np.int64) + ROW_BYTES
            for array in (texts, others)
        )
        order = np.argsort(sizes)
        edits = thresholds.to_numpy()
        is_within = np.zeros(len(texts), bool)
        for batch in iter_batch_slices(sizes[order], _PAIR_BYTES):
            rows = order[batch]
            is_within[rows] = within_edit_distance_mask(
                decode_texts(texts.take(rows)),
                decode_texts(others.take(rows)),
                edits[rows],
            )
        return pa.array(is_within)

    return arrow_udf(compare, "boolean")(
        encode_utf8(text), encode_utf8(other), lit(max_edits)
    )
