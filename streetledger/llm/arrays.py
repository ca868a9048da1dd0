"""NumPy helpers for tasks, which hold many texts end to end in one flat array."""

from collections.abc import Iterator, Sequence, Sized

import numpy as np

# The constants of the SplitMix64 generator. All are odd.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def get_lengths(items: Sequence[Sized]) -> np.ndarray:
    """The length of each item."""
    return np.fromiter(map(len, items), np.int64, len(items))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and then where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The members of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and then where the last ends."""
    is_edge = np.zeros(len(columns[0]) + 1, bool)
    is_edge[[0, -1]] = True
    for column in columns:
        is_edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_edge)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run; zero for an empty one."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def iter_batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes fit a budget. An item above the budget gets a slice of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit numbers one to one to numbers that look random, alike on every machine and version."""
    values = (values.astype(np.uint64) + 1) * GOLDEN
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def rolling_hashes(
    values: np.ndarray, width: int, base: np.uint64 = GOLDEN
) -> np.ndarray:
    """The polynomial hash of every ``width`` consecutive values, built by doubling the width."""
    if width == 1:
        return values.astype(np.uint64, copy=False)
    tail = 1 if width % 2 else width // 2
    heads = rolling_hashes(values, width - tail, base)
    hashes = heads[:-tail] * np.uint64(pow(int(base), tail, 2**64))
    hashes += (values if tail == 1 else heads)[width - tail :]
    return hashes


class KeySet:
    """Sorted distinct 64-bit keys, behind a bitmap that spares most absent values the binary search."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = min(len(keys).bit_length() + 4, 26)
        self._shift = 64 - bits
        self._is_used = np.zeros(2**bits, bool)
        self._is_used[self._cells(keys)] = True

    def _cells(self, values: np.ndarray) -> np.ndarray:
        cells = values * MIX_FIRST
        cells >>= self._shift
        return cells.view(np.int64)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the values that are keys, in order, and their places among the keys."""
        places = np.flatnonzero(self._is_used.take(self._cells(values)))
        slots = np.searchsorted(self.keys, values[places])
        is_key = self.keys.take(slots, mode="clip") == values[places]
        return places[is_key], slots[is_key]
