"""Helpers for applying a function to whole texts on executors, in size-limited batches."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from streetledger.llm.arrays import get_lengths, lengths_to_offsets, iter_batch_slices

# Small enough that the arrays derived from a slice fit in the CPU cache.
SLICE_BYTES = 2**17

# Per-row overhead added to each text's length, which caps the number of texts in a slice.
ROW_BYTES = 64

SPACE_BYTE = ord(" ")


def map_texts(
    func: Callable[[list[bytes]], Sequence],
    text: Column,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func``, which maps a list of UTF-8 texts to one value each, as an Arrow UDF.

    Nulls are treated as empty texts. Each call receives texts of similar length, longest first, that fit
    within ``slice_bytes`` in total. An oversized text is passed on its own.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(batch: pa.Array) -> pa.Array:
        sizes = pc.binary_length(batch).to_numpy()
        order = np.argsort(-sizes, kind="stable")
        chunks = (
            batch.take(order[rows]).to_pylist()
            for rows in iter_batch_slices(sizes[order] + ROW_BYTES, slice_bytes)
        )
        results = pa.chunked_array(
            [pa.array(func(texts), arrow_type) for texts in chunks], arrow_type
        )
        # Python workers are reused across tasks, and Arrow's allocator would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()
        return results.combine_chunks().take(np.argsort(order))

    return arrow_udf(process_batch, result_type)(encode_utf8(text))


def encode_utf8(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def fold(texts: Sequence[bytes], predicate: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and normalise texts, returning their concatenated code points and per-text offsets.

    Each run of characters that fail ``predicate`` collapses to one space, and each text starts and ends with a space.
    ``predicate`` is a character test from ``numpy.strings``.
    """
    lowered = [f" {text.decode(errors='replace').lower()} " for text in texts]
    codes = code_points("".join(lowered))
    offsets = lengths_to_offsets(get_lengths(lowered))
    is_match = predicate(codes.view("U1"))
    keep_mask = is_match.copy()
    keep_mask[1:] |= is_match[:-1]
    keep_mask[offsets[:-1]] = True
    dropped_indices = np.flatnonzero(~keep_mask)
    return ((codes - SPACE_BYTE) * is_match + SPACE_BYTE)[
        keep_mask
    ], offsets - np.searchsorted(dropped_indices, offsets)
