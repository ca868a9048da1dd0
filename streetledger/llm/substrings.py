"""Remove substrings that already occur in an earlier document, using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, so every window contains a complete block.

1. These anchors are indexed, then probed with the rolling block at every word position in the corpus.
2. Each matched anchor is extended left and right into its candidate windows. An anchor with no other match
   can't be part of a duplicate, so this prunes most of the corpus.
3. Identical windows are grouped to find the earliest document containing them. Overlapping duplicates are then
   merged into maximal spans and removed.

Windows are grouped rather than joined pairwise, so a passage in a million documents costs a million entries.

Documents are hash-partitioned once into shards of bounded size, and the index into the same number of buckets.
A shard sends each bucket one row of packed, deduplicated keys, at about four bytes per word. Windows are
compared by a 64-bit hash within a bucket chosen by an independent hash, which keeps the collision probability
per window below one in ten trillion at any corpus size.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_digest

from streetledger.llm.arrays import (
    MIX_SECOND,
    KeySet,
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    rolling_hashes,
)
from streetledger.llm.frames import get_shuffle_partitions, unwrap_row

WINDOW_WORDS = 13
SHARD_BYTES = 4 * 2**20

_ROW_BYTES = 64
_MAX_ID = 2**63 - 1

# Block entry layout: the high 32 bits hold the bucket, and the low 32 hold 30 hash bits and these two flags.
_IS_ANCHOR = np.uint8(1)
_IS_REPEATED = np.uint8(2)
_IS_HIT = _IS_ANCHOR | _IS_REPEATED

_BLOCK_MESSAGE_SCHEMA = "receiver bigint, sender bigint, entries binary"
_WINDOW_MESSAGE_SCHEMA = "receiver bigint, sender bigint, keys binary, ids binary"
_DUPLICATE_SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("length", pa.int64()), ("source_id", pa.int64())]
)
_DEDUP_RESULT_SCHEMA = "text binary, n_words bigint, repeats array<struct<start: bigint, length: bigint, source_id: bigint>>"

Key = tuple[pa.Scalar, ...]


class _ShardWordHashes:
    """The word hashes of all documents in a shard, stored as one flat array."""

    def __init__(self, shard: pa.Table):
        self.texts = shard["text"].to_pylist()
        self.ids = shard["doc_id"].to_numpy()
        packed_hashes = [
            b"".join(map(xxh3_64_digest, (text or b"").split())) for text in self.texts
        ]
        self.hashes = np.frombuffer(b"".join(packed_hashes), np.uint64)
        self.counts = get_lengths(packed_hashes) // self.hashes.itemsize
        self.offsets = lengths_to_offsets(self.counts)

    def starts(self, width: int, step: int = 1) -> np.ndarray:
        """Return the start positions of ``width``-word n-grams within each document, with stride ``step``."""
        counts = np.maximum((self.counts - width) // step + 1, 0)
        return np.repeat(self.offsets[:-1], counts) + step * concat_ranges(
            np.zeros_like(counts), counts
        )

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the document containing each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


def _build_messages(
    sender: Key, receivers: np.ndarray, payloads: Mapping[str, np.ndarray]
) -> pa.Table:
    """Build one row per run of equal receivers, with its slice of each payload array packed as bytes."""
    boundaries = run_offsets(receivers)
    columns = {
        "receiver": receivers[boundaries[:-1]].astype(np.int64),
        "sender": pa.repeat(sender[0], len(boundaries) - 1),
    }
    for name, values in payloads.items():
        buffers = [
            None,
            pa.py_buffer((boundaries * values.itemsize).astype(np.int32)),
            pa.py_buffer(values),
        ]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return pa.table(columns)


def _opened(messages: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the binary column ``name`` as dtype ``kind`` and return the values and each value's sender."""
    payloads = messages[name].to_pylist()
    values = np.frombuffer(b"".join(payloads), kind)
    return values, np.repeat(
        messages["sender"].to_numpy(), get_lengths(payloads) // values.itemsize
    )


def _merge_block_entries(entries: np.ndarray) -> np.ndarray:
    """Sort and deduplicate block entries, preserving any anchor flag and flagging duplicates as repeated."""
    entries = np.sort(entries)
    boundaries = run_offsets(entries | _IS_HIT)
    return (
        np.bitwise_or.reduceat(entries, boundaries[:-1])
        | (np.diff(boundaries) > 1) * _IS_REPEATED
    )


def _remove_spans(text: bytes, repeats: list[tuple[int, int, int]]) -> bytes:
    """Remove word spans. An interior span becomes a newline if the removed text had one, otherwise a space."""
    characters = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (characters == ord(" ")) | (
        (characters >= ord("\t")) & (characters <= ord("\r"))
    )
    # Gap n is the whitespace before word n. The last gap is the trailing whitespace.
    gaps = np.concatenate(
        [[0], np.flatnonzero(is_space[1:] != is_space[:-1]), [len(text)]]
    ).reshape(-1, 2)
    segments, cursor = [], 0
    for first_word, length, _ in repeats:
        start = gaps[first_word, 0]
        end = gaps[first_word + length, 1]
        segments.append(text[cursor:start])
        if start > 0 and end < len(text):
            segments.append(b"\n" if b"\n" in text[start:end] else b" ")
        cursor = end
    return b"".join([*segments, text[cursor:]])


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """The alternating per-shard and per-bucket stages of the duplicate span search."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        """The largest block size, in words, for which every window contains a complete block."""
        return (self.window + 1) // 2

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * np.uint64(self.buckets) >> 32

    def _entries_of(self, hashes: np.ndarray) -> np.ndarray:
        return self._bucket_of(hashes) << 32 | hashes & np.uint64(2**32 - 4)

    def send_blocks(self, shard: Key, documents: pa.Table) -> pa.Table:
        """Per shard: send each rolling block to its bucket, flagging the non-overlapping ones as anchors."""
        words = _ShardWordHashes(documents)
        entries = self._entries_of(rolling_hashes(words.hashes, self.block))
        entries[words.starts(self.block, step=self.block)] |= _IS_ANCHOR
        entries = _merge_block_entries(entries[words.starts(self.block)])
        return _build_messages(
            shard, entries >> 32, {"entries": entries.astype(np.uint32)}
        )

    def probe_anchors(self, bucket: Key, messages: pa.Table) -> pa.Table:
        """Per bucket: send anchors that match another block back to their shards."""
        entries, shards = _opened(messages, "entries", np.uint32)
        blocks = _merge_block_entries(entries)
        anchors = np.flatnonzero(entries & _IS_ANCHOR)
        hits, _ = KeySet(blocks[blocks & _IS_HIT == _IS_HIT]).find(
            entries[anchors] | _IS_HIT
        )
        return _build_messages(
            bucket, shards[anchors[hits]], {"entries": entries[anchors[hits]] | _IS_HIT}
        )

    def extend_hits(
        self, shard: Key, documents: pa.Table, messages: pa.Table
    ) -> pa.Table:
        """Per shard: send the windows around matched anchors, each with its min and max document id in the shard."""
        words, (entries, buckets) = _ShardWordHashes(documents), _opened(
            messages, "entries", np.uint32
        )
        anchors = words.starts(self.block, step=self.block)
        anchor_entries = (
            self._entries_of(rolling_hashes(words.hashes, self.block)[anchors])
            | _IS_HIT
        )
        hits = anchors[
            KeySet(np.sort(buckets.astype(np.uint64) << 32 | entries)).find(
                anchor_entries
            )[0]
        ]

        rows = words.rows_of(hits)
        min_starts = np.maximum(hits - self.block + 1, words.offsets[rows])
        counts = np.maximum(
            np.minimum(hits, words.offsets[rows + 1] - self.window) - min_starts + 1, 0
        )
        starts = concat_ranges(min_starts, counts)
        ids = np.repeat(words.ids[rows], counts)
        keys = rolling_hashes(words.hashes, self.window)[starts]
        buckets = self._bucket_of(
            rolling_hashes(words.hashes, self.window, MIX_SECOND)[starts]
        )

        order = np.lexsort((ids, keys, buckets))
        boundaries = run_offsets(buckets[order], keys[order])
        first_idx = boundaries[:-1]
        last_idx = boundaries[1:] - 1
        selected = order[
            np.sort(
                np.concatenate(
                    [first_idx, last_idx[ids[order[last_idx]] > ids[order[first_idx]]]]
                )
            )
        ]
        return _build_messages(
            shard, buckets[selected], {"keys": keys[selected], "ids": ids[selected]}
        )

    def find_sources(self, bucket: Key, messages: pa.Table) -> pa.Table:
        """Per bucket: send each window's earliest document id to the shards that have it in a later document."""
        (keys, shards), (ids, _) = _opened(messages, "keys", np.uint64), _opened(
            messages, "ids", np.int64
        )
        distinct_keys, codes = np.unique(keys, return_inverse=True)
        source_ids = np.full(len(distinct_keys), _MAX_ID)
        np.minimum.at(source_ids, codes, ids)
        duplicates = np.flatnonzero(ids > source_ids[codes])
        return _build_messages(
            bucket,
            shards[duplicates],
            {"keys": keys[duplicates], "ids": source_ids[codes[duplicates]]},
        )

    def cut_repeats(self, documents: pa.Table, messages: pa.Table) -> pa.Table:
        """Per shard: merge windows found in earlier documents into maximal spans and remove them."""
        words = _ShardWordHashes(documents)
        keys, entry_indices = np.unique(
            _opened(messages, "keys", np.uint64)[0], return_index=True
        )
        starts, key_indices = KeySet(keys).find(
            rolling_hashes(words.hashes, self.window)
        )
        rows = words.rows_of(starts)
        source_ids = _opened(messages, "ids", np.int64)[0][entry_indices[key_indices]]
        is_duplicate = (source_ids < words.ids[rows]) & (
            starts + self.window <= words.offsets[rows + 1]
        )
        starts = starts[is_duplicate]
        rows = rows[is_duplicate]
        source_ids = source_ids[is_duplicate]

        boundaries = run_offsets(
            rows, np.cumsum(np.diff(starts, prepend=0) > self.window)
        )
        first_idx = boundaries[:-1]
        last_idx = boundaries[1:] - 1
        positions = starts[first_idx] - words.offsets[rows[first_idx]]
        lengths = starts[last_idx] + self.window - starts[first_idx]
        spans_by_row: list[list] = [[] for _ in words.texts]
        for row, *span in zip(
            rows[first_idx],
            positions,
            lengths,
            np.minimum.reduceat(source_ids, first_idx),
        ):
            spans_by_row[row].append(tuple(span))
        texts = [
            _remove_spans(text, spans) if spans else text
            for text, spans in zip(words.texts, spans_by_row)
        ]
        return pa.table(
            {
                "row": documents["row"],
                "text": pa.array(texts, pa.binary()),
                "n_words": words.counts,
                "repeats": pa.array(spans_by_row, pa.list_(_DUPLICATE_SPAN_TYPE)),
            }
        )


def _deduplicate_substrings(documents: DataFrame, window_words: int) -> DataFrame:
    """Return each document's deduplicated ``text``, ``n_words`` and ``repeats``, with its other columns in ``row``."""
    total_bytes = (
        documents.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    num_shards = max(total_bytes // SHARD_BYTES + 1, get_shuffle_partitions(documents))
    # All three passes over the shards reuse the same exchange, so the texts are shuffled only once.
    by_shard = documents.select(
        pmod(xxhash64("doc_id", "text"), lit(num_shards)).alias("shard"),
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("doc_id"),
        col("text").cast("binary"),
        struct("*").withField("text", lit("")).alias("row"),
    ).groupBy("shard")
    search = _DuplicateSpanSearch(window_words, num_shards)
    blocks = by_shard.applyInArrow(
        lambda key, rows: search.send_blocks(key, rows), _BLOCK_MESSAGE_SCHEMA
    )
    hits = blocks.groupBy("receiver").applyInArrow(
        lambda key, messages: search.probe_anchors(key, messages), _BLOCK_MESSAGE_SCHEMA
    )
    windows = by_shard.cogroup(hits.groupBy("receiver")).applyInArrow(
        lambda key, rows, messages: search.extend_hits(key, rows, messages),
        _WINDOW_MESSAGE_SCHEMA,
    )
    sources = windows.groupBy("receiver").applyInArrow(
        lambda key, messages: search.find_sources(key, messages), _WINDOW_MESSAGE_SCHEMA
    )
    row_field = documents.select(
        struct("*").withField("text", lit("")).alias("row")
    ).schema["row"]
    return by_shard.cogroup(sources.groupBy("receiver")).applyInArrow(
        lambda rows, messages: search.cut_repeats(rows, messages),
        StructType([row_field, *StructType.fromDDL(_DEDUP_RESULT_SCHEMA)]),
    )


def find_duplicate_substrings(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` and deduplicated ``text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is part of
    ``window_words`` consecutive words that also occur in the original text of a document with a smaller id.
    ``repeats`` lists the maximal spans of such words, each with its ``start`` and ``length`` in words and the
    ``source_id`` of the earliest document containing part of it.

    Null text has no words and stays null. Rows with the same id are not deduplicated against each other, and null
    ids sort last. Other columns are ignored, and empty input yields no rows.
    """
    n_removed = aggregate(
        "repeats.length", lit(0).cast("bigint"), lambda acc, length: acc + length
    )
    deduplicated = _deduplicate_substrings(
        documents.select("doc_id", "text"), window_words
    )
    return deduplicated.select(
        "row.doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        "repeats",
        col("text").cast("string"),
    )


def remove_duplicate_substrings(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_substrings`` and drop documents that lose all their words.

    Other columns and texts without duplicate spans are unchanged.
    """
    deduplicated = _deduplicate_substrings(documents, window_words).filter(
        (size("repeats") == 0) | (F.length("text") > 0)
    )
    return unwrap_row(deduplicated, {"text": col("text").cast("string")})
