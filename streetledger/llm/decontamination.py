"""Benchmark decontamination: find approximate matches of benchmark passages in documents using q-gram filtering.

By the q-gram lemma, if a passage of ``w`` characters occurs with at most ``k`` edits, then at least
``w + 1 - q * (k + 1)`` of its q-grams occur unchanged, on at most ``k + 1`` adjacent diagonals. Shared q-grams are
therefore counted in overlapping diagonal bands, and only passages that reach this threshold in a band are aligned,
within that band. The filter has no false negatives (Rasmussen et al.,
"Efficient q-Gram Filters for Finding All ε-Matches over a Given Length", 2006).

The benchmark index is shipped to the tasks, so documents are scanned without a shuffle. A benchmark too large
for one index is split into batches, with one scan per batch.

Items too short for approximate matching are matched exactly, as whole-word phrases.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from streetledger.llm.arrays import (
    KeySet,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_sums,
    iter_batch_slices,
    rolling_hashes,
)
from streetledger.llm.frames import document_key, filter_documents_by_key
from streetledger.llm.texts import fold, map_texts, encode_utf8
from streetledger.operators.joins import broadcast_if_small
from streetledger.sources.scratch import materialize

PASSAGE_CHARS = 60
MAX_EDITS = 4
MIN_ITEM_CHARS = 30

# Target size of the benchmark text per index. An index uses about 60 bytes of memory per character.
BLOCK_BYTES = 2 * 2**20

_SLICE_HITS = 2**18
_ALIGNMENTS_PER_SLICE = 2**14
_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, edits: int, matched_chars: int, item_chars: int>>"
)


class BenchmarkIndex:
    """Inverted index from q-grams to their positions in a batch of benchmark items."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, bytes]],
        passage_chars: int,
        max_edits: int,
        min_item_chars: int,
    ):
        self._ids = [item_id for item_id, _ in items]
        self._points, offsets = fold([text for _, text in items], np.strings.isalnum)
        self._starts = offsets[:-1] + 1
        self._lengths = np.diff(offsets) - 2
        self._longest = passage_chars
        self._slack = max_edits
        self._band_step = 2 * max_edits + 1

        chars_per_edit = min(passage_chars // (max_edits + 1), min_item_chars)
        if chars_per_edit < 2:
            raise ValueError("A passage needs at least two characters per edit.")
        self._q = chars_per_edit - 1
        self._widths = np.minimum(self._lengths, passage_chars)
        self._budgets = np.minimum(self._widths // chars_per_edit - 1, max_edits)
        self._bounds = self._widths + 1 - self._q * (self._budgets + 1)

        positions = concat_ranges(
            self._starts,
            np.where(self._lengths >= min_item_chars, self._lengths - self._q + 1, 0),
        )
        grams = rolling_hashes(self._points, self._q)[positions]
        order = np.argsort(grams)
        self._places = positions[order]
        self._gram_offsets = run_offsets(grams[order])
        self._grams = KeySet(grams[order][self._gram_offsets[:-1]])

    def _item_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, positions, "right") - 1

    def _shared_grams(
        self, codepoints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text and benchmark positions of shared q-grams, in bounded batches that overlap by a full match length."""
        text_pos, slots = self._grams.find(rolling_hashes(codepoints, self._q))
        starts = self._gram_offsets[slots]
        counts = self._gram_offsets[slots + 1] - self._gram_offsets[slots]
        for batch in iter_batch_slices(counts, _SLICE_HITS):
            batch = slice(
                batch.start,
                np.searchsorted(
                    text_pos, text_pos[batch.stop - 1] + self._longest + self._slack
                ),
            )
            yield np.repeat(text_pos[batch], counts[batch]), self._places[
                concat_ranges(starts[batch], counts[batch])
            ]

    def _filter(
        self, text_pos: np.ndarray, benchmark_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, band and one hit's text position for each passage that reaches the q-gram threshold in a band."""
        bands, band_offsets = np.divmod(text_pos - benchmark_pos, self._band_step)
        # Bands overlap: the first diagonals of a band are also the last diagonals of the previous one.
        hits = np.concatenate(
            [np.arange(len(bands)), np.flatnonzero(band_offsets < self._slack)]
        )
        bands = bands[hits] - (np.arange(len(hits)) >= len(bands))
        order = np.argsort(bands * len(self._points) + benchmark_pos[hits])
        bands = bands[order]
        positions = benchmark_pos[hits[order]]
        text_pos = text_pos[hits[order]]

        # Treat each hit as the first in a passage. That passage must also contain the hit that reaches the threshold.
        items = self._item_at(positions)
        starts = self._starts[items]
        widths = self._widths[items]
        last_hit = np.arange(len(positions)) + self._bounds[items] - 1
        has_enough_hits = (last_hit < len(positions)) & (
            bands.take(last_hit, mode="clip") == bands
        )
        after_prev_hit = np.where(
            np.diff(bands, prepend=bands[0] - 1) == 0, np.roll(positions, 1) + 1, 0
        )
        min_starts = np.maximum.reduce(
            [
                positions.take(last_hit, mode="clip") + self._q - widths,
                starts,
                after_prev_hit,
            ]
        )
        max_starts = np.minimum(positions, starts + self._lengths[items] - widths)
        counts = np.maximum(max_starts - min_starts + 1, 0) * has_enough_hits
        return (
            concat_ranges(min_starts, counts),
            np.repeat(bands, counts),
            np.repeat(text_pos, counts),
        )

    def _align(
        self, codepoints: np.ndarray, starts: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Compute each passage's minimum edit distance in its band, widened by ``max_edits``. Exact up to that limit."""
        widths = self._widths[self._item_at(starts)]
        num_diagonals = self._band_step + 3 * self._slack
        window_starts = starts + bands * self._band_step - self._slack
        windows = codepoints.take(
            window_starts + np.arange(self._longest + num_diagonals)[:, None],
            mode="clip",
        )
        costs = np.zeros((num_diagonals, len(starts)), np.int16)
        edits = np.zeros(len(starts), np.int64)
        for row in range(widths.max()):
            deletion_costs = costs[1:] + 1
            costs += windows[row : row + num_diagonals] != self._points.take(
                starts + row, mode="clip"
            )
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for insertions in (2**bit for bit in range(self._slack.bit_length())):
                np.minimum(
                    costs[insertions:],
                    costs[:-insertions] + insertions,
                    out=costs[insertions:],
                )
            is_last_row = widths == row + 1
            if is_last_row.any():
                edits[is_last_row] = costs.min(axis=0)[is_last_row]
        return edits

    def _matches(self, codepoints: np.ndarray) -> np.ndarray:
        """Return the verified passages as a 3 x N array of text position, benchmark start and edit distance."""
        matches = [np.empty((3, 0), np.int64)]
        for hits in self._shared_grams(codepoints):
            starts, bands, text_pos = self._filter(*hits)
            for batch in iter_batch_slices(np.ones_like(starts), _ALIGNMENTS_PER_SLICE):
                edits = self._align(codepoints, starts[batch], bands[batch])
                is_match = edits <= self._budgets[self._item_at(starts[batch])]
                matches.append(
                    np.stack([text_pos[batch], starts[batch], edits])[:, is_match]
                )
        return np.concatenate(matches, axis=1)

    def leaks(self, texts: list[bytes]) -> list[list[tuple]]:
        """For each text, return ``(item_id, edits, matched_chars, item_chars)`` for every item with a matching passage."""
        codepoints, offsets = fold(texts, np.strings.isalnum)
        # Pad each text so that no alignment can span two texts.
        padding = np.zeros(
            self._longest + self._band_step + 3 * self._slack, codepoints.dtype
        )
        padded = np.concatenate(
            [
                part
                for text in np.split(codepoints, offsets[1:-1])
                for part in (text, padding)
            ]
        )
        text_pos, starts, edits = self._matches(padded)
        rows = (
            np.searchsorted(
                lengths_to_offsets(np.diff(offsets) + len(padding)), text_pos, "right"
            )
            - 1
        )

        order = np.lexsort((starts, rows))
        rows, starts, items = rows[order], starts[order], self._item_at(starts[order])
        group_offsets = run_offsets(rows, items)
        group_starts = group_offsets[:-1]
        added_chars = np.minimum(np.diff(starts, prepend=0), self._widths[items])
        added_chars[group_starts] = self._widths[items[group_starts]]
        min_edits = np.minimum.reduceat(edits[order], group_starts)
        matched_chars = run_sums(added_chars, group_offsets)
        results: list[list[tuple]] = [[] for _ in texts]
        for row, item, item_edits, chars in zip(
            rows[group_starts], items[group_starts], min_edits, matched_chars
        ):
            results[row].append(
                (self._ids[item], item_edits, chars, self._lengths[item])
            )
        return results


class PhraseIndex:
    """Exact-match index of benchmark items as space-delimited phrases, keyed by length and hash."""

    def __init__(self, items: Sequence[tuple[int | None, bytes]]):
        codepoints, offsets = fold([text for _, text in items], np.strings.isalnum)
        ids, hashes = defaultdict(set), defaultdict(list)
        for (item_id, _), phrase in zip(items, np.split(codepoints, offsets[1:-1])):
            ids[phrase.tobytes()].add(item_id)
            hashes[len(phrase)].append(rolling_hashes(phrase, len(phrase))[0])
        self._ids = dict(ids)
        self._by_width = {
            width: KeySet(np.unique(values)) for width, values in hashes.items()
        }

    def quotes(self, texts: list[bytes]) -> list[list[int | None]]:
        """For each text, return the ids of the items it contains as exact whole-word matches."""
        codepoints, offsets = fold(texts, np.strings.isalnum)
        matched_ids: list[set] = [set() for _ in texts]
        for width, hashes in self._by_width.items():
            positions, _ = hashes.find(rolling_hashes(codepoints, width))
            for row, pos in zip(
                np.searchsorted(offsets, positions, "right") - 1, positions
            ):
                matched_ids[row].update(
                    self._ids.get(codepoints[pos : pos + width].tobytes(), ())
                )
        return list(map(list, matched_ids))


def _iter_benchmark_batches(
    benchmark: DataFrame,
) -> Iterator[list[tuple[int | None, bytes]]]:
    """Yield the distinct ``(item_id, text)`` rows in batches sized to fit one index."""
    items = benchmark.select(
        col("item_id").cast("bigint"), encode_utf8(col("text")).alias("text")
    )
    num_batches = (
        items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    ) // BLOCK_BYTES + 1
    for batch_id in range(num_batches):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_batches)) == batch_id
        ).distinct().collect()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    passage_chars: int = PASSAGE_CHARS,
    max_edits: int = MAX_EDITS,
    min_item_chars: int = MIN_ITEM_CHARS,
) -> DataFrame:
    """Return one row per document and benchmark item where the document contains a passage of the item.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space. A passage is any
    ``passage_chars`` consecutive characters of an item, and matches with up to ``max_edits`` edits. A shorter item
    is a single passage with a proportionally lower edit limit. Items shorter than ``min_item_chars`` are left to
    ``find_short_quotes``, because such phrases occur in clean text by chance.

    The output columns are ``doc_id``, ``text_digest``, ``item_id``, ``edits`` (the minimum over matching passages),
    ``matched_chars`` (item characters covered by those passages) and ``item_chars``. Null texts match nothing, null
    ids stay null, duplicate documents produce duplicate rows, items are deduplicated, and other columns are ignored.
    """

    def scan_documents(items: list[tuple[int | None, bytes]]) -> DataFrame:
        index = BenchmarkIndex(items, passage_chars, max_edits, min_item_chars)
        return materialize(
            documents.select(
                *document_key(),
                inline(map_texts(index.leaks, col("text"), _LEAKS_SCHEMA)),
            )
        )

    return reduce(
        DataFrame.union, map(scan_documents, _iter_benchmark_batches(benchmark))
    )


def find_short_quotes(
    documents: DataFrame, benchmark: DataFrame, min_item_chars: int = MIN_ITEM_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``text_digest`` and ``item_id`` for each item shorter than ``min_item_chars`` found in a document.

    Normalization, nulls and duplicates are handled as in ``find_leaks``, but an item must match exactly and on word
    boundaries. Items with no alphanumeric characters match nothing. If there are no short items, no documents are read.
    """
    matches = documents.select(
        *document_key(), lit(None).cast("bigint").alias("item_id")
    ).limit(0)
    for items in filter(None, _iter_benchmark_batches(benchmark)):
        lengths = np.diff(fold([text for _, text in items], np.strings.isalnum)[1]) - 2
        if short_items := [
            item for item, length in zip(items, lengths) if 0 < length < min_item_chars
        ]:
            item_id = explode(
                map_texts(PhraseIndex(short_items).quotes, col("text"), "array<bigint>")
            ).alias("item_id")
            matches = matches.union(
                materialize(documents.select(*document_key(), item_id))
            )
    return matches


def contamination_report(
    documents: DataFrame, leaks: DataFrame, short_quotes: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, the ``contaminated`` flag, ``n_items`` and the top matching item for each document row.

    The top item has the highest ``matched_share``, with ties broken by smallest id. It is reported as ``item_id``,
    ``edits`` and ``matched_share``.

    ``short_quotes`` may be coincidental, so they are reported in two separate columns: ``n_short_items`` and
    ``short_item_id``, the smallest matching id.
    """
    share = (col("matched_chars") / col("item_chars")).alias("matched_share")
    top_match = min_by(
        struct("item_id", "edits", share), struct(-share, "item_id", "edits")
    ).alias("worst")
    by_document = leaks.distinct().groupBy(
        struct("doc_id", "text_digest").alias("identity")
    )
    leak_summary = materialize(by_document.agg(count("*").alias("n_items"), top_match))
    report = documents.select(struct(document_key()).alias("identity"))
    quote_columns = []
    if short_quotes is not None:
        by_document = short_quotes.distinct().groupBy(
            struct("doc_id", "text_digest").alias("identity")
        )
        quote_summary = materialize(
            by_document.agg(
                count("*").alias("quotes"), F.min("item_id").alias("short_item_id")
            )
        )
        report = report.join(broadcast_if_small(quote_summary), "identity", "left")
        quote_columns = [
            coalesce("quotes", lit(0)).alias("n_short_items"),
            "short_item_id",
        ]
    return report.join(broadcast_if_small(leak_summary), "identity", "left").select(
        "identity.doc_id",
        isnotnull("worst").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "worst.*",
        *quote_columns,
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents listed in a ``find_leaks`` or ``find_short_quotes`` result, preserving all columns."""
    return filter_documents_by_key(documents, leaks, "anti")
