"""Pack documents into training sequences using best-fit decreasing bin packing.

A document longer than the context window is first split into full-length chunks and one remainder. Chunks are
then assigned, longest first, to the open sequence with the tightest fit, so no chunk is split just to fill a gap
(Ding et al., "Fewer Truncations Improve Language Modeling", 2024).

Best fit is sequential, but wastes almost no space given a few thousand chunks. Chunks are therefore
hash-partitioned into pools of about that size. Spark sorts each pool, and a task streams through it, keeping
only the remaining capacity of its open sequences in memory.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from streetledger.llm.frames import get_shuffle_partitions, unwrap_row, wrap_row
from streetledger.llm.texts import map_texts
from streetledger.llm.tokens import ID_BYTES, SLICE_BYTES, Encoder, pack_ids
from streetledger.session import apply_default_settings

TOKENIZER = "word_bpe_49k.json"
CONTEXT_LENGTH = 2048
EOS_TOKEN_ID = 1
POOL_DOCUMENTS = 16_384

# One task per pool, up to the larger of this and the shuffle partition count. Extra pools are assigned round-robin.
MOST_TASKS = 10_000

# Token ids are larger than their text, and each batch sent to or from Python has several off-heap copies.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}


class WindowCapacityIndex:
    """A segment tree that indexes the windows of one pool by remaining capacity.

    Leaf ``r`` stores ``r`` while some window has capacity for exactly ``r`` more tokens. Each internal node stores
    the maximum of its subtree.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 2 ** window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting window, or to a new one, and return the window index and offset."""
        if self._tree[1] >= length:
            capacity = self._least_room(length)
            window_index = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._window
            window_index = self._opened
            self._opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(window_index)
            self._refresh(capacity - length)
        return window_index, self._window - capacity

    def _least_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def chunk_documents(
    documents: DataFrame,
    tokenizer: str = TOKENIZER,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks of ``window`` tokens plus a remainder.

    Each chunk has ``doc_id``, ``start``, ``length``, its document's ``doc_tokens`` and its packed ``token_ids``.
    Null or empty text yields one chunk containing only the EOS token. Every row is treated as a document, even if
    its id is null or duplicated. Other columns are ignored.
    """
    apply_default_settings(documents.sparkSession, _SMALL_BATCH_CONF)
    token_ids = map_texts(Encoder(tokenizer).encode, col("text"), "binary", SLICE_BYTES)
    encoded = documents.select(
        "doc_id", concat(token_ids, lit(pack_ids([eos_id]))).alias("ids")
    )
    with_token_count = encoded.withColumn(
        "doc_tokens", (F.length("ids") / ID_BYTES).cast("bigint")
    )
    start = col("start")
    doc_tokens = col("doc_tokens")
    chunks = with_token_count.withColumn(
        "start", explode(sequence(lit(0), doc_tokens - 1, lit(window)))
    )
    return chunks.select(
        "doc_id",
        "start",
        least(doc_tokens - start, lit(window)).alias("length"),
        "doc_tokens",
        substring("ids", (start * ID_BYTES + 1).cast("int"), window * ID_BYTES).alias(
            "token_ids"
        ),
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, pools: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence, overwriting columns with those names.

    Chunks must have ``doc_id``, ``start`` and a ``length`` from 1 to ``window``. Other columns are carried through
    the single shuffle. Ties on length are broken by ``doc_id`` and ``start``. Sequence ids are unique but not
    consecutive.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, capacity_index = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for pool, length in zip(
                batch["pool"].to_pylist(), batch["length"].to_pylist()
            ):
                if pool != current_pool:
                    current_pool = pool
                    capacity_index = WindowCapacityIndex(window)
                window_index, offset = capacity_index.place(length)
                sequence_ids.append(window_index * pools + pool)
                offsets.append(offset)
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )

    apply_default_settings(chunks.sparkSession, _SMALL_BATCH_CONF)
    pool = pmod(xxhash64("doc_id", "start", "length"), lit(pools)).alias("pool")
    num_tasks = min(pools, max(get_shuffle_partitions(chunks), MOST_TASKS))
    pooled = chunks.select(wrap_row(), pool, "length").repartitionById(
        num_tasks, (col("pool") % num_tasks).cast("int")
    )
    sorted_chunks = pooled.sortWithinPartitions(
        "pool", desc("length"), "row.doc_id", "row.start"
    )
    schema = (
        StructType([pooled.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    assigned = sorted_chunks.mapInArrow(pack_partition, schema)
    return unwrap_row(
        assigned, {"sequence_id": col("sequence_id"), "offset": col("offset")}
    )


def tokenize_and_pack(
    documents: DataFrame,
    tokenizer: str = TOKENIZER,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    keep_ids: bool = True,
) -> DataFrame:
    """Return each chunk from ``chunk_documents`` with its sequence assignment and the ``ids_crc32`` of its packed ids.

    Every token belongs to exactly one chunk, and empty input yields no chunks. If ``keep_ids`` is false, only the
    layout is returned and the token ids are not shuffled.
    """
    chunks = chunk_documents(documents, tokenizer, window, eos_id)
    layout_columns = (
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
    )
    projected = (
        chunks.select(*layout_columns, "token_ids")
        if keep_ids
        else chunks.select(*layout_columns)
    )
    return assign_chunks_to_sequences(
        projected, documents.count() // POOL_DOCUMENTS + 1, window
    )


def assemble_sequences(
    chunks: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, its chunks' ``doc_ids`` and ``offsets``, and ``token_ids``.

    Token ids are padded to ``window`` unless the token count is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    padded = rpad(token_ids, window * ID_BYTES, lit(pack_ids([pad_id])))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, token_ids)
        .otherwise(padded)
        .alias("token_ids"),
    )
