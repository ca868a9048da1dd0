"""Format chats as prefix trees so that turns shared by several conversations are stored once.

Sorting conversations by their turns is equivalent to a depth-first traversal of their prefix tree. The sort order
is computed from turn hashes alone. Spark then range-partitions and sorts the turns in that order, which also
spreads a heavily skewed first turn evenly across partitions. Each task streams through its partition, and each
conversation adds only the turns after its common prefix with the previous one.

A token's position id is the number of tokens before it on the path from the root. It may attend to earlier tokens
in its own turn and to that turn's ancestor intervals, so its context is the same as in the standalone conversation.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, groupby, takewhile
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from streetledger.llm.arrays import get_lengths, lengths_to_offsets
from streetledger.llm.chat_template import format_turn, parse_turns, unescape
from streetledger.llm.tokens import (
    Encoder,
    RankEncoder,
    pack_ids,
    load_plain_text_encoder,
)
from streetledger.operators.skew import skew_join
from streetledger.sources.scratch import materialize, workspace

TOKENIZER = "byte_bpe_50k.tiktoken"
MAX_TREE_TOKENS = 16_384
MAX_TURNS_PER_PART = 4_096
LOSS_ROLE = "assistant"

_TURN_BATCH_SIZE = 1_024
_BATCH_ROWS = 64

# Maximum number of text characters in a range partition boundary.
_BOUND_CHARS = 64

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33

_INTERVAL_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_KEY_FIELDS = {"conv_id": pa.int64(), "part": pa.int64()}
_NODE_TYPE = pa.struct(
    [
        *_INTERVAL_FIELDS,
        ("ancestors", pa.list_(pa.struct(_INTERVAL_FIELDS))),
        ("n_conversations", pa.int32()),
    ]
)
_TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(_NODE_TYPE),
        "conversations": pa.list_(pa.struct({**_KEY_FIELDS, "last_node": pa.int32()})),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        **_KEY_FIELDS,
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)

Turn = tuple[str, str]
EncodeTurn = Callable[[Turn], tuple[np.ndarray, np.ndarray]]


class Conversation(NamedTuple):
    """The (role, text) turns of a conversation, or of a conversation part starting at ``token_offset``."""

    conv_id: int | None
    part: int | None
    turns: list[Turn]
    token_offset: int = 0


class _TurnTokens(NamedTuple):
    """Per-token column values for one turn."""

    token_ids: np.ndarray
    position_ids: np.ndarray
    loss_mask: np.ndarray


class _PathNode(NamedTuple):
    """A turn and its node index on the path of the most recently added conversation."""

    turn: Turn
    node: int


def _make_turn_encoder(encoder: Encoder | RankEncoder) -> EncodeTurn:
    """Return a function that encodes a turn as token ids and a loss mask.

    Header, body and footer are tokenized separately, so no token crosses a mask boundary and the few common
    headers can be cached.
    """
    encode_markup = lru_cache(encoder.ids_of)

    def encode(turn: Turn) -> tuple[np.ndarray, np.ndarray]:
        header, body, footer = format_turn(*turn)
        header_ids = encode_markup(header)
        body_ids = encoder.ids_of(body)
        footer_ids = encode_markup(footer)
        ids = np.frombuffer(pack_ids(header_ids + body_ids + footer_ids), "<i4")
        mask = np.zeros(len(ids), bool)
        mask[len(header_ids) : len(header_ids) + len(body_ids)] = turn[0] == LOSS_ROLE
        return ids, mask

    return encode


class PrefixTree:
    """A prefix tree of turns, built depth-first from sorted conversations."""

    def __init__(self, encode: EncodeTurn, max_tokens: int):
        self._encode = encode
        self._most_tokens = max_tokens
        self._holds_part = False
        self._path: list[_PathNode] = []
        self._tokens: list[_TurnTokens] = []
        self.nodes: list[dict] = []
        self.conversations: list[tuple] = []

    def __len__(self) -> int:
        return self.nodes[-1]["end"] if self.nodes else 0

    def add(self, conversation: Conversation) -> bool:
        """Add a conversation, or return False if its first turn differs or it would exceed the tree's capacity.

        An empty tree accepts any conversation. Parts of split conversations never share a tree, because identical
        turns with different prefixes are different nodes.
        """
        conv_id, part, turns, token_offset = conversation
        if self._path and (self._holds_part or part is not None):
            return False
        self._holds_part = part is not None
        prefix_len = sum(
            1
            for _ in takewhile(
                lambda pair: pair[0].turn == pair[1], zip(self._path, turns)
            )
        )
        if self._path and not prefix_len:
            return False
        encoded = [self._encode(turn) for turn in turns[prefix_len:]]
        total_tokens = len(self) + sum(len(ids) for ids, _ in encoded)
        if (
            self._path
            and max(total_tokens, len(self.conversations) + 1) > self._most_tokens
        ):
            return False
        del self._path[prefix_len:]
        for turn, (ids, mask) in zip(turns[prefix_len:], encoded):
            self._descend(turn, ids, mask, token_offset)
        for path_node in self._path:
            self.nodes[path_node.node]["n_conversations"] += 1
        self.conversations.append((conv_id, part, self._path[-1].node))
        return True

    def _descend(
        self, turn: Turn, ids: np.ndarray, mask: np.ndarray, token_offset: int
    ) -> None:
        earlier_parts = [{"start": -token_offset, "end": 0}] if token_offset else []
        ancestors = (
            _get_attention_intervals(self.nodes[self._path[-1].node])
            if self._path
            else earlier_parts
        )
        start = len(self)
        depth = sum(interval["end"] - interval["start"] for interval in ancestors)
        self._path.append(_PathNode(turn, len(self.nodes)))
        self._tokens.append(
            _TurnTokens(ids, np.arange(depth, depth + len(ids), dtype=np.int32), mask)
        )
        self.nodes.append(
            {
                "start": start,
                "end": start + len(ids),
                "ancestors": ancestors,
                "n_conversations": 0,
            }
        )

    @staticmethod
    def to_batch(trees: Sequence["PrefixTree"]) -> pa.RecordBatch:
        """Convert trees to an Arrow record batch with one row per tree."""
        offsets = lengths_to_offsets(get_lengths(trees))
        by_column = zip(
            *(turn_tokens for tree in trees for turn_tokens in tree._tokens)
        )
        token_columns = [
            pa.ListArray.from_arrays(offsets, np.concatenate(column))
            for column in by_column
        ]
        nodes = [tree.nodes for tree in trees]
        conversations = [tree.conversations for tree in trees]
        return pa.record_batch([*token_columns, nodes, conversations], _TREE_SCHEMA)


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    *earlier, last = node["ancestors"] or [
        {"start": node["start"], "end": node["start"]}
    ]
    if last["end"] == node["start"]:
        return [*earlier, {"start": last["start"], "end": node["end"]}]
    return [*earlier, last, {"start": node["start"], "end": node["end"]}]


def _rank_depth_first(df: DataFrame, part_turns: int) -> DataFrame:
    """Return the conversations that need special handling, with a depth-first ``rank`` or an ``is_overlong`` flag.

    Only conversations that share a first turn are ranked. The rest form their own trees regardless of sort order.
    """
    turn_hash = struct("place", xxhash64("place.role", "text").alias("digest")).alias(
        "step"
    )
    with workspace() as checkpoint:
        turn_hashes = checkpoint(df.select("conversation", turn_hash))
        flagged = turn_hashes.groupBy("conversation").agg(
            (F.count("*") > part_turns).alias("is_overlong")
        )
        overlong = checkpoint(flagged.where("is_overlong"))
        within_limit = skew_join(
            turn_hashes, overlong, ["conversation"], "step", "left_anti"
        ).groupBy("conversation")
        path = sort_array(collect_list("step"))["digest"].alias("path")
        paths = checkpoint(within_limit.agg(path).withColumn("opening", col("path")[0]))
        shared_roots = checkpoint(
            paths.groupBy("opening").count().where(col("count") > 1)
        )
        sorted_paths = skew_join(
            paths, shared_roots, ["opening"], "conversation", "left_semi"
        ).orderBy("path", "conversation")
        ranked = sorted_paths.select(
            "conversation", monotonically_increasing_id().alias("rank")
        )
        return materialize(ranked.unionByName(overlong, allowMissingColumns=True))


def _count_tokens(role: Column, text: Column, tokenizer: str) -> Column:
    encoder = load_plain_text_encoder(tokenizer)

    def count(roles: pa.Array, texts: pa.Array) -> pa.Array:
        encode = _make_turn_encoder(encoder)
        return pa.array(
            (len(encode((r.as_py(), t.as_py()))[0]) for r, t in zip(roles, texts)),
            pa.int64(),
        )

    return arrow_udf(count, "bigint")(role, text)


def _with_prefix_sum(
    df: DataFrame, group_col: str, size: Column, output_col: str
) -> DataFrame:
    """Add the total size of the conversation's preceding groups. The window runs over one aggregated row per group."""
    group_sizes = df.groupBy("conversation", group_col).agg(F.sum(size).alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("conversation").orderBy(group_col)
    ) - col("size")
    prefix_sums = materialize(
        group_sizes.select("conversation", group_col, preceding_size.alias(output_col))
    )
    return skew_join(df, prefix_sums, ["conversation", group_col], "id")


def _split_into_parts(df: DataFrame, part_turns: int, tokenizer: str) -> DataFrame:
    """Assign each turn a ``part`` based on its position in the conversation, and add that part's ``token_offset``."""
    partitioned = df.repartitionByRange(
        "conversation", "place", substring("text", 1, _BOUND_CHARS)
    )
    sorted_turns = partitioned.sortWithinPartitions("conversation", "place", "text")
    token_count = _count_tokens(col("place.role"), col("text"), tokenizer)
    # Materialize so the nondeterministic ids are not recomputed.
    with_ids = materialize(
        sorted_turns.withColumns(
            {"id": monotonically_increasing_id(), "tokens": token_count}
        )
    )
    with_offsets = _with_prefix_sum(
        with_ids.withColumn("range", shiftright("id", _ROW_BITS)),
        "range",
        lit(1),
        "earlier",
    )
    part = floor((col("earlier") + col("id") % 2**_ROW_BITS) / part_turns)
    with_parts = _with_prefix_sum(
        with_offsets.withColumn("part", part), "part", col("tokens"), "token_offset"
    )
    return with_parts.select(*df.columns, "part", "token_offset")


def sort_turns(
    turns: DataFrame, part_turns: int = MAX_TURNS_PER_PART, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Return each turn's ``conv_id``, ``role`` and ``text``, with conversations sorted in depth-first order.

    Every row counts as a turn, including duplicates. A null role or text is treated as empty. Null turn numbers sort
    last, and ties are broken by role and text. Rows with a null ``conv_id`` form a single conversation.

    Each conversation stays in one partition unless it exceeds ``part_turns`` turns, in which case it is split every
    ``part_turns`` turns regardless of input partitioning. ``part`` is the zero-based part index and ``token_offset``
    is the total token count of the preceding parts. Both are null for unsplit conversations.

    Texts are shuffled once, or twice if too many conversations share a first turn for their ranks to be broadcast.
    Texts of overlong conversations are also sorted, tokenized and materialized beforehand.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sort_key = struct(isnull("turn").alias("lacks_number"), "turn", role).alias("place")
    keyed_turns = turns.select(struct("conv_id").alias("conversation"), sort_key, text)
    ranks = _rank_depth_first(keyed_turns, part_turns)
    salt_by = struct("place", "text")
    ranked = skew_join(keyed_turns, ranks, ["conversation"], salt_by, "left").where(
        isnull("is_overlong")
    )
    with_parts = ranked.withColumns(
        dict.fromkeys(["part", "token_offset"], lit(None).cast("bigint"))
    )
    if not (overlong := ranks.where("is_overlong")).isEmpty():
        overlong_turns = skew_join(
            keyed_turns, materialize(overlong), ["conversation"], salt_by, "left_semi"
        )
        with_parts = with_parts.unionByName(
            _split_into_parts(overlong_turns, part_turns, tokenizer),
            allowMissingColumns=True,
        )
    partition_keys = "rank", "conversation.conv_id", "part"
    sorted_turns = with_parts.repartitionByRange(*partition_keys).sortWithinPartitions(
        *partition_keys, "place", "text"
    )
    return sorted_turns.select(
        "conversation.conv_id", "part", "token_offset", "place.role", "text"
    )


def _iter_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[Conversation]:
    """Group sorted turns and yield one conversation or part at a time."""
    chunks = (
        batch.slice(start, _TURN_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _TURN_BATCH_SIZE)
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    for (conv_id, part, token_offset), group in groupby(
        rows, itemgetter("conv_id", "part", "token_offset")
    ):
        yield Conversation(
            conv_id,
            part,
            [(row["role"], row["text"]) for row in group],
            token_offset or 0,
        )


def build_trees(
    turns: DataFrame,
    tokenizer: str = TOKENIZER,
    tree_tokens: int = MAX_TREE_TOKENS,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Build prefix trees from conversations in ``sort_turns`` order, one row per tree. Empty input yields no rows.

    ``token_ids``, ``position_ids`` and ``loss_mask`` have one entry per token, and the mask is true for assistant
    text. ``nodes`` holds each turn's ``start`` and ``end``, the intervals of its ``ancestors``, and
    ``n_conversations``, the number of conversations sharing it, for use as a loss weight. ``conversations`` holds
    each ``conv_id`` and ``part`` with its ``last_node``.

    ``tree_tokens`` caps both the token count and the conversation count of a tree. On overflow, a new tree repeats
    the shared prefix. A conversation over the token limit gets its own tree instead of being truncated.
    Conversations with more than ``part_turns`` turns, too long for any model's context window, are split every
    ``part_turns`` turns into separate trees ordered by ``part``. Position ids continue across parts, and negative
    ancestor offsets index from the end of the preceding parts' concatenated tokens. Extra input columns are ignored.
    """
    encoder = load_plain_text_encoder(tokenizer)

    def iter_trees(conversations: Iterable[Conversation]) -> Iterator[PrefixTree]:
        encode = _make_turn_encoder(encoder)
        tree = PrefixTree(encode, tree_tokens)
        for conversation in conversations:
            while not tree.add(conversation):
                yield tree
                tree = PrefixTree(encode, tree_tokens)
        if tree.nodes:
            yield tree

    def build_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            PrefixTree.to_batch,
            batched(iter_trees(_iter_conversations(batches)), _BATCH_ROWS),
        )

    return sort_turns(turns, part_turns, tokenizer).mapInArrow(
        build_partition, from_arrow_schema(_TREE_SCHEMA)
    )


def _iter_attended_tokens(
    trees: pa.RecordBatch,
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each conversation with the ids and loss mask of the tokens its last token may attend to in its tree."""
    for tree_ids, tree_mask, nodes, conversations in zip(*trees.columns):
        ids = np.asarray(tree_ids.values)
        mask = np.asarray(tree_mask.values)
        for conversation in conversations.as_py():
            intervals = _get_attention_intervals(
                nodes[conversation.pop("last_node")].as_py()
            )
            indices = np.concatenate(
                [
                    np.arange(max(interval["start"], 0), interval["end"])
                    for interval in intervals
                ]
            )
            yield conversation, ids[indices], mask[indices]


def decode_trees(trees: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """Decode each conversation from the tokens its last token may attend to. Requires a lossless tokenizer.

    The result has ``conv_id``, ``part``, the ``formatted`` text, its parsed ``turns``, and the unescaped ``loss_text``.
    Each part of a split conversation is a separate row containing only that part's turns.
    """
    encoder = load_plain_text_encoder(tokenizer)

    def decode_conversation(
        conversation: dict, ids: np.ndarray, mask: np.ndarray
    ) -> dict:
        formatted = encoder.text_of(ids)
        loss_text = unescape(encoder.text_of(ids[mask]))
        return conversation | {
            "formatted": formatted,
            "turns": parse_turns(formatted),
            "loss_text": loss_text,
        }

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            decode_conversation(*attended)
            for batch in batches
            for attended in _iter_attended_tokens(batch)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), _DECODED_SCHEMA)
            for chunk in batched(rows, _BATCH_ROWS)
        )

    projected = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return projected.mapInArrow(decode_partition, from_arrow_schema(_DECODED_SCHEMA))
