"""All conversations in these tests are synthetic."""

from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from streetledger.llm import chat, chat_template
from streetledger.llm.tables import CONVERSATIONS
from streetledger.llm.tokens import Encoder, RankEncoder
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support.comparing import collect_tuples

SAME_VOCABULARY_TOKENIZER = "byte_bpe_50k.json"

adversarial_texts = st.lists(
    st.sampled_from(["<turn>", "</turn>", "<text>", "\\", "<", "turn>", "/", "\n", "a"])
).map("".join)


@pytest.fixture
def turns(table):
    return lambda rows: table(CONVERSATIONS.schema, rows)


def make_branching_conversations(num_conversations: int) -> list[tuple]:
    rng = Random(0)
    return [
        (
            conv_id,
            turn,
            ["user", "assistant"][turn % 2],
            rng.choice(["Yes.", "No way!"]) if turn else "Hello there",
        )
        for conv_id in range(num_conversations)
        for turn in range(rng.randint(1, 5))
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(adversarial_texts, adversarial_texts), max_size=3))
def test_content_cannot_inject_template_markers(conversation):
    formatted = "".join(
        part for turn in conversation for part in chat_template.format_turn(*turn)
    )
    assert chat_template.parse_turns(formatted) == conversation
    assert {formatted.count(marker) for marker in ("<turn>", "<text>", "</turn>")} == {
        len(conversation)
    }


def test_chunked_encoding_matches_whole_text_encoding():
    chunked_encoder = RankEncoder(chat.TOKENIZER)
    reference_encoder = Encoder(SAME_VOCABULARY_TOKENIZER, specials_as_text=True)
    mixed_separator_text = "".join(
        word + Random(word).choice([" ", "  ", "\n\n", " \t", "'s "])
        for word in generate_text(1, 30_000).split()
    )
    for text in [mixed_separator_text, *(text or "" for _, text in EDGE_CASE_ROWS)]:
        assert chunked_encoder.ids_of(text) == reference_encoder.ids_of(text)


def test_decoding_arbitrary_ids_matches_reference_tokenizer():
    rank_encoder = RankEncoder(chat.TOKENIZER)
    reference_encoder = Encoder(SAME_VOCABULARY_TOKENIZER)
    all_ids = list(range(50_256))
    for ids in [[], [0], all_ids, Random(0).choices(all_ids[:256], k=5_000)]:
        assert rank_encoder.text_of(ids) == reference_encoder.text_of(ids)


@pytest.mark.parametrize("run", ["a", " ", "😀"])
def test_long_repeated_character_run_round_trips(run):
    encoder = RankEncoder(chat.TOKENIZER)
    text = f"x{run * 100_000}y"
    assert encoder.text_of(encoder.ids_of(text)) == text


@pytest.mark.parametrize("tokenizer", [chat.TOKENIZER, SAME_VOCABULARY_TOKENIZER])
def test_edge_case_rows_round_trip_in_sort_order(turns, tokenizer):
    rows = [(doc_id, 0, "assistant", text) for doc_id, text in EDGE_CASE_ROWS]
    rows += [
        (1, None, "user", "last"),
        (1, 2, None, "\\</turn>"),
        (1, 1, "user", "b"),
        (1, 1, "assistant", "a\\"),
    ]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append({"role": role or "", "text": text or ""})
    decoded = collect_tuples(
        chat.decode_trees(chat.build_trees(turns(rows), tokenizer), tokenizer)
    )
    assert len(decoded) == len(expected)
    for conv_id, *_, conv_turns, loss_text in decoded:
        assert conv_turns == expected[conv_id]
        assert loss_text == "".join(
            turn["text"] for turn in conv_turns if turn["role"] == "assistant"
        )


def test_shared_prefixes_are_deduplicated_and_turns_attend_only_to_their_own_path(
    turns,
):
    rows = make_branching_conversations(60)
    texts = defaultdict(tuple)
    for conv_id, *_, text in rows:
        texts[conv_id] += (text,)
    prefixes = {
        conversation[: last + 1]
        for conversation in texts.values()
        for last in range(len(conversation))
    }
    [tree] = chat.build_trees(turns(rows)).collect()
    assert len(tree.nodes) == len(prefixes) and tree.nodes[0].n_conversations == 60
    assert [node.start for node in tree.nodes] == [
        0,
        *(node.end for node in tree.nodes[:-1]),
    ]

    tokenizer = Encoder(SAME_VOCABULARY_TOKENIZER).tokenizer
    previous_path = ()
    seen_paths = set()
    for node in tree.nodes:
        visible_indices = [
            i
            for interval in [*node.ancestors, node]
            for i in range(interval.start, interval.end)
        ]
        assert [tree.position_ids[i] for i in visible_indices] == list(
            range(len(visible_indices))
        )
        formatted = tokenizer.decode([tree.token_ids[i] for i in visible_indices])
        path = tuple(text for _, text in chat_template.parse_turns(formatted))
        assert (
            path[:-1] == previous_path[: len(path) - 1]
        ), "the order is not depth-first"
        assert node.n_conversations == sum(
            conversation[: len(path)] == path for conversation in texts.values()
        )
        previous_path = path
        seen_paths.add(path)
    assert seen_paths == prefixes


def test_skewed_prefix_is_split_across_bounded_trees_and_tasks(turns, as_if_large):
    rows = make_branching_conversations(300)
    trees = chat.build_trees(turns(rows), tree_tokens=80)
    assert all(
        len(tree.token_ids) <= 80 and len(tree.conversations) <= 80
        for tree in trees.collect()
    )
    decoded = {
        conv_id: conv_turns
        for conv_id, *_, conv_turns, _ in collect_tuples(chat.decode_trees(trees))
    }
    assert sum(map(len, decoded.values())) == len(rows)
    assert all(
        decoded[conv_id][turn] == {"role": role, "text": text}
        for conv_id, turn, role, text in rows
    )


def test_long_conversation_is_split_into_bounded_parts_without_losing_turns(
    turns, as_if_large
):
    turn_numbers = [*range(-7, 12), *[12] * 9, *[None] * 6]
    rows = [(None, turn, "user", f"{i:02}") for i, turn in enumerate(turn_numbers)]
    short_conversation = [(1, turn, "user", "hi") for turn in (0, 50, 900)]
    decoded = (
        chat.decode_trees(
            chat.build_trees(turns(rows + short_conversation), part_turns=4)
        )
        .orderBy("part")
        .collect()
    )
    assert (decoded[0].conv_id, decoded[0].part, len(decoded[0].turns)) == (1, None, 3)
    assert [turn.text for part in decoded[1:] for turn in part.turns] == [
        text for *_, text in rows
    ]
    assert max(len(part.turns) for part in decoded) == 4


def test_long_conversation_is_spread_across_partitions_with_null_turn_numbers(
    turns, as_if_large
):
    rows = [(1, None, "user", f"{i:03}") for i in range(300)]
    sorted_rows = (
        chat.sort_turns(turns(rows), part_turns=4)
        .select("text", spark_partition_id().alias("task"))
        .collect()
    )
    assert [row.text for row in sorted_rows] == [text for *_, text in rows]
    assert max(Counter(row.task for row in sorted_rows).values()) < 150


@pytest.mark.parametrize("partitions", ["2", "7"])
def test_parts_have_deterministic_boundaries_and_preserve_positions_and_ancestors(
    turns, configure, partitions
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", partitions)
    turns_df = turns(
        [
            (1, 3 * n, *[("user", "Go on."), ("assistant", "And so on")][n % 2])
            for n in range(22)
        ]
    )
    [full_tree] = chat.build_trees(turns_df).collect()
    parts = sorted(
        chat.build_trees(turns_df, part_turns=5).collect(),
        key=lambda tree: tree.conversations[0].part,
    )
    assert [(tree.conversations[0].part, len(tree.nodes)) for tree in parts] == list(
        enumerate([5, 5, 5, 5, 2])
    )
    for column in "token_ids", "position_ids", "loss_mask":
        assert [value for tree in parts for value in tree[column]] == full_tree[column]
    assert [
        [
            (start + tree.position_ids[0], end + tree.position_ids[0])
            for start, end in node.ancestors
        ]
        for tree in parts
        for node in tree.nodes
    ] == [node.ancestors for node in full_tree.nodes]


def test_empty_input_produces_no_trees(turns):
    assert chat.decode_trees(chat.build_trees(turns([]))).collect() == []
