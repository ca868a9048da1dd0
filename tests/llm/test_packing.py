import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from streetledger.llm import packing, queries
from streetledger.llm.tokens import Encoder, pack_ids, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support.comparing import collect_tuples

REFERENCE_TOKENIZER = Tokenizer.from_file(
    str(resolve_tokenizer_path(packing.TOKENIZER))
)
ENCODERS = [Encoder(packing.TOKENIZER), Encoder("byte_bpe_50k.json")]


def compute_expected_chunks(rows, window: int) -> Counter:
    chunks = Counter()
    for doc_id, text in rows:
        token_ids = [
            *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        for start in range(0, len(token_ids), window):
            chunk = np.array(token_ids[start : start + window], "<u4")
            chunks[doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids)] += 1
    return chunks


def get_sequence_lengths(chunks: list[tuple]) -> list[int]:
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sequence_lengths = defaultdict(int)
    for _, _, length, *_, sequence_id, offset in sorted(
        chunks, key=lambda chunk: chunk[-1]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("abZéÉßµªİΣ\u0301'st.,! \n\x1c\xa0<|>9😀", max_size=20),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_underlying_tokenizer(texts):
    for encoder in ENCODERS:
        expected = [
            pack_ids(encoder.tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode([text.encode() for text in texts]) == expected


@pytest.mark.parametrize("window", [1, 7, 64])
def test_capacity_index_matches_brute_force_best_fit(window):
    rng = Random(window)
    capacity_index = packing.WindowCapacityIndex(window)
    remaining_capacity = {}
    for length in (rng.randint(1, window) for _ in range(500)):
        best_fit = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=window,
        )
        window_id, offset = capacity_index.place(length)
        assert remaining_capacity.get(window_id, window) == best_fit == window - offset
        remaining_capacity[window_id] = best_fit - length


def test_packs_each_token_once_with_edge_cases_and_multiple_pools(
    documents, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_DOCUMENTS", 20)
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, n % 30)) for n in range(80))]
    chunks = collect_tuples(
        packing.tokenize_and_pack(documents(rows), window=64, keep_ids=False)
    )
    assert Counter(chunk[:5] for chunk in chunks) == compute_expected_chunks(rows, 64)
    assert max(get_sequence_lengths(chunks)) <= 64


@pytest.mark.parametrize(("most_tasks", "pools_per_task"), [(100, 1), (4, 3)])
def test_pools_are_distributed_evenly_across_tasks(
    documents, monkeypatch, most_tasks, pools_per_task
):
    monkeypatch.setattr(packing, "MOST_TASKS", most_tasks)
    assigned_df = packing.assign_chunks_to_sequences(
        packing.chunk_documents(documents((n, "a") for n in range(300))), pools=12
    )
    task_pool_pairs = set(
        collect_tuples(
            assigned_df.select(spark_partition_id(), col("sequence_id") % 12)
        )
    )
    assert len(task_pool_pairs) == 12 and set(
        Counter(task for task, _ in task_pool_pairs).values()
    ) == {pools_per_task}


def test_packs_sample_corpus_with_minimal_padding(spark, sample_dir, corpus):
    chunks = collect_tuples(queries.pack_documents(spark, sample_dir))
    rows = collect_tuples(corpus.documents.select("doc_id", "text"))
    assert Counter(chunk[:5] for chunk in chunks) == compute_expected_chunks(rows, 2048)
    assert (
        max(get_sequence_lengths(chunks)) <= 2048
        and np.mean(get_sequence_lengths(chunks)) > 0.99 * 2048
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(documents):
    chunks_df = packing.tokenize_and_pack(
        documents([(1, "a " * 9), (2, "a " * 7), (3, "a")]), window=16
    )
    [token_id] = REFERENCE_TOKENIZER.encode("a", add_special_tokens=False).ids
    assert sorted(
        collect_tuples(
            packing.assemble_sequences(chunks_df, window=16, pad_id=5).drop(
                "sequence_id"
            )
        )
    ) == [
        (8, [2], [0], pack_ids([token_id] * 7 + [1])),
        (12, [1, 3], [0, 10], pack_ids([token_id] * 9 + [1, token_id, 1] + [5] * 4)),
    ]


def test_empty_input_returns_no_chunks(documents):
    assert packing.tokenize_and_pack(documents([])).collect() == []
