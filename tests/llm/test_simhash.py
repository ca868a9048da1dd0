import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from streetledger.llm import queries, simhash
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support.comparing import assert_same_rows, collect_tuples
from tests.support.graphs import find_connected_components


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""),
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in starts
    ]
    bit_columns = zip(*(f"{shingle_hash:064b}" for shingle_hash in hashes))
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hashes))) for column in bit_columns
        ),
        2,
    )


def cluster_by_hamming_distance(fingerprints) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 4
    )


def find_groups_brute_force(rows) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in rows
    ]
    group_by_fingerprint = {
        member: group
        for group in cluster_by_hamming_distance(fp for _, fp in doc_fingerprints)
        for member in group
    }

    def get_group_id(fp: int) -> int | None:
        group = group_by_fingerprint.get(fp, {fp})
        return min(
            (
                doc_id
                for doc_id, other_fp in doc_fingerprints
                if other_fp in group and doc_id is not None
            ),
            default=None,
        )

    return [(doc_id, fp, get_group_id(fp)) for doc_id, fp in doc_fingerprints]


@pytest.mark.parametrize(
    "fingerprints, masks", [(10**5, 5), (10**8, 15), (10**10, 35), (10**12, 70)]
)
def test_similar_fingerprints_match_under_some_mask_at_any_corpus_size(
    fingerprints, masks
):
    rng = Random(0)
    block_masks = simhash.build_block_masks(fingerprints, 4)
    assert len(block_masks) == masks
    for _ in range(2_000):
        flipped_bits = sum(2**bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in block_masks)


def test_sample_corpus_groups_match_brute_force(spark, sample_dir, corpus):
    expected = find_groups_brute_force(
        collect_tuples(corpus.documents.select("doc_id", "text"))
    )
    groups_df = queries.group_near_duplicates(spark, sample_dir)
    assert_same_rows(
        groups_df,
        [(doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected],
    )


def test_splitting_oversized_buckets_preserves_connected_components(frame, monkeypatch):
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", 16)
    rng = Random(0)
    fingerprints = {
        sum(2**bit for bit in rng.sample(range(64), rng.randint(3, 6))) - 2**63
        for _ in range(300)
    }
    edges_df = simhash.build_fingerprint_edges(
        frame({"fingerprint": "bigint"}, *({"fingerprint": fp} for fp in fingerprints)),
        4,
    )
    assert find_connected_components(
        collect_tuples(edges_df)
    ) == cluster_by_hamming_distance(fingerprints)


def test_groups_edge_cases_and_many_duplicates_and_keeps_one_row_per_group(
    documents, as_if_large
):
    duplicates = [
        (n, generate_text(0, 2_000).upper() + f" end{n % 10}") for n in range(30)
    ]
    rows = [*EDGE_CASE_ROWS, *duplicates, (None, duplicates[0][1])]
    groups = collect_tuples(simhash.find_near_duplicate_groups(documents(rows)))
    unsigned = [(doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in groups]
    assert sorted(unsigned, key=repr) == sorted(find_groups_brute_force(rows), key=repr)
    expected = {*EDGE_CASE_ROWS, duplicates[0]} - {
        (9002, ""),
        EDGE_CASE_ROWS[2],
        (None, None),
    }
    assert_same_rows(simhash.drop_near_duplicates(documents(rows)), documents(expected))


def test_empty_input_returns_no_rows(documents):
    assert simhash.find_near_duplicate_groups(documents([])).collect() == []
