from collections import Counter, defaultdict
from itertools import chain, combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from streetledger.llm import fingerprints, queries
from streetledger.llm.fingerprints import (
    NUM_SAMPLES,
    EditEmbedding,
    edit_fingerprint,
    fingerprint_similarity,
)
from streetledger.llm.tables import Corpus
from streetledger.llm.texts import code_points
from streetledger.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    edit_distance,
    apply_random_edits,
    generate_text,
)
from tests.support.comparing import collect_tuples
from tests.support.graphs import find_connected_components

EMBEDDING = EditEmbedding(0)


def compute_fingerprints(*texts: str) -> np.ndarray:
    return np.array(
        [list(fp) for fp in EMBEDDING.fingerprints([text.encode() for text in texts])]
    )


def test_random_walk_is_consistent_for_same_character_and_step():
    texts = [generate_text(seed, 60 - seed, "ab") for seed in range(20)]
    texts.sort(key=len, reverse=True)
    dwell_times = iter(
        EMBEDDING.walk(code_points("".join(texts)), np.array(list(map(len, texts))))[
            :, 0
        ].tolist()
    )
    advance_decisions = {}
    for text in texts:
        step = 0
        for character in text:
            dwell_time = next(dwell_times)
            for offset in range(1, dwell_time + 1):
                assert advance_decisions.setdefault(
                    (step + offset, character), offset == dwell_time
                ) == (offset == dwell_time)
            step += dwell_time
    assert 0.45 < np.mean(list(advance_decisions.values())) < 0.55


def test_fingerprint_is_independent_of_other_texts_in_batch():
    texts = [
        "",
        "a",
        "é😀",
        generate_text(1, 50),
        *(generate_text(seed, 6_000) for seed in range(5)),
    ]
    assert (
        compute_fingerprints(*texts)
        == np.concatenate([compute_fingerprints(text) for text in texts])
    ).all()


def test_similarity_decreases_with_edits_and_is_robust_to_shifts():
    rng = Random(0)
    texts = [generate_text(seed, 500) for seed in range(20)]
    baseline = compute_fingerprints(*texts)
    shifted, few_edits, many_edits, unrelated = (
        (baseline == compute_fingerprints(*variants)).mean()
        for variants in (
            ["x" + text for text in texts],
            [apply_random_edits(text, 5, rng) for text in texts],
            [apply_random_edits(text, 200, rng) for text in texts],
            texts[::-1],
        )
    )
    assert (
        shifted > 0.9
        and 1 > few_edits > 0.7 > many_edits > unrelated
        and unrelated < 0.1
    )


def test_each_quarter_of_long_text_contributes_equally():
    text = generate_text(0, 8_000)[:40_000]
    size = 10_000
    changed = [
        text[: size * quarter] + "#" * size * (4 - quarter) for quarter in range(4)
    ]
    assert np.allclose(
        (compute_fingerprints(text) == compute_fingerprints(*changed)).mean(axis=1),
        [0, 0.25, 0.5, 0.75],
        atol=0.1,
    )


def test_column_functions_match_local_fingerprints_and_treat_null_as_empty(documents):
    rows = [(1, None), (2, ""), (3, "some words"), (4, "some other words")]
    fingerprints_df = (
        documents(rows)
        .select("doc_id", edit_fingerprint(col("text")).alias("own"))
        .orderBy("doc_id")
    )
    expected = compute_fingerprints("", "", "some words", "some other words")
    actual = collect_tuples(
        fingerprints_df.select(
            "own", fingerprint_similarity(col("own"), lit(bytes(expected[2].tolist())))
        )
    )
    assert actual == [
        (bytes(fp.tolist()), (fp == expected[2]).mean()) for fp in expected
    ]
    assert actual[0][0] == bytes(NUM_SAMPLES)


def test_clusters_match_connected_components_of_verified_lsh_pairs(documents):
    rng, texts = Random(0), []
    for seed in range(6):
        texts.append(generate_text(seed, 60))
        texts += [
            apply_random_edits(texts[-1], rng.choice([1, 1, 2, 9]), rng)
            for _ in range(3)
        ]
        texts += [
            apply_random_edits(texts[-1], 2, rng),
            texts[-1] + "!" * 30,
            texts[-1] + "!" * 31,
        ]
    bands = compute_fingerprints(*texts).reshape(
        len(texts), -1, fingerprints.BAND_SAMPLES
    )
    similar_pairs = [
        (a, b)
        for a in range(len(texts))
        for b in range(a - a % 7, a)
        if edit_distance(texts[a], texts[b]) <= 3
    ]
    edges = [
        (a, b) for a, b in similar_pairs if (bands[a] == bands[b]).all(axis=1).any()
    ]
    assert len(edges) >= 0.9 * len(similar_pairs)

    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    clusters = collect_tuples(
        fingerprints.cluster_by_edit_distance(
            documents(rows), max_edits=3, edit_share=0
        )
    )
    expected = {
        member: min(component)
        for component in find_connected_components(edges)
        for member in component
    }
    assert len(clusters) == len(rows)
    assert all(
        dict(clusters)[doc_id] == expected.get(doc_id, doc_id)
        for doc_id in range(len(texts))
    )
    assert {(9002, 9001), (None, 9001), (None, None), (9011, 9011)} <= set(clusters)


def test_prunes_boilerplate_only_pairs_without_missing_near_duplicates(
    documents, monkeypatch
):
    boilerplate = generate_text(0, 400)
    candidate_counts = []
    find_candidates = fingerprints._stray_candidates

    def find_candidates_spy(*args):
        candidates_df = find_candidates(*args)
        candidate_counts.append(
            candidates_df.select("source.node", "target.node").distinct().count()
        )
        return candidates_df

    monkeypatch.setattr(fingerprints, "_stray_candidates", find_candidates_spy)
    texts = [
        f"{boilerplate} {generate_text(seed, 40)[:100]}{suffix}"
        for seed in range(1, 101)
        for suffix in ("", "!" * 8)
    ]
    clusters = dict(
        collect_tuples(
            fingerprints.cluster_by_edit_distance(
                documents(enumerate(texts)), edit_share=0
            )
        )
    )
    assert clusters == {doc_id: doc_id - doc_id % 2 for doc_id in range(len(texts))}
    assert 0 < sum(candidate_counts) <= len(texts)


def test_edit_threshold_scales_with_text_length_and_has_exact_cutoff(documents):
    # The near-duplicates are synthetic and deliberately corrupted.
    rng, texts, expected = Random(0), [], []
    for seed, length in enumerate([230, 920, 4_600, 23_000] * 3):
        text = generate_text(seed, length)[:length]
        other_text = generate_text(100 + seed, length)[:length]
        max_insertions = length * 2 // 23
        expected += [len(texts)] * 2 + [len(texts) + 2] + [len(texts) + 3] * 2
        texts += [
            text,
            "#" * max_insertions + text,
            text + "!" * (max_insertions + 1),
            other_text,
            apply_random_edits(other_text, length * 7 // 100, rng),
        ]
    assert dict(
        collect_tuples(
            fingerprints.cluster_by_edit_distance(documents(enumerate(texts)))
        )
    ) == dict(enumerate(expected))


def test_shared_boilerplate_does_not_cluster_texts_beyond_edit_threshold(documents):
    texts = [
        f"{generate_text(0, 400)} {generate_text(seed, 80)}{suffix}"
        for seed in range(1, 21)
        for suffix in ("", "!" * 99)
    ]
    clusters = dict(
        collect_tuples(
            fingerprints.cluster_by_edit_distance(documents(enumerate(texts)))
        )
    )
    assert clusters == {doc_id: doc_id - doc_id % 2 for doc_id in range(len(texts))}


@pytest.fixture
def compared(monkeypatch) -> list[set[frozenset[int]]]:
    """Record the document ID pairs whose full texts are compared, one set per verification call."""
    batches, verify = [], fingerprints._verified

    def verify_spy(pairs, texts, budget, keep):
        doc_id_by_node, pairs = dict(
            collect_tuples(texts.select("node", "first_id"))
        ), keep(pairs)
        batches.append(
            {
                frozenset(map(doc_id_by_node.get, pair))
                for pair in collect_tuples(pairs.select("source.node", "target.node"))
            }
        )
        return verify(pairs, texts, budget, keep)

    monkeypatch.setattr(fingerprints, "_verified", verify_spy)
    return batches


def test_skips_full_comparison_of_texts_sharing_only_vocabulary_and_one_line(
    documents, compared
):
    rng = Random(0)
    vocabulary = generate_text(0, 1_000).split()
    shared_line = generate_text(1, 40)
    texts = [
        f"{shared_line}\n{' '.join(rng.choices(vocabulary, k=1_500))}"
        for _ in range(50)
    ]
    texts += [text + "!" * 40 for text in texts[:10]]
    clusters = dict(
        collect_tuples(
            fingerprints.cluster_by_edit_distance(documents(enumerate(texts)))
        )
    )
    assert clusters == {doc_id: doc_id % 50 for doc_id in range(len(texts))}
    assert sum(map(len, compared)) <= len(texts)


def test_tiled_candidate_generation_matches_brute_force(spark, monkeypatch):
    budget = fingerprints._EditBudget(8, 0.08)
    text = generate_text(0, 300)
    lengths = [*range(0, 30, 3), *range(250, 350, 4), *range(1_100, 1_300, 15)]
    node_features = [
        (node, budget.describe(text[:length].encode()))
        for node, length in enumerate(lengths)
    ]
    texts_df = spark.createDataFrame(
        [
            (node, features["chars"], features["sketch"], dict(features["grams"]))
            for node, features in node_features
        ],
        "node bigint, chars int, sketch array<bigint>, grams map<int, array<bigint>>",
    )
    members = [
        (0, node, length, node % 3, node % 3 > 0, len(lengths), 32)
        for node, length in enumerate(lengths)
    ]
    members_df = spark.createDataFrame(
        members, ["bucket", "node", "chars", "component", "is_stray", "size", "strays"]
    )
    texts_df = materialize(texts_df.coalesce(1))
    members_df = materialize(members_df.coalesce(1))
    expected = [
        (longer, shorter)
        for shorter, longer in combinations(range(len(lengths)), 2)
        if (longer - shorter) % 3
        and lengths[longer] - lengths[shorter] <= max(8, 0.08 * lengths[longer])
    ]
    monkeypatch.setattr(fingerprints, "_TILE_ROWS", 4)
    for tiling_threshold, block_size in (100, 100), (0, 100), (0, 3):
        monkeypatch.setattr(fingerprints, "_FEW_STRAYS", tiling_threshold)
        monkeypatch.setattr(fingerprints, "_BLOCK_TEXTS", block_size)
        candidates_df = fingerprints._stray_candidates(
            members_df, texts_df, budget, materialize
        )
        assert sorted(
            collect_tuples(candidates_df.select("source.node", "target.node"))
        ) == sorted(expected)


def find_near_duplicates(texts: list[str]) -> list[tuple[str, str]]:
    """Return all text pairs with a Jaccard similarity of at least 0.8 over five-word shingles.

    Uses prefix filtering: any such pair must share a shingle from the rarest fifth of each text's shingles.
    """
    shingle_sets = [
        set(map(hash, zip(*(words[offset:] for offset in range(5)))))
        for words in map(str.split, texts)
    ]
    doc_frequencies = Counter(chain.from_iterable(shingle_sets))
    inverted_index = defaultdict(list)
    for text_index, shingles in enumerate(shingle_sets):
        for shingle in sorted(sorted(shingles), key=doc_frequencies.get)[
            : len(shingles) // 5 + 1
        ]:
            if doc_frequencies[shingle] > 1:
                inverted_index[shingle].append(text_index)
    pairs = {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }
    return [
        (texts[a], texts[b])
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= 0.8 * len(shingle_sets[a] | shingle_sets[b])
    ]


def test_finds_all_sample_near_duplicates_within_edit_threshold(
    spark, large_sample_dir
):
    doc_id_by_text = dict(
        collect_tuples(
            Corpus(spark, large_sample_dir).documents.select("text", "doc_id").dropna()
        )
    )
    clusters = dict(
        collect_tuples(queries.group_edited_copies(spark, large_sample_dir))
    )
    pairs = find_near_duplicates(list(doc_id_by_text))
    assert len(pairs) >= 40
    for pair in pairs:
        if clusters[doc_id_by_text[pair[0]]] != clusters[doc_id_by_text[pair[1]]]:
            assert edit_distance(*pair) > 0.08 * max(map(len, pair))


def test_empty_input_returns_no_clusters(documents):
    assert fingerprints.cluster_by_edit_distance(documents([])).collect() == []
