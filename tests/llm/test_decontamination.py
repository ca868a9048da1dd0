"""All benchmark items and leaks in these tests are synthetic."""

from random import Random

import numpy as np
import pytest

from streetledger.llm import decontamination, queries
from streetledger.llm.tables import BENCHMARK
from streetledger.llm.texts import code_points
from tests.llm.samples import EDGE_CASE_ROWS, apply_random_edits, generate_text
from tests.support.comparing import assert_same_rows, collect_tuples


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from the passage to any substring of the text, using the full alignment matrix."""
    col_indices = np.arange(len(text) + 1)
    text_code_points = code_points(text)
    costs = np.zeros_like(col_indices)
    for row, code_point in enumerate(code_points(passage), 1):
        candidate_costs = np.append(
            row,
            np.minimum(costs[1:] + 1, costs[:-1] + (text_code_points != code_point)),
        )
        costs = np.minimum.accumulate(candidate_costs - col_indices) + col_indices
    return costs.min()


def find_leaks_brute_force(items: list[str], text: str) -> list[tuple]:
    """Find leaks exhaustively, allowing 3 edits per 24-character passage and ignoring items under 12 characters."""
    leaks = []
    for item_id, item in enumerate(items):
        width = min(len(item), 24)
        distances = {
            start: min_substring_edit_distance(item[start:][:width], f" {text} ")
            for start in range(len(item) - width + 1)
        }
        matches = {
            start: distance
            for start, distance in distances.items()
            if distance < width // 6 and len(item) >= 12
        }
        if matches:
            covered_positions = {
                start + offset for start in matches for offset in range(width)
            }
            leaks.append(
                (item_id, min(matches.values()), len(covered_positions), len(item))
            )
    return leaks


@pytest.mark.parametrize(
    "letters, slice_hits", [("ab", 2**18), ("abcdef", 2**18), ("abc", 20)]
)
def test_benchmark_index_matches_brute_force(monkeypatch, letters, slice_hits):
    monkeypatch.setattr(decontamination, "_SLICE_HITS", slice_hits)
    rng = Random(0)
    items = [
        generate_text(seed, num_words, letters)
        for seed, num_words in enumerate([1, 3, 4, 6, 8])
    ] + ["a" * 30]
    texts = []
    for seed in range(100, 130):
        leak = apply_random_edits(
            rng.choice(items)[rng.randrange(2) :] + " zz",
            rng.randrange(7),
            rng,
            letters,
        )
        padding = generate_text(seed, seed % 3, letters)
        texts.append(" ".join(f"{padding}{leak}{padding}".split()))
    index = decontamination.BenchmarkIndex(
        [(n, item.encode()) for n, item in enumerate(items)], 24, 3, 12
    )
    expected = [find_leaks_brute_force(items, text) for text in texts]
    assert index.leaks([text.encode() for text in texts]) == expected
    assert 5 < sum(map(bool, expected)) < len(texts)


def test_passage_split_across_adjacent_texts_does_not_match():
    item = generate_text(0, 30)[:70].encode()
    assert decontamination.BenchmarkIndex([(0, item)], 60, 4, 30).leaks(
        [item[:35], item[35:]]
    ) == [[], []]


def test_handles_edge_case_rows_with_multi_block_benchmark(
    documents, table, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    first, second, third = (generate_text(seed, 30) for seed in range(3))
    items = [(1, first), (1, first), (2, second), (None, third), (4, None), (5, "one")]
    contaminated_rows = [
        (1, f"{generate_text(5, 30_000)} {first.upper().replace(' ', ',\n')}"),
        *[(2, f"{second} {first}")] * 2,
        (None, third),
        (9007, second),
    ]
    docs = documents([*EDGE_CASE_ROWS, *contaminated_rows])
    leaks = decontamination.find_leaks(docs, table(BENCHMARK.schema, items))
    assert_same_rows(
        decontamination.drop_contaminated(docs, leaks), documents(EDGE_CASE_ROWS)
    )
    expected_matches = [(1, 1, 1), (2, 2, 1), (2, 2, 1), (None, 1, None), (9007, 1, 2)]
    assert_same_rows(
        decontamination.contamination_report(docs, leaks),
        [(doc_id, False, 0, None, None, None) for doc_id, _ in EDGE_CASE_ROWS]
        + [
            (doc_id, True, count, item_id, 0, 1.0)
            for doc_id, count, item_id in expected_matches
        ],
    )


def test_flags_exactly_the_sample_documents_with_ten_word_benchmark_overlap(
    spark, sample_dir, corpus
):
    def get_word_ngrams(text: str) -> set[tuple]:
        return set(zip(*(text.lower().split()[offset:] for offset in range(10))))

    benchmark_ngrams = set().union(
        *(get_word_ngrams(text) for _, text in collect_tuples(corpus.benchmark))
    )
    rows = collect_tuples(corpus.documents.select("doc_id", "text"))
    report = queries.find_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(
        report,
        [
            (doc_id, bool(get_word_ngrams(text) & benchmark_ngrams))
            for doc_id, text in rows
        ],
    )


def test_short_items_are_reported_on_whole_word_matches(
    spark, documents, table, tmp_path
):
    items = [
        (1, "Who wrote Élan?"),
        (1, "Who wrote Élan?"),
        (2, "42"),
        (3, None),
        (4, "?!"),
        (5, "a" * 29),
    ]
    matching_rows = [
        (1, "So: WHO wrote\nélan"),
        *[(2, "42, who wrote Élan? 42")] * 2,
        (3, "a" * 29),
    ]
    clean_rows = [
        (4, "who wrote élans in 1942"),
        (5, "who wrote"),
        (6, "élan ?!"),
        (7, None),
    ]
    documents([*matching_rows, *clean_rows, (8, "b" * 30)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(BENCHMARK.schema, [*items, (6, "b" * 30)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    report = queries.find_contamination(spark, str(tmp_path))
    assert_same_rows(
        report.select("doc_id", "n_items", "n_short_items", "short_item_id"),
        [
            (1, 0, 1, 1),
            *[(2, 0, 2, 1)] * 2,
            (3, 0, 1, 5),
            (8, 1, 0, None),
            *((n, 0, 0, None) for n, _ in clean_rows),
        ],
    )


def test_empty_tables_produce_no_leaks(documents, table):
    non_empty, empty = [(1, generate_text(1, 30))], []
    for docs, items in (non_empty, empty), (empty, non_empty):
        assert (
            decontamination.find_leaks(
                documents(docs), table(BENCHMARK.schema, items)
            ).collect()
            == []
        )
