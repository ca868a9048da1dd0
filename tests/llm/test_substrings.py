import math
import re
from random import Random

import pytest

from streetledger.llm import queries, substrings
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support.comparing import (
    assert_matches_specification,
    assert_same_rows,
    collect_tuples,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_substrings_brute_force(rows, width: int) -> list[tuple]:
    def enumerate_ngrams(text: str | None):
        return enumerate(zip(*(split_words(text)[offset:] for offset in range(width))))

    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, text) for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, _, text in ranked:
        for _, ngram in enumerate_ngrams(text):
            min_rank_by_ngram[ngram] = min(rank, min_rank_by_ngram.get(ngram, rank))
    results = []
    for rank, doc_id, text in ranked:
        removed_positions = {
            start + n
            for start, ngram in enumerate_ngrams(text)
            if min_rank_by_ngram[ngram] < rank
            for n in range(width)
        }
        words = split_words(text)
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for n, word in enumerate(words) if n not in removed_positions],
            )
        )
    return results


def test_repeated_passages_in_sample_corpus_match_specification(spark, sample_dir):
    assert_matches_specification(
        queries.measure_repeated_passages(spark, sample_dir),
        "measure_repeated_passages",
        sample_dir,
    )


@pytest.mark.parametrize("width", [1, 6, 13])
def test_duplicate_substrings_match_brute_force_across_lengths_and_alignments(
    documents, monkeypatch, width
):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 30_000)
    rng = Random(width)
    source_words = generate_text(0, 150).split()
    rows = [
        *EDGE_CASE_ROWS,
        (None, EDGE_CASE_ROWS[5][1]),
        (9012, EDGE_CASE_ROWS[-1][1][-200:]),
        (9013, "la " * 40),
        (9014, "la " * 13),
    ]
    for doc_id in rng.sample(range(-100, 100), 120):
        start = rng.randrange(len(source_words))
        passage = " ".join(
            source_words[start : start + rng.randint(width - 1, width + 3)]
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 200, doc_id % 9)}\n{passage}\t{generate_text(doc_id + 400, doc_id % 4)}",
            )
        )
    rows += [(doc_id, " ".join(rng.choices("ab", k=40))) for doc_id in range(200, 240)]
    results = collect_tuples(
        substrings.find_duplicate_substrings(documents(rows), width).drop("repeats")
    )
    actual = [(*counts, split_words(text)) for *counts, text in results]
    assert sorted(actual, key=repr) == sorted(
        deduplicate_substrings_brute_force(rows, width), key=repr
    )


def test_duplicate_spans_are_maximal_and_reference_first_source(documents):
    rows = [(1, "a b c d"), (2, "d e f"), (3, "x a b c d e f y b c d")]
    spans_by_doc = dict(
        collect_tuples(
            substrings.find_duplicate_substrings(documents(rows), 3).select(
                "doc_id", "repeats"
            )
        )
    )
    assert spans_by_doc[3] == [
        {"start": 1, "length": 6, "source_id": 1},
        {"start": 8, "length": 3, "source_id": 1},
    ]


def test_removal_preserves_whitespace_and_other_columns_and_drops_only_emptied_documents(
    documents,
):
    unchanged_rows = [(1, " a  b c\n"), (6, None), (7, ""), (8, "  ")]
    rows = [
        *unchanged_rows,
        (2, "a b\tc"),
        (3, "x  y a b c z\n"),
        (4, " x\na b c w"),
        (5, "a b c é a b c\n"),
    ]
    expected = [*unchanged_rows, (3, "x  y z\n"), (4, " x\nw"), (5, "é")]
    assert_same_rows(
        substrings.remove_duplicate_substrings(documents(rows), 3), documents(expected)
    )


def test_texts_are_shuffled_once(corpus):
    duplicates_df = substrings.find_duplicate_substrings(corpus.documents)
    duplicates_df.collect()
    final_plan = (
        duplicates_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_empty_input_returns_no_rows(documents):
    assert substrings.find_duplicate_substrings(documents([])).collect() == []
