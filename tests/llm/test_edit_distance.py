from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, length

from streetledger.llm.edit_distance import (
    is_within_edit_distance,
    gram_sketch,
    compute_gram_sketch,
    select_gram_widths,
    passes_gram_filter,
    passes_parity_filter,
    parity_sketch,
    sketch_words,
    gram_filter_mask,
    within_edit_distance_mask,
    within_edit_distance,
)
from tests.llm.samples import edit_distance, apply_random_edits, generate_text
from tests.support.comparing import collect_tuples

short_texts = st.text("ab😀", max_size=12)


@settings(deadline=None, database=None, max_examples=1_000)
@given(short_texts, short_texts)
def test_diagonal_algorithm_matches_reference_edit_distance(text, other):
    distance = edit_distance(text, other)
    assert [
        is_within_edit_distance(text, other, max_edits) for max_edits in range(14)
    ] == [max_edits >= distance for max_edits in range(14)]


def test_edit_distance_is_exact_for_very_long_text():
    text = generate_text(0, 200_000)
    other = f"#{text[:500_000]}#{text[500_001:-1]}"
    assert is_within_edit_distance(text, other, 3) and not is_within_edit_distance(
        text, other, 2
    )


def test_large_thresholds_match_reference_edit_distance():
    rng = Random(0)
    for seed in range(60):
        text = generate_text(seed, 50 + 5 * seed, "ab😀")
        other = apply_random_edits(
            text[rng.randrange(80) :], rng.randrange(90), rng, "ab"
        ) + generate_text(seed, seed % 9)
        distance = edit_distance(text, other)
        assert [
            is_within_edit_distance(text, other, distance + margin)
            for margin in (-1, 0, 1)
        ] == [False, True, True]


def test_vectorized_comparison_matches_reference_edit_distance():
    # The copies are synthetic and deliberately corrupted.
    rng, cases = Random(0), []
    for seed in range(120):
        text = generate_text(
            seed,
            rng.choice([12, 40, 200]),
            rng.choice(["ab😀", "".join(map(chr, range(256, 900)))]),
        )
        other = apply_random_edits(text, rng.randrange(30), rng, "ab")[
            rng.choice([0, 0, 70, 9_999]) :
        ]
        other += generate_text(seed, rng.choice([0, 0, 12]))
        distance = edit_distance(text, other)
        cases += [(text, other, distance + margin) for margin in (-1, 0, 150)]
    assert within_edit_distance_mask(*zip(*cases)).tolist() == [False, True, True] * 120


def test_threshold_is_exact_for_long_text_with_worst_case_ngram_edits():
    # The copy is synthetic and deliberately corrupted.
    text, unrelated = (generate_text(seed, 3_000)[:13_000] for seed in range(2))
    corrupted = "".join(char if pos % 13 != 9 else "#" for pos, char in enumerate(text))
    mask = within_edit_distance_mask(
        [text] * 3, [corrupted, corrupted, unrelated], [1_000, 999, 1_000]
    )
    assert mask.tolist() == [True, False, False]


def test_gram_filter_accepts_worst_case_edits_at_every_width():
    # The copies are synthetic and deliberately corrupted.
    texts = [generate_text(seed, 3 + seed**2, "abcd") for seed in range(60)]
    corrupted = [
        "".join(char if pos % 13 else "#" for pos, char in enumerate(text, 1))
        for text in texts
    ]
    lengths = np.array(list(map(len, texts)))
    for width in select_gram_widths(0, lengths.max()):
        sketches = (
            pa.array([compute_gram_sketch(text.encode(), width) for text in batch])
            for batch in (texts, corrupted)
        )
        assert gram_filter_mask(
            *map(sketch_words, sketches), 2 * lengths, lengths // 13, width
        ).all()


def test_gram_filter_rejects_unrelated_texts_and_accepts_worst_case_edits(table):
    texts = [generate_text(seed, 40 + 20 * seed) for seed in range(100)]
    corrupted = [
        "".join(char if pos % 13 else "#" for pos, char in enumerate(text, 1))
        for text in texts
    ]
    rows = [(*pair, True) for pair in zip(texts, corrupted)] + [
        (*pair, False) for pair in zip(texts, texts[1:])
    ]
    pairs = table({"text": "string", "other": "string", "is_close": "boolean"}, rows)
    sketches = (gram_sketch(col(name)) for name in ("text", "other"))
    text_length = length("text")
    passes_filter = passes_gram_filter(
        *sketches, text_length + length("other"), floor(text_length / 13)
    )
    assert set(collect_tuples(pairs.select("is_close", passes_filter))) == {
        (True, True),
        (False, False),
    }


def test_parity_filter_rejects_unrelated_texts_and_accepts_near_duplicates(table):
    rng = Random(0)
    texts = [generate_text(seed, 20 + seed) for seed in range(200)]
    near_duplicates = [
        (None, ""),
        (None, "abc"),
        ("é", "😀"),
        *((text, apply_random_edits(text, 3, rng)) for text in texts),
    ]
    rows = [(*pair, True) for pair in near_duplicates] + [
        (*pair, False) for pair in zip(texts, texts[1:])
    ]
    pairs = table({"text": "string", "other": "string", "is_close": "boolean"}, rows)
    text, other = col("text"), col("other")
    predicates = passes_parity_filter(
        parity_sketch(text), parity_sketch(other), 3
    ), within_edit_distance(text, other, 3)
    assert set(collect_tuples(pairs.select("is_close", *predicates))) == {
        (True, True, True),
        (False, False, False),
    }
