import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from streetledger.llm import arrays
from streetledger.llm.texts import fold

quick_settings = settings(deadline=None, database=None, max_examples=60)
small_int_lists = st.lists(st.integers(0, 9), max_size=30)


@quick_settings
@given(small_int_lists, st.integers(1, 14))
def test_rolling_hashes_match_polynomial_hash_of_each_window(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    expected = [
        sum(value * int(arrays.GOLDEN) ** n for n, value in enumerate(window[::-1]))
        % 2**64
        for window in windows
    ]
    assert (
        arrays.rolling_hashes(np.array(values, np.uint32), width).tolist() == expected
    )


@quick_settings
@given(small_int_lists, st.integers(1, 20))
def test_batch_slices_cover_input_and_only_single_items_exceed_size_limit(
    sizes, size_limit
):
    batches = [
        sizes[batch_slice]
        for batch_slice in arrays.iter_batch_slices(np.array(sizes, int), size_limit)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch) <= size_limit or len(batch) == 1 for batch in batches)


@quick_settings
@given(small_int_lists, small_int_lists)
def test_key_set_finds_exactly_its_keys(keys, values):
    keys = sorted(set(keys))
    value_indices, key_indices = arrays.KeySet(np.array(keys, np.uint64)).find(
        np.array(values, np.uint64)
    )
    assert list(zip(value_indices, key_indices)) == [
        (n, keys.index(value)) for n, value in enumerate(values) if value in keys
    ]


@quick_settings
@given(st.lists(st.text(max_size=12), max_size=5))
def test_fold_normalizes_texts_to_lowercase_space_delimited_words(texts):
    code_points, offsets = fold([text.encode() for text in texts], np.strings.isalpha)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        words = "".join(char if char.isalpha() else " " for char in text.lower()).split(
            " "
        )
        assert (
            "".join(map(chr, code_points[start:end]))
            == "".join(f" {word}" for word in words if word) + " "
        )
