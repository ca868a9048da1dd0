"""Title case and address normalisation."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    trim,
    upper,
    when,
)

# Punctuation that marks a word boundary. Apostrophes and digits are not separators.
WORD_SEPARATORS = r'[](){}/|\<>!?@"^#$&~_,.:;*%+-'


def _capitalise_words(text: Column, separators: str) -> Column:
    """Capitalise each word delimited by ``separators``, given as the body of a regex character class."""

    def capitalise(word: Column) -> Column:
        return concat(upper(left(word, lit(1))), lower(substr(word, lit(2))))

    words = regexp_extract_all(
        text, lit(f"[^{separators}]+[{separators}]*|[{separators}]+"), 0
    )
    return array_join(transform(words, capitalise), "")


def title_case_words(text: Column) -> Column:
    """Title-case text with whitespace and punctuation as word boundaries: ``O'HARA-63RD`` becomes ``O'hara-63rd``.

    Spark's built-in ``initcap`` only treats spaces as word boundaries.
    """
    return _capitalise_words(text, r"\p{IsWhite_Space}" + re.escape(WORD_SEPARATORS))


def title_case_letters(text: Column) -> Column:
    """Title-case text with any non-letter as a word boundary: ``O'HARA-63RD`` becomes ``O'Hara-63Rd``."""
    return _capitalise_words(text, r"\P{L}")


def normal_address(text: Column) -> Column:
    """Uppercase and trim an address and collapse repeated spaces. Return null if the result is empty."""
    single_spaced = when(
        text.contains("  "), regexp_replace(text, " +", " ")
    ).otherwise(text)
    return when(trim(text) != "", upper(trim(single_spaced)))
