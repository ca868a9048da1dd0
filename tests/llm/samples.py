"""Synthetic texts and rows for the corpus tests."""

from random import Random

import numpy as np

# Names that the operators use for output or intermediate columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row key lane shard slot pool start length offset size label score fingerprint first identity".split(),
    *"text_digest host path rule verdict decision findings license n_words repeats digest node turns".split(),
    "Score_",
    "a.b",
]

Row = tuple[int | None, str | None]


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of random words. Different seeds produce unrelated texts."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(
    text: str, num_edits: int, rng: Random, alphabet: str = "xyz"
) -> str:
    """Apply random character insertions, deletions and substitutions to a text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        char = rng.choice(alphabet)
        text = text[:pos] + rng.choice([char + text[pos], "", char]) + text[pos + 1 :]
    return text


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance by evaluating the full dynamic programming matrix."""
    col_indices = np.arange(len(b) + 1)
    b_code_points = np.array(list(map(ord, b)), int)
    costs = col_indices
    for row, code_point in enumerate(map(ord, a), 1):
        candidate_costs = np.append(
            row, np.minimum(costs[1:] + 1, costs[:-1] + (b_code_points != code_point))
        )
        costs = np.minimum.accumulate(candidate_costs - col_indices) + col_indices
    return int(costs[-1])


EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "Ünï İß ΟΔΟΣ 漢字 😀 e\u0301 \x00 \x1c \u00a0 <|endoftext|> it's 12,5."),
    (9006, generate_text(9006, 40)),
    (9006, generate_text(9006, 40)),
    (9007, generate_text(9007, 30)),
    (9007, generate_text(9008, 30)),
    (None, generate_text(9009, 30)),
    (None, None),
    (-(2**63), generate_text(9010, 20)),
    (9011, generate_text(9011, 30_000)),
]
