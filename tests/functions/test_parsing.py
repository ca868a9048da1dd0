from datetime import datetime

import pytest

from streetledger.functions.parsing import parse_value

VALID_INPUTS = {
    "string": {" a ": " a ", "null": "null"},
    "int": {"007": 7, "-2147483648": -(2**31)},
    "bigint": {"2147483648": 2**31},
    "double": {"44": 44.0, "-0.0001": -0.0001},
    "timestamp_ntz": {
        "2024-02-29T02:30:00": datetime(2024, 2, 29, 2, 30),
        "2025-03-09T02:30:00.123456789": datetime(2025, 3, 9, 2, 30, 0, 123_456),
    },
}

# Synthetic malformed values.
INVALID_INPUTS = {
    "string": [],
    "int": ["2147483648", " 1", "1\n", "+1", "1.0", "١"],
    "bigint": ["9223372036854775808", "-"],
    "double": ["NaN", "Infinity", "1e3", ".5", "5.", "1d", "9" * 400],
    "timestamp_ntz": [
        "2025-02-29T00:00:00",
        "2025-03-04",
        "2025-03-04 10:00:00",
        "2025-03-04T24:00:00",
        "2025-03-04T10:00:60",
        "2025-03-04T10:00:00Z",
        "2025-03-04T10:00:00.",
        "0000-01-01T00:00:00",
    ],
}


@pytest.mark.parametrize("kind", VALID_INPUTS)
def test_parses_only_well_formed_values(evaluate, kind):
    expected = VALID_INPUTS[kind] | dict.fromkeys([*INVALID_INPUTS[kind], "", None])
    assert (
        evaluate(lambda text: parse_value(text, kind), "string", expected) == expected
    )
