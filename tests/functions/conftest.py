from collections.abc import Callable

import pytest
from pyspark.sql.functions import col

from tests.support.comparing import collect_tuples


@pytest.fixture
def evaluate(frame) -> Callable:
    """Apply a column function to values of the given data type and return a dict from input to result."""

    def apply(function: Callable, data_type: str, values) -> dict:
        result_df = frame(
            {"value": data_type}, *({"value": value} for value in values)
        ).select(function(col("value")))
        return {
            value: result for value, (result,) in zip(values, collect_tuples(result_df))
        }

    return apply
