from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from streetledger.llm.tables import Corpus
from tests.llm.samples import CONFLICTING_COLUMN_NAMES


@pytest.fixture
def table(frame) -> Callable[..., DataFrame]:
    """Build a DataFrame from a schema and tuples, with extra columns likely to cause name collisions."""

    def build_df(schema: dict[str, str], rows: Iterable[tuple]) -> DataFrame:
        df = frame(schema, *(dict(zip(schema, row)) for row in rows))
        return df.select(
            "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
        ).repartition(2)

    return build_df


@pytest.fixture
def documents(table) -> Callable[..., DataFrame]:
    """Build a documents DataFrame from tuples of id, text and optional language."""
    return lambda rows: table(
        {"doc_id": "bigint", "text": "string", "lang": "string"}, rows
    )


@pytest.fixture
def corpus(spark, sample_dir) -> Corpus:
    return Corpus(spark, sample_dir)
