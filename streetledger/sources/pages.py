"""Parse records from landed responses of the paginated API."""

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    forall,
    from_json,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from streetledger.functions.dates import start_of_day
from streetledger.functions.geo import COORDINATE_COLUMNS
from streetledger.functions.parsing import pushdown_barrier, parse_value
from streetledger.schemas import PAGES, RAW, to_ddl

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_BARE_COORDINATE = (
    r'(itude"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
)


def _quote_bare_coordinates(body: Column) -> Column:
    """Quote numeric coordinates; the JSON reader would otherwise reformat 0.0001 as 1.0E-4."""
    return regexp_replace(body, _BARE_COORDINATE, '$1"$2"')


def with_records(pages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a ``records`` array with the given fields, as strings, of each object in a page's body.

    ``records`` is null unless the body is one complete JSON array of objects. Spark's reader also
    accepts a single object as an array and ignores content after the first value. To detect both cases,
    the body is parsed as the first of exactly two elements, the second being a unique sentinel.
    """
    body = col("body")
    if set(fields) & set(COORDINATE_COLUMNS):
        body = _quote_bare_coordinates(body)
    sentinel = uuid4().hex
    wrapped_body = concat(
        lit('{"parts":['), body, lit(f',[{{"{fields[0]}":"{sentinel}"}}]]}}')
    )
    schema = f"parts array<array<struct<{to_ddl(dict.fromkeys(fields, 'string'))}>>>, damaged string"
    parsed_df = pages_df.withColumn(
        "frame", pushdown_barrier(from_json(wrapped_body, schema, _STRICT_JSON))
    ).select("*", "frame.*")
    records = get("parts", 0)
    trailer = get("parts", 1)
    is_single_value = (array_size("parts") == 2) & (
        get(trailer, 0)[fields[0]] == sentinel
    )
    is_valid = isnull("damaged") & is_single_value & forall(records, isnotnull)
    return parsed_df.select(*pages_df.columns, when(is_valid, records).alias("records"))


def parse_pages(pages_df: DataFrame, start_date: date) -> DataFrame:
    """Parse each body once, into one row per record or a single row holding the ``rejected`` page.

    Only records created on or after the start date are kept. Empty and unparseable values become null.
    """
    reason = when(isnull("body"), "timeout").otherwise("unreadable")
    rejected = when(isnull("records"), struct(*PAGES, reason.alias("reason")))
    exploded_df = (
        with_records(pages_df, list(RAW))
        .withColumn("rejected", rejected)
        .select("rejected", inline_outer("records"))
    )
    typed_df = exploded_df.withColumns(
        {name: parse_value(col(name), dtype) for name, dtype in RAW.items()}
    )
    return typed_df.filter(
        isnotnull("rejected") | (col("created_date") >= start_of_day(start_date))
    )


def page_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the typed records from parsed pages, without deduplicating refetched records."""
    return parsed_df.filter(isnull("rejected")).select(*RAW)


def unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages that timed out or are malformed, with the rejection ``reason``."""
    return parsed_df.filter(isnotnull("rejected")).select("rejected.*")
