"""Line-level parsing and validation of landed CSV files.

The input is one row per line: ``file_name``, ``line_no`` and ``line``. Each ``check_`` function keeps
these columns and adds the parsed values, a rejection ``reason`` for invalid lines, and the
``column_name`` that failed validation. Headers and empty lines are skipped.
"""

import csv
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    struct,
    when,
)

from streetledger.functions.parsing import pushdown_barrier, parse_value
from streetledger.schemas import AREAS, CATEGORIES, LINES, RAW, Schema, to_ddl

CATEGORY_FILE = "categories.csv"
AREA_FILE = "areas.csv"

REQUIRED_REQUEST_COLUMNS = ["sr_number", "created_date"]

# Just below the field limit of Spark's CSV parser. A line over that limit fails the whole job.
_MAX_FIELDS = 20_000
_QUOTED_FIELD = r'(?<=^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)'


def _is_safe_to_parse(line: Column) -> Column:
    delimiter_count = regexp_count(regexp_replace(line, _QUOTED_FIELD, ""), lit(","))
    return (octet_length(line) < _MAX_FIELDS) | (delimiter_count < _MAX_FIELDS)


def split_lines(lines: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Parse lines into string columns (null if empty) and a ``fits`` flag for whether the field count matches."""
    schema = to_ddl(dict.fromkeys([*column_names, "unsplit"], "string"))
    line = col("line")
    is_safe = _is_safe_to_parse(line)
    fields = from_csv(
        when(is_safe, line),
        schema,
        {"escape": '"', "columnNameOfCorruptRecord": "unsplit"},
    )
    data_lines = lines.filter((col("line_no") != 1) & (line != ""))
    parsed = data_lines.withColumn("fields", pushdown_barrier(fields)).select(
        *LINES, "fields.*"
    )
    return parsed.withColumn("fits", is_safe & isnull("unsplit")).drop("unsplit")


def _first_invalid_column(conditions: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(invalid, name) for name, invalid in conditions.items()),
        lit(None).cast("string"),
    )


def check_fields(
    fields: DataFrame, schema: Schema, required: Iterable[str] = ()
) -> DataFrame:
    """Validate the field count, required values and data types of lines parsed by ``split_lines``."""
    typed_columns = [name for name, dtype in schema.items() if dtype != "string"]
    parsed = struct(
        [parse_value(col(name), schema[name]).alias(name) for name in typed_columns]
    )
    values = {name: col(f"read.{name}") for name in typed_columns}
    first_missing = _first_invalid_column({name: isnull(name) for name in required})
    first_invalid = _first_invalid_column(
        {name: isnotnull(name) & value.isNull() for name, value in values.items()}
    )
    reason = (
        when(~col("fits"), "field_count")
        .when(first_missing.isNotNull(), "missing_value")
        .when(first_invalid.isNotNull(), "bad_value")
    )
    column_name = when(col("fits"), coalesce(first_missing, first_invalid))
    error_columns = {"reason": reason, "column_name": column_name}
    return (
        fields.withColumn("read", pushdown_barrier(parsed))
        .withColumns(values | error_columns)
        .drop("fits", "read")
    )


def check_request_lines(lines: DataFrame) -> DataFrame:
    """Validate 19-field request lines, requiring ``sr_number`` and ``created_date``."""
    return check_fields(split_lines(lines, RAW), RAW, REQUIRED_REQUEST_COLUMNS)


def check_category_lines(lookup_lines: DataFrame) -> DataFrame:
    """Validate the category file as three positional string fields, ignoring its header."""
    return check_fields(
        split_lines(lookup_lines.filter(col("file_name") == CATEGORY_FILE), CATEGORIES),
        CATEGORIES,
    )


def check_area_lines(lookup_lines: DataFrame) -> DataFrame:
    """Validate the area file, using its header to locate the area number and name columns.

    If either is missing from the header, every line is rejected as ``bad_header``.
    """
    lines = lookup_lines.filter(col("file_name") == AREA_FILE)
    first_line = lines.filter(col("line_no") == 1).first()
    header = next(csv.reader([first_line.line])) if first_line else []
    positions = {
        header.index(name.upper()): name for name in AREAS if name.upper() in header
    }
    if len(positions) < len(AREAS):
        error_columns = {
            "reason": lit("bad_header"),
            "column_name": lit(None).cast("string"),
        }
        return check_fields(split_lines(lines, AREAS), AREAS).withColumns(error_columns)
    column_names = [
        positions.get(position, f"ignored_{position}")
        for position in range(len(header))
    ]
    return check_fields(
        split_lines(lines, column_names), AREAS, required=["area_numbe"]
    )


def accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated.filter(col("reason").isNull())


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return validated.filter(col("reason").isNotNull())
