"""Parse request files by header, tolerating reordered, added or missing columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    trim,
    when,
)

from streetledger.functions.parsing import pushdown_barrier
from streetledger.operators.skew import skew_join
from streetledger.schemas import LINES, RAW
from streetledger.sources.csv_lines import REQUIRED_REQUEST_COLUMNS, check_fields

# Spark's CSV parser needs the field count in advance, but here it varies by file.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def _split_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def describe_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's request column positions, missing and added columns, and rejection reason (``refusal``).

    Header matching ignores case and surrounding spaces. ``positions`` are 1-based, with 0 for a missing column.
    """
    headers_df = lines_df.groupBy("file_name").agg(
        F.max(when(col("line_no") == 1, col("line"))).alias("header")
    )
    parsed_df = headers_df.withColumn(
        "names",
        transform(_split_fields(col("header")), lambda f: lower(trim(_unquote(f)))),
    )
    expected_names = lit(list(RAW))
    header_names = col("names")
    matched_names = F.filter(
        header_names, lambda name: array_contains(expected_names, name)
    )
    rejection_reason = (
        when(isnull("header"), "no_header")
        .when(
            size(array_except(lit(REQUIRED_REQUEST_COLUMNS), header_names)) > 0,
            "missing_column",
        )
        .when(
            size(array_distinct(matched_names)) < size(matched_names), "repeated_column"
        )
    )
    return parsed_df.select(
        "file_name",
        array_size(header_names).alias("field_count"),
        transform(
            expected_names, lambda name: array_position(header_names, name).cast("int")
        ).alias("positions"),
        array_except(expected_names, header_names).alias("missing_columns"),
        array_except(header_names, expected_names).alias("added_columns"),
        rejection_reason.alias("refusal"),
    )


def check_lines_by_header(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Like ``check_request_lines``, but using each file's header. Every line of a rejected file is rejected."""
    is_data = (col("line_no") != 1) & (col("line") != "")
    joined_df = skew_join(lines_df, files_df, ["file_name"], by="line_no").filter(
        is_data | isnotnull("refusal")
    )
    raw_values = (
        _unquote(get("fields", col("positions")[index] - 1))
        for index in range(len(RAW))
    )
    fields_df = joined_df.withColumn(
        "fields", pushdown_barrier(_split_fields(col("line")))
    ).select(
        *LINES,
        "refusal",
        (size("fields") == col("field_count")).alias("fits"),
        *(nullif(value, lit("")).alias(name) for name, value in zip(RAW, raw_values)),
    )
    invalid_column = when(isnull("refusal"), col("column_name"))
    error_columns = {
        "reason": coalesce("refusal", "reason"),
        "column_name": invalid_column,
    }
    return (
        check_fields(fields_df, RAW, REQUIRED_REQUEST_COLUMNS)
        .withColumns(error_columns)
        .drop("refusal")
    )
