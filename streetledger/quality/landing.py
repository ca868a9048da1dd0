"""Pre-load data quality checks for landed pages and CSV files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    sequence,
    struct,
    try_add,
    when,
)

from streetledger.functions.parsing import DECIMAL_PATTERN, INTEGER, parse_value
from streetledger.schemas import RAW
from streetledger.sources.csv_lines import split_lines
from streetledger.sources.pages import with_records
from streetledger.sources.scratch import Materializer, materialize

_PAGE_KEYS = ["extract_id", "page_offset"]


def _summarise_offsets(pages: DataFrame) -> DataFrame:
    """Aggregate attempts by extract and offset, with the ``page`` and ``size`` of the latest parseable response."""
    is_parsed = col("records").isNotNull()
    response = struct(
        "attempt", "page_id", "page_limit", col("records.sr_number").alias("numbers")
    )
    offsets = (
        with_records(pages, ["sr_number"])
        .groupBy(_PAGE_KEYS)
        .agg(
            count("*").alias("attempts"),
            count_if(isnull("body")).alias("timeouts"),
            count_if(isnotnull("body") & ~is_parsed).alias("unreadable"),
            F.max("attempt").alias("last_attempt"),
            F.max("page_limit").alias("largest_limit"),
            F.max(when(is_parsed, response)).alias("page"),
        )
    )
    return offsets.withColumn("size", array_size("page.numbers"))


def _expected_next_pages(offsets: DataFrame) -> DataFrame:
    """Return the key of the page expected after each non-empty page."""
    next_offset = try_add("page_offset", "page.page_limit").alias("page_offset")
    return offsets.filter(col("size") > 0).select("extract_id", next_offset)


def audit_extracts(
    pages: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Report failed attempts, page and record counts, and completeness for each paginated extract.

    An extract is complete if it starts at offset 0, every non-empty page has a next page, and it ends with an
    empty page.
    """
    offsets = materializer(_summarise_offsets(pages))
    size = col("size")
    totals = offsets.groupBy("extract_id").agg(
        *(F.sum(name).alias(name) for name in ("attempts", "timeouts", "unreadable")),
        count(size).alias("page_count"),
        F.sum(size).alias("record_count"),
        (
            bool_or(size.isNotNull() & (col("page_offset") == 0))
            & (count_if(size == 0) > 0)
        ).alias("has_ends"),
    )
    sr_numbers = offsets.select(
        "extract_id", explode("page.numbers").alias("sr_number")
    )
    request_counts = sr_numbers.groupBy("extract_id").agg(
        count_distinct("sr_number").alias("request_count")
    )
    missing = _expected_next_pages(offsets).join(
        offsets.filter(size.isNotNull()), _PAGE_KEYS, "left_anti"
    )
    gap_counts = missing.groupBy("extract_id").agg(count("*").alias("gaps"))
    return (
        totals.join(request_counts, "extract_id", "left")
        .join(gap_counts, "extract_id", "left")
        .withColumn("is_complete", col("has_ends") & isnull("gaps"))
        .drop("has_ends", "gaps")
        .fillna(0)
    )


def incomplete_extracts(
    pages: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return the ``extract_id`` of each extract that ``audit_extracts`` reports as incomplete."""
    return (
        audit_extracts(pages, materializer)
        .filter(~col("is_complete").eqNullSafe(True))
        .select("extract_id")
    )


def _skipped_pages(offsets: DataFrame) -> DataFrame:
    """Return the keys of pages implied by gaps in the requested offsets, ignoring gaps right after an empty page."""
    offset_window = Window.partitionBy("extract_id").orderBy("page_offset")
    limit = coalesce("page.page_limit", "largest_limit")
    candidate_gaps = offsets.withColumns(
        {
            "start": lag(try_add("page_offset", limit), default=0).over(offset_window),
            "step": coalesce(lag(limit).over(offset_window), limit),
            "is_past_end": lag("size").over(offset_window).eqNullSafe(0),
        }
    )
    gaps = candidate_gaps.filter("start < page_offset AND step > 0 AND NOT is_past_end")
    skipped_offset = explode(sequence("start", col("page_offset") - 1, "step"))
    return gaps.select("extract_id", skipped_offset.alias("page_offset"))


def missing_pages(pages: DataFrame, max_attempts: int) -> DataFrame:
    """Return the requested or expected pages that have no parseable response, with the failure reason.

    ``wait_seconds`` is the exponential backoff before the next retry. It doubles with each failure and is null
    once ``max_attempts`` is reached, at which point manual intervention is required.
    """
    offsets = materialize(_summarise_offsets(pages))
    requested_or_first = offsets.select(
        "extract_id", explode(array("page_offset", lit(0))).alias("page_offset")
    )
    expected = (
        requested_or_first.union(_expected_next_pages(offsets))
        .union(_skipped_pages(offsets))
        .distinct()
    )
    missing = (
        expected.join(offsets, _PAGE_KEYS, "left")
        .filter(isnull("size"))
        .fillna(0, "last_attempt")
    )
    last_attempt = col("last_attempt")
    reason = when(col("unreadable") > 0, "unreadable").when(
        col("timeouts") > 0, "timeout"
    )
    backoff = when(last_attempt < max_attempts, F.pow(2, last_attempt - 1).cast("int"))
    return missing.select(
        *_PAGE_KEYS,
        reason.otherwise("never_landed").alias("reason"),
        last_attempt,
        backoff.alias("wait_seconds"),
    )


def detect_column_types(lines: DataFrame, required_percent: int = 95) -> DataFrame:
    """Count the values matching each data type per column position in the request files, and infer the column type."""
    value = col("value")
    type_checks = {
        "integer": value.rlike(INTEGER),
        "decimal": value.rlike(DECIMAL_PATTERN),
        "timestamp": parse_value(value, "timestamp_ntz").isNotNull(),
    }
    values = (
        split_lines(lines, RAW)
        .filter("fits")
        .select(posexplode(array(*RAW)).alias("index", "value"))
    )
    all_positions = lines.sparkSession.range(len(RAW), numPartitions=1).select(
        col("id").cast("int").alias("index")
    )
    counts = (
        values.unionByName(all_positions, allowMissingColumns=True)
        .groupBy((col("index") + 1).alias("column_no"))
        .agg(
            count(value).alias("filled_values"),
            *(
                count_if(check).alias(f"{data_type}_values")
                for data_type, check in type_checks.items()
            ),
        )
    )
    non_null_count = col("filled_values")
    candidate_types = [
        when(
            (non_null_count > 0)
            & (col(f"{data_type}_values") * 100 >= non_null_count * required_percent),
            data_type,
        )
        for data_type in type_checks
    ]
    return counts.withColumn("detected_type", coalesce(*candidate_types, lit("text")))
