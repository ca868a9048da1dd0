"""Column profiling and row-level validation for the raw batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dayofweek,
    explode,
    hour,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    month,
    struct,
    when,
)

from streetledger.operators.joins import with_match_flag
from streetledger.schemas import CANCELED, CLOSED, COMPLETED, OPEN, RAW

# Every raw value casts losslessly to one of these types. Comparing typed values is cheaper than comparing strings.
_VALUE_SLOTS = ["string", "bigint", "double", "timestamp_ntz"]


def _value_struct(name: str, value: Column) -> Column:
    value_type = "bigint" if RAW[name] == "int" else RAW[name]
    typed_fields = [
        (value if dtype == value_type else lit(None)).cast(dtype).alias(dtype)
        for dtype in _VALUE_SLOTS
    ]
    return struct(
        lit(list(RAW).index(name)).alias("index"),
        value.isNull().alias("is_null"),
        *typed_fields
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute each column's exact null count, distinct count, top value frequency and max length in one scan."""
    unpivoted = raw.select(
        inline(array(*(_value_struct(name, col(name)) for name in RAW)))
    )
    value_counts = unpivoted.groupBy(unpivoted.columns).agg(count("*").alias("rows"))
    is_null = col("is_null")
    profiles = value_counts.groupBy("index").agg(
        F.sum(when(is_null, col("rows"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(when(~is_null, col("rows"))).alias("top_count"),
        F.max(length("string")).alias("max_length"),
    )
    column_names = raw.sparkSession.tvf.posexplode(lit(list(RAW))).toDF(
        "index", "column_name"
    )
    count_cols = ["null_count", "distinct_count", "top_count"]
    return (
        column_names.join(profiles, "index", "left").drop("index").fillna(0, count_cols)
    )


def validate_requests(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Count the failing rows per request and violated validation rule."""
    status = col("status")
    created = col("created_date")
    closed = col("closed_date")
    rules = {
        "closed_before_created": closed < created,
        "completed_without_closing": (status == COMPLETED) & closed.isNull(),
        "open_with_closing": (status == OPEN) & closed.isNotNull(),
        "unknown_status": status.isNull()
        | ~status.isin(OPEN, COMPLETED, CANCELED, CLOSED),
        "half_coordinates": isnull("latitude") != isnull("longitude"),
        "zero_coordinates": (col("latitude") == 0) & (col("longitude") == 0),
        "unknown_area": isnotnull("community_area") & ~col("is_known_area"),
        "clock_mismatch": (col("created_hour") != hour(created))
        | (col("created_month") != month(created))
        | (col("created_day_of_week") != dayofweek(created)),
    }
    flagged = with_match_flag(
        raw, areas.select(col("area_numbe").alias("community_area")), "is_known_area"
    )
    violated_rule = explode(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    violations = flagged.select("sr_number", violated_rule.alias("rule_name")).dropna(
        subset="rule_name"
    )
    return violations.groupBy("sr_number", "rule_name").agg(
        count("*").alias("row_count")
    )
