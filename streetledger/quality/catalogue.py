"""Consistency checks between requests and the manually maintained catalogue of types and categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    lower,
    struct,
    trim,
    try_divide,
    when,
)

from streetledger.operators.counting import count_distinct_requests
from streetledger.operators.history import filter_uncatalogued_types
from streetledger.operators.joins import broadcast_if_small
from streetledger.schemas import CATEGORIES


def uncatalogued_types(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Report the uncatalogued types that staging drops, with any catalogue match after trimming and lowercasing."""
    normalized_type = lower(trim("sr_type"))
    unmatched = (
        filter_uncatalogued_types(raw, categories)
        .groupBy("sr_type")
        .agg(
            count("*").alias("row_count"),
            count_distinct_requests(),
            F.min("created_date").cast("date").alias("first_day"),
            F.max("created_date").cast("date").alias("last_day"),
        )
    )
    type_lookup = categories.groupBy(normalized_type.alias("spelling")).agg(
        F.min("sr_type").alias("near_match")
    )
    return (
        unmatched.withColumn("spelling", normalized_type)
        .join(type_lookup, "spelling", "left")
        .drop("spelling")
    )


def category_fanout(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the fan-out of the category join (joined rows per unique request) for each catalogued type."""
    catalogue_counts = (
        categories.dropna(subset="sr_type")
        .groupBy("sr_type")
        .agg(
            count("*").alias("catalogue_rows"),
            count_distinct(struct("sr_category", "sr_subcategory")).alias("pair_count"),
        )
    )
    matched = raw.join(broadcast_if_small(categories), "sr_type", "left_semi")
    request_counts = matched.groupBy("sr_type").agg(
        count("*").alias("raw_rows"), count_distinct_requests()
    )
    return (
        catalogue_counts.join(request_counts, "sr_type", "left")
        .fillna(0)
        .withColumn("joined_rows", col("raw_rows") * col("catalogue_rows"))
        .withColumn("inflation", try_divide("joined_rows", "request_count"))
    )


def _changed_types(current: DataFrame, revised: DataFrame) -> DataFrame:
    combined = current.withColumn("is_revised", lit(False)).unionByName(
        revised.withColumn("is_revised", lit(True))
    )
    is_revised = col("is_revised")
    was_listed = col("was_listed")
    is_listed = col("is_listed")
    category_pairs = (
        combined.dropna(subset="sr_type")
        .groupBy(*CATEGORIES)
        .agg(
            bool_or(~is_revised).alias("was_listed"),
            bool_or(is_revised).alias("is_listed"),
        )
    )
    change_kind = (
        when(~bool_or(was_listed), "added")
        .when(~bool_or(is_listed), "dropped")
        .otherwise("moved")
    )
    type_changes = category_pairs.groupBy("sr_type").agg(
        change_kind.alias("change_kind"),
        count_if(~was_listed).alias("pairs_added"),
        count_if(~is_listed).alias("pairs_removed"),
    )
    return type_changes.filter(greatest("pairs_added", "pairs_removed") > 0)


def revision_impact(
    current: DataFrame, revised: DataFrame, history: DataFrame, raw: DataFrame
) -> DataFrame:
    """Report the types a revised catalogue adds, drops or recategorizes, with history and batch request counts."""
    impact = changed_types = _changed_types(current, revised)
    for count_col, df in {"history_requests": history, "batch_requests": raw}.items():
        affected = df.join(broadcast_if_small(changed_types), "sr_type", "left_semi")
        impact = impact.join(
            affected.groupBy("sr_type").agg(count_distinct_requests(count_col)),
            "sr_type",
            "left",
        )
    return impact.fillna(0)
