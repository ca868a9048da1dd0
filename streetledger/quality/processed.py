"""Integrity checks for the processed table, and change detection against its previous snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, least, lit, when

from streetledger.operators.counting import count_requests_by_metric
from streetledger.operators.dimensions import area_dimension
from streetledger.operators.joins import with_match_flag
from streetledger.operators.processing import DEDUP_KEYS, derived_status
from streetledger.schemas import CATEGORIES, COMPLETED, OPEN, PROCESSED
from streetledger.sources import tables
from streetledger.sources.warehouse import Warehouse


def star_integrity(
    facts: DataFrame, areas: DataFrame, population: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count the rows and distinct requests that fail each star schema integrity check.

    A request's duplicate rows are counted as its total rows minus those with a unique dedup key, which
    avoids joining the group sizes back to the fact table.
    """
    status = col("status")
    days = col("completion_days")
    flagged = with_match_flag(
        facts, area_dimension(areas, population).select("area_number"), "has_area"
    )
    flagged = with_match_flag(flagged, categories.select(*CATEGORIES), "has_pair")
    dedup_groups = facts.groupBy(DEDUP_KEYS).agg(
        count("*").alias("size"), F.min("sr_number").alias("sr_number")
    )
    check_input = flagged.select(
        "sr_number", status, days, "has_area", "has_pair"
    ).unionByName(
        dedup_groups.filter(col("size") == 1).select(
            "sr_number", lit(True).alias("is_alone")
        ),
        allowMissingColumns=True,
    )
    row_count = count(status)
    checks = {
        "area_not_in_dimension": count_if(~col("has_area")),
        "pair_not_in_catalogue": count_if(~col("has_pair")),
        "status_mismatch": count_if(status != derived_status(days)),
        "negative_completion": count_if(days < 0),
        "open_and_completed": when(
            bool_or(status == OPEN) & bool_or(status == COMPLETED), row_count
        ),
        "repeated_group": row_count - count("is_alone"),
    }
    return (
        count_requests_by_metric(check_input, checks)
        .drop("number")
        .toDF("check_name", "failing_rows", "failing_requests")
    )


def changed_requests(
    before: DataFrame, after: DataFrame, shared: DataFrame
) -> DataFrame:
    """Return the requests that differ between two snapshots, with the change type. Ignores ``open_days``.

    ``shared`` holds additional rows that are known to be in both snapshots and match no row of ``before``
    or ``after``. They are counted but not compared, so their full rows are never shuffled.
    """
    compare_cols = [name for name in PROCESSED if name != "open_days"]
    count_cols = ["rows_before", "rows_after"]

    def with_row_counts(df: DataFrame, *weights: int) -> DataFrame:
        return df.withColumns(
            {name: lit(weight) for name, weight in zip(count_cols, weights)}
        )

    def is_completed(count_col: str) -> Column:
        return bool_or((col(count_col) > 0) & (col("status") == COMPLETED))

    count_aggs = [F.sum(name).alias(name) for name in count_cols]
    distinct_rows = (
        with_row_counts(before, 1, 0)
        .unionByName(with_row_counts(after, 0, 1))
        .groupBy(compare_cols)
        .agg(*count_aggs)
    )
    requests = (
        distinct_rows.unionByName(with_row_counts(shared, 1, 1).drop("open_days"))
        .groupBy("sr_number")
        .agg(
            *count_aggs,
            bool_or(least(*count_cols) == 0).alias("differs"),
            is_completed("rows_before").alias("was_completed"),
            is_completed("rows_after").alias("is_completed"),
        )
    )
    change_kind = (
        when(col("rows_before") == 0, "added")
        .when(col("rows_after") == 0, "removed")
        .when(col("is_completed") & ~col("was_completed"), "completed")
        .when(col("was_completed") & ~col("is_completed"), "reopened")
        .otherwise("changed")
    )
    return requests.filter("differs").select(
        "sr_number", change_kind.alias("change_kind"), *count_cols
    )


def changes_since_backup(warehouse: Warehouse) -> DataFrame:
    """Diff the warehouse's processed table against its backup using ``changed_requests``."""
    processed = warehouse[tables.PROCESSED]
    backup = warehouse[tables.BACKUP]
    changed_months = backup.months_changed_in(processed)
    shared = processed.read(processed.months() - changed_months)
    return changed_requests(
        backup.read(changed_months), processed.read(changed_months), shared
    )
