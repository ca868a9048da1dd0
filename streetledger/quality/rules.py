"""Audits of how the cleaning and processing rules affect a batch."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from streetledger.functions.dates import elapsed_seconds, month_start, seconds_to_days
from streetledger.functions.geo import has_any_coordinate
from streetledger.operators import processing
from streetledger.operators.cleaning import (
    EXCLUDED_TYPE,
    is_open_or_completed,
    passes_live_filters,
    stage,
    stage_calendar,
)
from streetledger.operators.counting import (
    count_distinct_requests,
    count_requests_by_metric,
)
from streetledger.operators.history import get_cutoff_date, is_before_cutoff
from streetledger.operators.joins import broadcast_if_small, with_match_flag
from streetledger.operators.skew import skew_join


def _removal_rules() -> dict[str, Column]:
    """Return the staging removal conditions in order. They expect raw rows with an ``is_listed`` type flag."""
    return {
        "excluded_type": col("sr_type") == EXCLUDED_TYPE,
        "unlisted_type": isnull("sr_type") | ~col("is_listed"),
        "no_coordinates": ~has_any_coordinate(),
        "other_status": isnull("status") | ~is_open_or_completed(),
        "no_area": isnull("community_area"),
    }


def removal_audit(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Count, in one scan, the rows each staging rule matches and the rows it is the first rule to match."""
    rules = _removal_rules()
    first_rule = coalesce(*(when(condition, name) for name, condition in rules.items()))
    match_conditions = {
        name: (condition, first_rule == name) for name, condition in rules.items()
    }
    match_conditions["any"] = (first_rule.isNotNull(), first_rule.isNotNull())
    rule_stats = [
        struct(
            lit(rule_no).alias("rule_no"),
            lit(name).alias("rule_name"),
            count_if(is_match).alias("matched_rows"),
            count_if(is_first_match).alias("first_rows"),
            try_divide(count_if(is_match), count("*")).alias("matched_share"),
        )
        for rule_no, (name, (is_match, is_first_match)) in enumerate(
            match_conditions.items(), 1
        )
    ]
    flagged = with_match_flag(raw, categories.select("sr_type"), "is_listed")
    return flagged.agg(array(rule_stats).alias("lines")).select(inline("lines"))


def request_outcomes(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each request's outcome (``fate``) and the surviving request that represents it (``kept_as``).

    The outcome is ``kept`` if any of its rows survives deduplication, or ``collapsed`` if its rows reach
    deduplication but none survives. Otherwise it is the name of the last rule, in order, to remove one of its rows.
    """
    rules = _removal_rules()
    first_rule_index = coalesce(
        *(when(condition, index) for index, condition in enumerate(rules.values()))
    )
    flagged = with_match_flag(
        raw, categories.select("sr_type"), "is_listed"
    ).withColumn("stop", first_rule_index)
    # Wrap the join keys in a struct so the join is null-safe when a coordinate is missing.
    dedup_key = struct(processing.DEDUP_KEYS_WITHOUT_CATEGORY)
    candidates = processing.to_dedup_candidates(
        flagged.filter(isnull("stop"))
    ).withColumn("contest", dedup_key)
    winners = candidates.groupBy("contest").agg(
        F.min(processing.slowest_first_sort_key())["sr_number"].alias("winner")
    )
    candidates_with_winner = skew_join(
        candidates.select("contest", "sr_number").distinct(),
        winners,
        ["contest"],
        by="sr_number",
    )
    outcomes = candidates_with_winner.unionByName(
        flagged.select("sr_number", "stop").dropna(subset="stop"),
        allowMissingColumns=True,
    )
    is_kept = bool_or(col("winner") == col("sr_number"))
    min_winner = F.min("winner")
    dedup_outcome = when(is_kept, "kept").when(min_winner.isNotNull(), "collapsed")
    return outcomes.groupBy("sr_number").agg(
        dedup_outcome.otherwise(get(lit(list(rules)), F.max("stop"))).alias("fate"),
        when(is_kept, col("sr_number")).otherwise(min_winner).alias("kept_as"),
    )


def _row_weights(df: DataFrame, weights: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(weights)).select("sr_number", *weights)


def rows_per_stage(
    raw: DataFrame, categories: DataFrame, history: DataFrame, run_date: date
) -> DataFrame:
    """Count rows and distinct requests at each stage of a weekly run, from the raw batch to the merged history."""
    one = lit(1)
    category_counts = categories.groupBy("sr_type").agg(count("*").alias("listings"))
    is_cleaned = passes_live_filters() & isnotnull("listings")
    early_stages = {
        "raw": one,
        "cleaned": when(is_cleaned, one),
        "staged": when(is_cleaned & isnotnull("community_area"), col("listings")),
    }
    recent = processing.process_without_addresses(raw, categories, run_date)
    retained_history = history.filter(is_before_cutoff(get_cutoff_date(recent)))
    weights = (
        _row_weights(
            raw.join(broadcast_if_small(category_counts), "sr_type", "left"),
            early_stages,
        )
        .unionByName(
            _row_weights(recent, {"recent": one, "processed": one}),
            allowMissingColumns=True,
        )
        .unionByName(
            _row_weights(retained_history, {"history_kept": one, "processed": one}),
            allowMissingColumns=True,
        )
    )
    stages = [*early_stages, "recent", "history_kept", "processed"]
    stage_counts = count_requests_by_metric(
        weights, {stage: F.sum(stage) for stage in stages}
    )
    return stage_counts.toDF("stage_no", "stage_name", "row_count", "request_count")


def compare_rule_sets(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Count, per type and month, the processed rows unique to each rule set and the matched rows that differ.

    Both rule sets are deduplicated in the same aggregation, which avoids joining their outputs.
    """
    derived_closed_date = processing.derived_closing_day(
        col("created_date"), col("completion_days")
    )
    sort_key = processing.slowest_first_sort_key("closed_date")
    live_staged = (
        stage(raw, categories)
        .withColumn("closed_date", derived_closed_date)
        .withColumn("live", sort_key)
    )
    calendar_staged = stage_calendar(raw, categories).withColumn("older", sort_key)
    dedup_groups = processing.group_by_dedup_keys(
        live_staged.unionByName(calendar_staged, allowMissingColumns=True)
    )
    winner_pairs = dedup_groups.agg(
        F.min("live").alias("live"), F.min("older").alias("older")
    )
    is_matched = isnotnull("live") & isnotnull("older")

    def count_mismatches(name: str) -> Column:
        return count_if(
            is_matched & ~col(f"live.{name}").eqNullSafe(col(f"older.{name}"))
        )

    return winner_pairs.groupBy(
        "sr_type", month_start("created_date").alias("month_start")
    ).agg(
        count_if(isnull("older")).alias("live_only"),
        count_if(isnull("live")).alias("older_only"),
        count_if(is_matched).alias("matched"),
        count_mismatches("sr_number").alias("other_request"),
        count_mismatches("closed_date").alias("other_closed_date"),
    )


def derived_status_audit(raw: DataFrame) -> DataFrame:
    """Count rows by source status, derived status and the days between the source and derived closed dates."""
    created = col("created_date")
    closed = col("closed_date")
    days = seconds_to_days(elapsed_seconds(created, closed))
    drift_days = datediff(
        processing.derived_closing_day(created.cast("date"), days), closed
    )
    groups = raw.filter(is_open_or_completed()).groupBy(
        col("status").alias("source_status"),
        processing.derived_status(closed).alias("derived_status"),
        drift_days.alias("drift_days"),
    )
    return groups.agg(count("*").alias("row_count"), count_distinct_requests())
