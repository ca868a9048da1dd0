"""Restatements of monthly metrics between weekly runs.

To avoid reprocessing the batch for every run, each version carries its validity range in runs, and each dedup
group is resolved for all runs at once. The number of runs bounds the size of every array and window here.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_union,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    exists,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from streetledger.defaults import RUN_HOUR
from streetledger.functions.dates import (
    MICROS_PER_HOUR,
    epoch_micros,
    start_of_day,
    month_start,
)
from streetledger.functions.ordering import hash_prefixed_keys
from streetledger.operators.cleaning import passes_live_filters
from streetledger.operators.joins import broadcast_if_small
from streetledger.operators.processing import (
    DEDUP_KEYS_WITHOUT_CATEGORY,
    to_dedup_candidates,
    slowest_first_sort_key,
)
from streetledger.operators.versions import to_initial_delivery, latest_first_sort_key
from streetledger.schemas import UPDATES

_MICROS_PER_WEEK = 7 * 24 * MICROS_PER_HOUR


def _version_validity_ranges(
    versions: DataFrame, first_run: date, num_runs: int
) -> DataFrame:
    """Return the versions current in any run, with ``since`` and ``until`` as inclusive, zero-based run indexes."""
    offset_micros = (
        epoch_micros(col("fetched_at"))
        - epoch_micros(start_of_day(first_run))
        - RUN_HOUR * MICROS_PER_HOUR
    )
    valid_from = greatest(ceil(offset_micros / _MICROS_PER_WEEK), lit(0)).cast("int")
    visible_versions = versions.withColumn("since", valid_from).filter(
        col("since") < num_runs
    )
    latest_per_run = visible_versions.groupBy(
        *hash_prefixed_keys("sr_number"), "since"
    ).agg(F.min(latest_first_sort_key(UPDATES)).alias("version"))
    request_window = Window.partitionBy("key_hash", "sr_number").orderBy("since")
    current_versions = latest_per_run.withColumn(
        "latest", F.min("version").over(request_window)
    ).filter("version = latest")
    valid_to = lead("since", default=num_runs).over(request_window) - 1
    return current_versions.select(
        "sr_number", "since", valid_to.alias("until"), "version.*"
    )


def _dedup_winners_by_run(candidates: DataFrame) -> DataFrame:
    """Return each dedup group's winners, with a ``facts`` array of each ``run`` won and the completion ``days``."""
    best_candidate = F.min(slowest_first_sort_key("completion_days")).alias("best")
    best_per_range = candidates.groupBy(
        *DEDUP_KEYS_WITHOUT_CATEGORY, "since", "until"
    ).agg(best_candidate)
    ranked_array = sort_array(collect_list(struct("best", "since", "until"))).alias(
        "ranked"
    )
    ranked_candidates = (
        best_per_range.groupBy(DEDUP_KEYS_WITHOUT_CATEGORY)
        .agg(ranked_array)
        .select("*", posexplode("ranked").alias("rank", "own"))
    )

    def is_top_ranked(run: Column) -> Column:
        return ~exists(
            F.slice("ranked", 1, col("rank")),
            lambda higher_ranked: run.between(higher_ranked.since, higher_ranked.until),
        )

    def build_run_fact(run: Column) -> Column:
        return struct(run.alias("run"), col("own.best.completion_days").alias("days"))

    run_facts = transform(
        F.filter(sequence("own.since", "own.until"), is_top_ranked), build_run_fact
    )
    winners = ranked_candidates.select(
        month_start("created_date").alias("month_start"),
        "own.best.sr_number",
        run_facts.alias("facts"),
    )
    return winners.filter(size("facts") > 0)


def metric_revisions(
    raw: DataFrame,
    updates: DataFrame,
    categories: DataFrame,
    first_run: date,
    last_run: date,
) -> DataFrame:
    """Compute request metrics per Sunday run and creation month, with additions and removals since the previous run.

    Each run includes only the batch and the deliveries fetched by its run hour, so later deliveries never change it.
    """
    first_run += timedelta(days=-first_run.isoweekday() % 7)
    num_runs = (last_run - first_run).days // 7 + 1
    versions = _version_validity_ranges(
        to_initial_delivery(raw).unionByName(updates), first_run, num_runs
    )
    staged = versions.filter(passes_live_filters() & isnotnull("community_area"))
    winners = _dedup_winners_by_run(
        to_dedup_candidates(
            staged.join(broadcast_if_small(categories), "sr_type", "left_semi")
        )
    )
    requests = winners.groupBy("month_start", "sr_number").agg(
        flatten(collect_list("facts")).alias("facts")
    )

    # Emit a row for each run a request appears in, and for the following run so removals can be counted.
    present_runs = col("facts.run")
    run = col("run")
    requests_by_run = requests.withColumn(
        "run",
        explode(
            array_union(present_runs, transform(present_runs, lambda run: run + 1))
        ),
    )
    is_present = array_contains(present_runs, run)
    was_present = array_contains(present_runs, run - 1)
    days = get("facts.days", array_position(present_runs, run).cast("int") - 1)
    return (
        requests_by_run.filter(run < num_runs)
        .groupBy(date_add(lit(first_run), run * 7).alias("run_date"), "month_start")
        .agg(
            count_if(is_present).alias("request_count"),
            count(days).alias("completed_count"),
            avg(days).alias("avg_days"),
            count_if(~was_present).alias("added_count"),
            count_if(~is_present).alias("removed_count"),
        )
    )
