"""Named queries for cleaned batch views and data quality audits over the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streetledger.defaults import LAST_DELIVERY_DATE, RUN_DATE
from streetledger.operators import cleaning, history, processing, versions
from streetledger.quality import (
    catalogue,
    deliveries,
    landing,
    processed,
    raw,
    repeats,
    revisions,
    rules,
)
from streetledger.schemas import CATEGORIES
from streetledger.sources import csv_lines
from streetledger.sources.inputs import Inputs


def dedupe_request_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping pages, returning the latest row per request with its row and version counts."""
    return versions.latest_versions_with_counts(Inputs(spark, data_dir).raw)


def clean_request_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that pass the live rules, including the detail columns that staging drops."""
    inputs = Inputs(spark, data_dir)
    return cleaning.clean(inputs.raw, inputs.categories)


def clean_request_details_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that pass the calendar rules, with timestamps as dates and title-cased addresses."""
    inputs = Inputs(spark, data_dir)
    return cleaning.clean_calendar(inputs.raw, inputs.categories)


def audit_page_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit paginated extracts for completeness, timeouts, missing pages and duplicate requests."""
    return landing.audit_extracts(Inputs(spark, data_dir).pages)


def plan_page_refetches(
    spark: SparkSession, data_dir: str, max_attempts: int = 5
) -> DataFrame:
    """List the pages still missing from the extracts, with the retry backoff for each."""
    return landing.missing_pages(Inputs(spark, data_dir).pages, max_attempts)


def audit_update_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, updated, redelivered and stale records in each incremental delivery."""
    inputs = Inputs(spark, data_dir)
    return deliveries.audit_deliveries(inputs.raw, inputs.updates)


def detect_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the types of the landed CSV columns from all their values to detect schema drift."""
    return landing.detect_column_types(Inputs(spark, data_dir).request_lines)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the batch for nulls, cardinality and skew."""
    return raw.profile_columns(Inputs(spark, data_dir).raw)


def validate_raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests with inconsistent values or an area missing from the area lookup."""
    inputs = Inputs(spark, data_dir)
    return raw.validate_requests(inputs.raw, inputs.areas)


def find_uncatalogued_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the request types missing from the catalogue, with their most likely match."""
    inputs = Inputs(spark, data_dir)
    return catalogue.uncatalogued_types(inputs.raw, inputs.categories)


def measure_category_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the join fan-out caused by types that map to multiple categories."""
    inputs = Inputs(spark, data_dir)
    return catalogue.category_fanout(inputs.raw, inputs.categories)


def preview_catalogue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what the revised category file would add, drop and move before it is loaded."""
    inputs = Inputs(spark, data_dir)
    revised_categories = csv_lines.accepted_lines(
        csv_lines.check_category_lines(inputs.lookup_lines)
    ).select(*CATEGORIES)
    return catalogue.revision_impact(
        inputs.categories, revised_categories, inputs.history_if_any, inputs.raw
    )


def audit_removal_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that each staging rule removes, both independently and in sequence."""
    inputs = Inputs(spark, data_dir)
    return rules.removal_audit(inputs.raw, inputs.categories)


def trace_request_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw request's outcome: kept, deduplicated into another request, or dropped by a named rule."""
    inputs = Inputs(spark, data_dir)
    return rules.request_outcomes(inputs.raw, inputs.categories)


def track_figure_revisions(
    spark: SparkSession,
    data_dir: str,
    first_run: date = RUN_DATE,
    last_run: date = LAST_DELIVERY_DATE,
) -> DataFrame:
    """Track how late closures and corrections restate monthly metrics between weekly runs."""
    inputs = Inputs(spark, data_dir)
    return revisions.metric_revisions(
        inputs.raw, inputs.updates, inputs.categories, first_run, last_run
    )


def count_rows_per_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row and request counts across the stages of a weekly run."""
    inputs = Inputs(spark, data_dir)
    return rules.rows_per_stage(inputs.raw, inputs.categories, inputs.history, RUN_DATE)


def compare_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the output of the live rules and the calendar rules on the same batch."""
    inputs = Inputs(spark, data_dir)
    return rules.compare_rule_sets(inputs.raw, inputs.categories)


def audit_derived_status_and_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the derived status or closed date differs from the source value."""
    return rules.derived_status_audit(Inputs(spark, data_dir).raw)


def list_repeat_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations and days with multiple reports of the same issue."""
    return repeats.repeat_groups(Inputs(spark, data_dir).raw)


def compare_quick_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the deduplication rule's assumption that repeat reports close faster than first reports."""
    return repeats.closure_speed_of_repeats(Inputs(spark, data_dir).raw)


def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the processed table for referential integrity and business rule violations."""
    inputs = Inputs(spark, data_dir)
    return processed.star_integrity(
        inputs.history, inputs.areas, inputs.population, inputs.categories
    )


def diff_history_against_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests added, removed, completed or changed by merging the batch into history."""
    inputs = Inputs(spark, data_dir)
    backup = inputs.history
    recent = processing.process(inputs.raw, inputs.categories, RUN_DATE)
    is_retained = history.is_before_cutoff(history.get_cutoff_date(recent))
    return processed.changed_requests(
        backup.filter(~is_retained), recent, shared=backup.filter(is_retained)
    )
