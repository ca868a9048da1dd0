"""Named report queries over the tables in ``data_dir``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streetledger.defaults import HISTORY_DATE, RUN_DATE
from streetledger.operators.cleaning import is_matchable_request
from streetledger.operators.history import replace_from_cutoff
from streetledger.operators.incidents import LinkThresholds, link_incidents
from streetledger.operators.processing import process_without_addresses
from streetledger.operators.versions import latest_versions
from streetledger.reports import (
    backlog,
    completion,
    estimates,
    places,
    recurrence,
    staffing,
    trends,
    volume,
)
from streetledger.sources.inputs import Inputs
from streetledger.sources.warehouse import Warehouse

TREE_TYPES = ("Fallen Branch Pickup", "Hazardous Tree Report")


def side_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics per side from history updated with the raw batch."""
    inputs = Inputs(spark, data_dir)
    facts = replace_from_cutoff(
        inputs.history_if_any,
        process_without_addresses(inputs.raw, inputs.categories, RUN_DATE),
    )
    return volume.side_scorecard(facts, inputs.population)


def requests_by_side_and_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the areas within each side by quarterly request count."""
    inputs = Inputs(spark, data_dir)
    return volume.by_side_and_area(inputs.history, inputs.population, inputs.areas)


def requests_by_side_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each side's quarterly requests by category."""
    inputs = Inputs(spark, data_dir)
    return volume.by_side_and_category(inputs.history, inputs.population)


def requests_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per capita request rates for each area and side."""
    inputs = Inputs(spark, data_dir)
    return volume.per_capita(inputs.history, inputs.population)


def top_category_per_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each side's top category and the top subcategory within it."""
    inputs = Inputs(spark, data_dir)
    return volume.top_category_per_side(inputs.history, inputs.population)


def category_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break requests down by category, subcategory and type, with subtotals."""
    return volume.hierarchy_totals(Inputs(spark, data_dir).history)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute dashboard metrics for every combination of year, side, category and status."""
    inputs = Inputs(spark, data_dir)
    return volume.dashboard_cube(inputs.history, inputs.population)


def type_concentration_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag request types that are overrepresented in an area relative to the whole city."""
    return volume.type_concentration(Inputs(spark, data_dir).history)


def monthly_unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct requests per month, with a year-over-year comparison."""
    return trends.monthly_unique_requests(Inputs(spark, data_dir).history)


def monthly_series_by_type_and_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series of volume and completion time for each type and side."""
    inputs = Inputs(spark, data_dir)
    return trends.monthly_series(inputs.history, inputs.population)


def weekly_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly volume per category, with a moving average and the prior-year count."""
    return trends.weekly_trend(Inputs(spark, data_dir).history)


def seasonal_index_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly seasonal index of request volume for each category."""
    return trends.seasonal_index(Inputs(spark, data_dir).history)


def growth_by_type_and_side(
    spark: SparkSession, data_dir: str, base_year: int = 2023, next_year: int = 2024
) -> DataFrame:
    """Compute each type's growth between two years and each side's contribution to it."""
    inputs = Inputs(spark, data_dir)
    return trends.growth(inputs.history, inputs.population, base_year, next_year)


def find_spike_months(
    spark: SparkSession, data_dir: str, min_requests: int = 5, min_ratio: float = 2.0
) -> DataFrame:
    """Find months in which a type's volume spiked year over year, and the side with the most requests."""
    inputs = Inputs(spark, data_dir)
    return trends.spike_months(
        inputs.history, inputs.population, min_requests, min_ratio
    )


def average_completion_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sides by mean completion time."""
    inputs = Inputs(spark, data_dir)
    return completion.completion_by_side(inputs.history, inputs.population)


def yearly_change_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each type's volume and completion time year over year."""
    return completion.yearly_change(Inputs(spark, data_dir).history)


def slowest_sides_by_type_and_year(
    spark: SparkSession, data_dir: str, how_many: int = 2
) -> DataFrame:
    """Return the sides with the longest completion times for each type and year."""
    inputs = Inputs(spark, data_dir)
    return completion.slowest_sides(inputs.history, inputs.population, how_many)


def pooled_completion_for_types(
    spark: SparkSession, data_dir: str, types: Sequence[str] = TREE_TYPES
) -> DataFrame:
    """Compute the pooled completion time of the given types by year and side."""
    inputs = Inputs(spark, data_dir)
    return completion.pooled_completion(inputs.history, inputs.population, types)


def explain_completion_change(
    spark: SparkSession, data_dir: str, base_year: int = 2023, next_year: int = 2024
) -> DataFrame:
    """Compute monthly contributions to each type's change in completion time between two years."""
    return completion.monthly_change_contributions(
        Inputs(spark, data_dir).history, base_year, next_year
    )


def split_completion_change(
    spark: SparkSession, data_dir: str, base_year: int = 2023, next_year: int = 2024
) -> DataFrame:
    """Decompose the citywide change in completion time into type mix and speed effects."""
    return completion.mix_and_speed_effects(
        Inputs(spark, data_dir).history, base_year, next_year
    )


def completion_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact completion time percentiles for each type and year."""
    return completion.percentiles(Inputs(spark, data_dir).history)


def mix_adjusted_completion_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare completion times across sides, adjusting for each side's mix of request types."""
    inputs = Inputs(spark, data_dir)
    return completion.mix_adjusted_completion(inputs.history, inputs.population)


def open_request_aging(
    spark: SparkSession, data_dir: str, report_date: date = HISTORY_DATE
) -> DataFrame:
    """Report the age of open requests by type and side."""
    inputs = Inputs(spark, data_dir)
    return backlog.open_aging(inputs.history, inputs.population, report_date)


def daily_backlog_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each side's end-of-day backlog of open requests."""
    inputs = Inputs(spark, data_dir)
    return backlog.daily_backlog(inputs.history, inputs.population)


def completion_survival_curve(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate each type's survival curve: the share of requests still open by days since creation."""
    return backlog.survival_curve(Inputs(spark, data_dir).raw, run_date)


def intake_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by intake channel, weekday and hour."""
    return staffing.intake_by_hour(Inputs(spark, data_dir).raw)


def department_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's monthly volume, status counts and mean completion time."""
    return staffing.department_workload(Inputs(spark, data_dir).raw)


def trace_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find types that are misclassified at intake, based on requests that were later reclassified."""
    return staffing.type_changes(Inputs(spark, data_dir).versions)


def request_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin requests into grid cells and report each cell's volume, top type and completion time."""
    return places.density_grid(Inputs(spark, data_dir).history)


def grow_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-volume grid cells into regions, ignoring area boundaries."""
    return places.hotspot_regions(Inputs(spark, data_dir).history)


def busiest_addresses_per_area(
    spark: SparkSession, data_dir: str, how_many: int = 10
) -> DataFrame:
    """List the addresses with the most requests in each area."""
    return places.busiest_addresses(Inputs(spark, data_dir).history, how_many)


def find_recurring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests created within 30 days after a completion of the same type at the same location."""
    return recurrence.recurring_requests(Inputs(spark, data_dir).history)


def follow_on_request_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find types that tend to be followed by another type at the same location within 30 days."""
    return recurrence.follow_on_types(Inputs(spark, data_dir).history)


def link_nearby_reports(
    spark: SparkSession, data_dir: str, metres: float = 50.0, hours: int = 24
) -> DataFrame:
    """Link reports into incidents by distance and time, catching those an exact coordinate and date match misses."""
    reports = latest_versions(Inputs(spark, data_dir).raw).filter(
        is_matchable_request()
    )
    return link_incidents(reports, LinkThresholds(metres, hours))


def approx_unique_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct requests by month, side and category from stored daily sketches, refreshing stale ones."""
    sketches = estimates.update_sketches(
        Warehouse(spark, output_dir), Inputs(spark, data_dir)
    )
    return estimates.estimate_unique_requests(sketches.read())


def approx_completion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail completion times per category and side."""
    inputs = Inputs(spark, data_dir)
    return estimates.completion_quantiles(inputs.history, inputs.population)


def approx_frequent_address_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent (address, type) pairs in the raw feed without counting every pair."""
    return estimates.frequent_address_types(Inputs(spark, data_dir).raw)
