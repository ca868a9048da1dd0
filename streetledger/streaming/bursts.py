"""Detect bursts: many people reporting the same issue at one place in quick succession.

Each micro-batch rebuilds only the sessions (runs) that overlap the days around its reports at each site. Reports and
sessions are sorted by a hash of their site, which serves as the lookup key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, sequence, xxhash64
from pyspark.sql.streaming import StreamingQuery

from streetledger.operators.bursts import MAX_SESSION_GAP, SITE_KEY, sessionise_reports
from streetledger.operators.changes import (
    SIGN_COLUMN,
    compute_changes,
    as_inserts,
    net,
    to_changelog_schema,
)
from streetledger.operators.skew import build_key_filter
from streetledger.schemas import RAW, select_fields
from streetledger.sources.scratch import Materializer, workspace
from streetledger.sources.warehouse import (
    TableSpec,
    Table,
    Warehouse,
    get_distinct_months,
)
from streetledger.streaming.running import (
    append_idempotent,
    deduplicate_stream,
    start_stream,
)

_REPORT_SCHEMA = select_fields(RAW, *SITE_KEY, "sr_number", "created_date")
_RUN_SCHEMA = {
    **select_fields(RAW, "sr_type", "latitude", "longitude"),
    "first_created": "timestamp_ntz",
    "last_created": "timestamp_ntz",
    "request_count": "bigint",
}

REPORTS = TableSpec(
    "burst_reports",
    {**_REPORT_SCHEMA, "site_day": "bigint"},
    month_of="created_date",
    order=("site_day",),
)
RUNS = TableSpec(
    "report_runs",
    to_changelog_schema({**_RUN_SCHEMA, "site": "bigint"}),
    order=("site",),
    fold=net,
)
BURSTS = TableSpec(
    "report_bursts",
    to_changelog_schema(_RUN_SCHEMA),
    month_of="first_created",
    fold=net,
)


def _find_multi_report_runs(reports_df: DataFrame) -> DataFrame:
    """Return multi-report sessions. Single-report sessions are the vast majority and can be derived from stored reports."""
    sessions_df = sessionise_reports(reports_df).filter(
        (col("request_count") > 1) | (col("first_created") < col("last_created"))
    )
    return sessions_df.withColumn("site", xxhash64(*SITE_KEY))


def _explode_by_day(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one row per ``day`` of an inclusive range, adding the ``site_day`` hash."""
    daily_df = df.withColumn(
        "day", explode(sequence(start.cast("date"), end.cast("date")))
    )
    return daily_df.withColumn("site_day", xxhash64(*SITE_KEY, "day"))


def _compute_run_deltas(
    sessions_table: Table, reports_table: Table, materialize: Materializer
) -> DataFrame:
    """Compute the session changelog for the most recently appended reports."""
    new_reports_df = reports_table.read_added()
    created_at = col("created_date")
    if not sessions_table.exists():
        return as_inserts(_find_multi_report_runs(new_reports_df))
    nearby_days_df = _explode_by_day(
        new_reports_df, created_at - MAX_SESSION_GAP, created_at + MAX_SESSION_GAP
    )
    affected_df = materialize(
        nearby_days_df.select(
            xxhash64(*SITE_KEY).alias("site"), "day", "site_day"
        ).distinct()
    )
    filter_affected_days = build_key_filter(affected_df, "site_day")
    session_bounds = (col("first_created"), col("last_created"))

    def filter_overlapping(sessions_df: DataFrame) -> DataFrame:
        return (
            filter_affected_days(_explode_by_day(sessions_df, *session_bounds))
            .select(sessions_df.columns)
            .distinct()
        )

    existing_df = materialize(
        filter_overlapping(
            sessions_table.read(narrow=build_key_filter(affected_df, "site"))
        )
    )
    lookup_keys_df = materialize(
        affected_df.union(
            _explode_by_day(existing_df, *session_bounds).select(affected_df.columns)
        )
    )
    rebuilt_df = _find_multi_report_runs(
        reports_table.read(
            get_distinct_months(lookup_keys_df, "day"),
            build_key_filter(lookup_keys_df, "site_day"),
        )
    )
    return compute_changes(existing_df, filter_overlapping(materialize(rebuilt_df)))


def start_burst_detection(
    warehouse: Warehouse,
    raw_df: DataFrame,
    min_requests: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of sessions with at least ``min_requests`` (two or more) requests, including ongoing ones.

    Smaller sessions are stored too, since a late report can extend one or merge two.
    """
    reports_table = warehouse[REPORTS]
    sessions_table = warehouse[RUNS]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(
            reports_table,
            _explode_by_day(batch_df, col("created_date"), col("created_date")),
            batch_id,
        )
        with workspace() as materialize:
            append_idempotent(
                sessions_table,
                _compute_run_deltas(sessions_table, reports_table, materialize),
                batch_id,
            )
        append_idempotent(
            warehouse[BURSTS],
            sessions_table.read_added().filter(col("request_count") >= min_requests),
            batch_id,
        )

    located_df = raw_df.select(*_REPORT_SCHEMA).dropna(subset=SITE_KEY)
    return start_stream(
        deduplicate_stream(located_df),
        warehouse,
        "report_bursts",
        write_batch,
        interval,
    )


def read_bursts(warehouse: Warehouse) -> DataFrame:
    """Read the bursts as of the latest micro-batch."""
    return warehouse[BURSTS].read().drop(SIGN_COLUMN)
