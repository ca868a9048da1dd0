"""Test each data quality audit on small synthetic datasets with hand-calculated expected values."""

from datetime import date, datetime

from streetledger.quality import queries
from streetledger.schemas import RAW
from tests.support.comparing import assert_matches_specification, assert_same_rows
from tests.support.rows import (
    BRANCH_TYPE,
    LAMP_TYPE,
    fact,
    make_file_lines,
    write_all_input_tables,
    make_catalogue_entry,
    make_page,
    make_request,
)

NOISE_TYPE = "Aircraft Noise Complaint"
MARCH, DAY = date(2025, 3, 1), date(2025, 3, 4)
FIRST = datetime(2025, 11, 9, 19)
SECOND = datetime(2025, 11, 16, 19)


def timestamp_at(day: int, hour: int) -> datetime:
    return datetime(2025, 3, day, hour)


def test_deduplication_counts_rows_and_versions_separately(ask):
    latest = make_request(status="Canceled", last_modified_date=timestamp_at(5, 0))
    result_df = ask(
        queries.dedupe_request_versions,
        requests_raw=[make_request(), make_request(), latest, make_request("SR2")],
    )
    expected = [("SR1", "Canceled", 3, 2), ("SR2", "Open", 1, 1)]
    assert_same_rows(
        result_df.select("sr_number", "status", "row_count", "version_count"), expected
    )


def test_extract_completeness_allows_failed_attempts_but_not_missing_pages(ask):
    pages = [
        make_page(1, None),
        make_page(2, '[{"sr_number": "old"}]', attempt=2),
        make_page(3, '[{"sr_number": "a"}, {"sr_number": "a"}, {}]', attempt=3),
        make_page(4, "[", attempt=4),
        make_page(5, "[]", page_offset=10),
        make_page(6, "[{}]", extract_id=2),
        make_page(7, "[]", extract_id=2, page_offset=20),
    ]
    expected = [(1, 5, 1, 1, 2, 3, 1, True), (2, 2, 0, 0, 2, 1, 0, False)]
    assert_same_rows(ask(queries.audit_page_extracts, request_pages=pages), expected)


def test_refetch_plan_lists_all_missing_and_failed_pages(spark, tmp_path):
    pages = [
        *(make_page(offset, "[{}]", page_offset=offset) for offset in (0, 40)),
        *(make_page(offset, "[]", page_offset=offset) for offset in (50, 90)),
        make_page(1, None, extract_id=2, page_offset=20, attempt=3),
        make_page(2, "[", extract_id=2, page_offset=40, attempt=5),
        make_page(3, "[{}]", extract_id=3),
    ]
    missing_pages = [(1, 10), (1, 20), (1, 30), (2, 0), (2, 10), (2, 30), (3, 10)]
    failed_pages = [(2, 20, "timeout", 3, 4), (2, 40, "unreadable", 5, None)]
    expected = failed_pages + [
        (*page_key, "never_landed", 0, 0) for page_key in missing_pages
    ]
    result_df = queries.plan_page_refetches(
        spark, write_all_input_tables(tmp_path, request_pages=pages)
    )
    assert_same_rows(result_df, expected)
    assert_matches_specification(result_df, "plan_page_refetches", str(tmp_path))


def test_update_batch_is_compared_with_all_prior_records(ask):
    updates = [
        *[make_request("SR1", last_modified_date=timestamp_at(6, 0), fetched_at=FIRST)]
        * 2,
        make_request("SR2", fetched_at=FIRST),
        make_request("SR1", last_modified_date=timestamp_at(5, 0), fetched_at=SECOND),
        make_request("SR2", fetched_at=SECOND),
    ]
    result_df = ask(
        queries.audit_update_deliveries,
        requests_raw=[make_request("SR1")],
        request_updates=updates,
    )
    assert_same_rows(result_df, [(FIRST, 3, 2, 1, 1, 0, 0), (SECOND, 2, 2, 0, 0, 1, 1)])


def test_type_inference_requires_95_percent_of_values_to_match(ask):
    valid_line = "7,7,7,2025-03-04T10:00:00" + "," * 15
    malformed_line = "x,1.5,x,2025-02-30T10:00:00" + "," * 15
    lines = make_file_lines(
        "a.csv",
        ",".join(RAW),
        *[valid_line] * 18,
        malformed_line,
        valid_line.replace("7,7,7", "7,1.5,x"),
        "too,few",
    )
    assert_same_rows(
        ask(queries.detect_csv_column_types, request_csv_lines=lines),
        [
            (1, 20, 19, 19, 0, "integer"),
            (2, 20, 18, 20, 0, "decimal"),
            (3, 20, 18, 18, 0, "text"),
            (4, 20, 0, 0, 19, "timestamp"),
            *((position, 0, 0, 0, 0, "text") for position in range(5, 20)),
        ],
    )


def test_profile_distinguishes_empty_from_null_and_measures_length_in_code_points(ask):
    raw = [
        make_request(origin=origin, latitude=latitude)
        for origin, latitude in [("", 0.0), ("😀😀", -0.0), (None, 1.0)]
    ]
    result_df = ask(queries.profile_raw_columns, requests_raw=raw)
    expected = [
        ("origin", 1, 2, 1, 2),
        ("latitude", 0, 2, 2, None),
        ("street_name", 3, 0, 0, None),
    ]
    assert_same_rows(
        result_df.filter("column_name IN ('origin', 'latitude', 'street_name')"),
        expected,
    )


def test_validation_reports_each_violation_under_its_rule(ask):
    overrides_by_rule = {
        "closed_before_created": {
            "status": "Completed",
            "closed_date": timestamp_at(3, 0),
        },
        "completed_without_closing": {"status": "Completed"},
        "open_with_closing": {"closed_date": timestamp_at(5, 0)},
        "unknown_status": {"status": None},
        "half_coordinates": {"latitude": None},
        "zero_coordinates": {"latitude": 0.0, "longitude": 0.0},
        "unknown_area": {"community_area": 9},
        "clock_mismatch": {"created_day_of_week": 2},
    }
    raw = [
        make_request("sound", created_day_of_week=3),
        *(
            make_request(rule, **overrides)
            for rule, overrides in overrides_by_rule.items()
        ),
    ]
    result_df = ask(
        queries.validate_raw_requests,
        requests_raw=raw * 2,
        community_areas=[{"area_numbe": 1}],
    )
    assert_same_rows(result_df, [(rule, rule, 2) for rule in overrides_by_rule])


def test_uncatalogued_type_matching_ignores_case_and_whitespace(ask):
    unnormalized_type = f" {LAMP_TYPE.upper()}"
    raw = [
        make_request(),
        make_request(sr_type=unnormalized_type),
        make_request(sr_type=unnormalized_type, created_date=timestamp_at(9, 0)),
        make_request(sr_type=None),
    ]
    result_df = ask(
        queries.find_uncatalogued_types,
        requests_raw=raw,
        sr_categories=[make_catalogue_entry(), make_catalogue_entry(None)],
    )
    assert_same_rows(
        result_df,
        [
            (unnormalized_type, 2, 1, DAY, date(2025, 3, 9), LAMP_TYPE),
            (None, 1, 1, DAY, DAY, None),
        ],
    )


def test_join_fanout_multiplies_request_rows_by_catalogue_entries(ask):
    catalogue = [
        make_catalogue_entry(),
        make_catalogue_entry(),
        make_catalogue_entry(category=None),
        make_catalogue_entry(BRANCH_TYPE),
    ]
    raw = [make_request(), make_request(), make_request("SR2")]
    result_df = ask(
        queries.measure_category_fanout, requests_raw=raw, sr_categories=catalogue
    )
    assert_same_rows(
        result_df, [(LAMP_TYPE, 3, 2, 3, 2, 9, 4.5), (BRANCH_TYPE, 1, 1, 0, 0, 0, None)]
    )


def test_catalogue_preview_reports_added_dropped_and_moved_types(ask):
    revised_lines = make_file_lines(
        "categories.csv",
        "a,b,c",
        f"Light,Lamps,{LAMP_TYPE}",
        "Roads,Lamps,New",
        "Roads,Lamps,Same",
    )
    result_df = ask(
        queries.preview_catalogue_change,
        sr_categories=[
            make_catalogue_entry(),
            make_catalogue_entry(BRANCH_TYPE),
            make_catalogue_entry("Same"),
        ],
        lookup_csv_lines=revised_lines,
        request_history=[
            fact(),
            fact(sr_category="Safety"),
            fact("SR2", sr_type=BRANCH_TYPE),
        ],
        requests_raw=[make_request(sr_type="New")],
    )
    expected = [
        (LAMP_TYPE, "moved", 1, 1, 1, 0),
        (BRANCH_TYPE, "dropped", 0, 1, 1, 0),
        ("New", "added", 1, 0, 0, 1),
    ]
    assert_same_rows(result_df, expected)


def test_removal_audit_counts_all_matches_and_attributes_removal_to_first_rule(ask):
    raw = [
        make_request(),
        make_request(sr_type=NOISE_TYPE),
        make_request(latitude=None, longitude=None, status=None),
        make_request(latitude=None, community_area=None),
    ]
    assert_same_rows(
        ask(
            queries.audit_removal_rules,
            requests_raw=raw,
            sr_categories=[make_catalogue_entry()] * 2,
        ),
        [
            (1, "excluded_type", 1, 1, 0.25),
            (2, "unlisted_type", 1, 0, 0.25),
            (3, "no_coordinates", 1, 1, 0.25),
            (4, "other_status", 1, 0, 0.25),
            (5, "no_area", 1, 1, 0.25),
            (6, "any", 3, 3, 0.75),
        ],
    )


def test_request_outcome_is_kept_deduplicated_or_last_filter_reached(ask):
    raw = [
        make_request("a"),
        make_request("b"),
        make_request("b", latitude=None),
        make_request("c", latitude=None),
        make_request("c", sr_type=NOISE_TYPE),
        make_request("d", sr_type=NOISE_TYPE),
        make_request("d", status="Canceled"),
    ]
    expected = [
        ("a", "kept", "a"),
        ("b", "kept", "b"),
        ("c", "collapsed", "b"),
        ("d", "other_status", None),
    ]
    assert_same_rows(
        ask(
            queries.trace_request_fates,
            requests_raw=raw,
            sr_categories=[make_catalogue_entry()],
        ),
        expected,
    )


def test_monthly_metrics_are_restated_when_request_is_closed_replaced_or_removed(ask):
    updates = [
        make_request(
            "a", status="Completed", closed_date=timestamp_at(7, 10), fetched_at=FIRST
        ),
        make_request("a", status="Canceled", fetched_at="2025-11-09 19:00:00.000001"),
        make_request("b", status="Canceled", fetched_at=SECOND),
        make_request(
            "b", last_modified_date=timestamp_at(1, 0), fetched_at="2025-11-23 19:00"
        ),
        make_request("c", fetched_at="2025-12-28 19:01"),
    ]
    tables = {
        "requests_raw": [make_request("a"), make_request("b")],
        "request_updates": updates,
        "sr_categories": [make_catalogue_entry()],
    }
    assert_same_rows(
        ask(queries.track_figure_revisions, **tables),
        [
            (date(2025, 11, 2), MARCH, 1, 0, None, 1, 0),
            (date(2025, 11, 9), MARCH, 2, 1, 3.0, 1, 0),
            (date(2025, 11, 16), MARCH, 0, 0, None, 0, 2),
        ],
    )


def test_counts_rows_per_pipeline_stage(ask):
    raw = [
        make_request("a"),
        make_request("b"),
        make_request("c", community_area=None),
        make_request("d", status="Canceled"),
    ]
    result_df = ask(
        queries.count_rows_per_stage,
        requests_raw=raw,
        sr_categories=[make_catalogue_entry(), make_catalogue_entry(category="Safety")],
        request_history=[fact("a"), fact("old"), fact("gone", created_date=DAY)],
    )
    assert_same_rows(
        result_df.drop("stage_name"),
        [(1, 4, 4), (2, 3, 3), (3, 4, 2), (4, 2, 1), (5, 2, 2), (6, 4, 2)],
    )


def test_rule_sets_differ_on_slowest_request_and_location_requirements(ask):
    raw = [
        make_request(
            "most hours",
            created_date=timestamp_at(4, 1),
            closed_date=timestamp_at(4, 11),
        ),
        make_request(
            "overnight",
            created_date=timestamp_at(4, 23),
            closed_date=timestamp_at(5, 1),
        ),
        make_request("one coordinate", latitude=None),
        make_request("no area", community_area=None),
    ]
    result_df = ask(
        queries.compare_rule_sets,
        requests_raw=raw,
        sr_categories=[make_catalogue_entry()],
    )
    assert_same_rows(result_df, [(LAMP_TYPE, MARCH, 1, 1, 1, 1, 1)])


def test_derived_closed_date_can_be_earlier_or_later_than_source(ask):
    raw = [
        *[
            make_request(
                created_date=timestamp_at(4, 1), closed_date=timestamp_at(4, 13)
            )
        ]
        * 2,
        make_request(
            status="Completed",
            created_date=timestamp_at(4, 23),
            closed_date=timestamp_at(5, 1),
        ),
        make_request(status="Completed"),
        make_request(status="Canceled"),
    ]
    expected = [
        ("Open", "Completed", 1, 2, 1),
        ("Completed", "Completed", -1, 1, 1),
        ("Completed", "Open", None, 1, 1),
    ]
    assert_same_rows(
        ask(queries.audit_derived_status_and_closing, requests_raw=raw), expected
    )


DUPLICATE_REQUESTS = [
    *[
        make_request(
            "b", created_date=timestamp_at(4, 0), closed_date=timestamp_at(7, 0)
        )
    ]
    * 2,
    make_request("a", created_date=timestamp_at(4, 6), closed_date=timestamp_at(4, 18)),
    make_request("c", created_date=timestamp_at(4, 7), closed_date=timestamp_at(5, 7)),
    make_request("d", created_date=timestamp_at(4, 8), closed_date=timestamp_at(4, 0)),
    *[make_request("next day", created_date=timestamp_at(5, 0))] * 2,
]


def test_duplicate_group_requires_two_distinct_requests(ask):
    result_df = ask(queries.list_repeat_report_groups, requests_raw=DUPLICATE_REQUESTS)
    assert_same_rows(
        result_df,
        [
            (
                44.7,
                -31.7,
                LAMP_TYPE,
                DAY,
                4,
                timestamp_at(4, 0),
                timestamp_at(4, 8),
                "b",
                1,
            )
        ],
    )


def test_quick_closure_requires_non_negative_duration_under_one_day(ask):
    result_df = ask(queries.compare_quick_closures, requests_raw=DUPLICATE_REQUESTS)
    assert_same_rows(
        result_df,
        [(LAMP_TYPE, False, 2, 1, 0, 0.0, 3.0), (LAMP_TYPE, True, 3, 2, 1, 0.5, 0.75)],
    )


def test_integrity_checks_count_failing_rows_and_requests(ask):
    history = [
        fact("a"),
        fact("a", status="Completed", completion_days=-1.0),
        fact("b", area_number=2),
        fact("c", sr_category=None, completion_days=1.0),
    ]
    result_df = ask(
        queries.check_star_integrity,
        request_history=history,
        community_areas=[{"area_numbe": 1}, {"area_numbe": 2}],
        area_population=[{"area_number": 1, "side": "East", "population": 5}],
        sr_categories=[make_catalogue_entry()],
    )
    single_failure_checks = [
        "area_not_in_dimension",
        "pair_not_in_catalogue",
        "status_mismatch",
        "negative_completion",
    ]
    expected = [
        *((name, 1, 1) for name in single_failure_checks),
        ("open_and_completed", 2, 1),
        ("repeated_group", 2, 2),
    ]
    assert_same_rows(result_df, expected)


def test_backup_diff_reports_all_change_kinds_and_ignores_open_days(ask):
    names = ["aged", "changed", "completed", "reopened", "removed", "added"]
    before = {
        name: fact(name, created_date=DAY, latitude=float(i), open_days=1)
        for i, name in enumerate(names)
    }
    after = {
        name: make_request(name, latitude=float(i)) for i, name in enumerate(names)
    }
    del before["added"], after["removed"]
    before["reopened"] |= {"status": "Completed", "completion_days": 1.0}
    after["completed"] |= {"closed_date": timestamp_at(5, 0)}
    after["changed"] |= {"street_address": "2 N ELM ST"}
    tables = {
        "request_history": before.values(),
        "requests_raw": after.values(),
        "sr_categories": [make_catalogue_entry()],
    }
    expected = [
        (name, name, int(name in before), int(name in after)) for name in names[1:]
    ]
    assert_same_rows(ask(queries.diff_history_against_backup, **tables), expected)
