"""Test header-based CSV ingestion. All files, valid and malformed, are synthetic."""

from streetledger.plans import queries
from streetledger.sources import tables
from tests.support.comparing import assert_matches_specification, assert_same_rows
from tests.support.rows import make_file_lines, write_all_input_tables

TIMESTAMP = "2025-03-04T10:00:00"


def test_each_file_is_parsed_by_its_header_or_rejected(spark, tmp_path, warehouse):
    mixed_lines = [
        f'Open,x,{TIMESTAMP},"SR ""1"", a",4',
        "",
        f"Open,x,{TIMESTAMP},SR2",
        f"Open,x,{TIMESTAMP},,4",
        f",,{TIMESTAMP},SR3,four",
    ]
    lines = [
        *make_file_lines(
            "mixed.csv",
            'STATUS,note," Created_Date ",sr_number,created_hour',
            *mixed_lines,
        ),
        *make_file_lines(
            "plain.csv", "sr_number,created_date,note,note", f"SR4,{TIMESTAMP},,"
        ),
        *make_file_lines("undated.csv", "sr_number,status", "SR5,Open"),
        *make_file_lines("twice.csv", "sr_number,created_date,status,Status"),
        *make_file_lines("headless.csv", "lost", f"SR6,{TIMESTAMP}")[1:],
    ]
    data_dir = write_all_input_tables(tmp_path / "data", request_csv_lines=lines)
    loaded_df = queries.ingest_files_by_header(spark, data_dir, warehouse.path)
    assert_matches_specification(loaded_df, "ingest_files_by_header", data_dir)
    expected = [
        ("mixed.csv", 2, 'SR "1", a', "Open", 4),
        ("plain.csv", 2, "SR4", None, None),
    ]
    assert_same_rows(
        loaded_df.select("file_name", "line_no", "sr_number", "status", "created_hour"),
        expected,
    )
    assert_same_rows(
        warehouse[tables.REJECTED_REQUEST_LINES].read().drop("line"),
        [
            ("mixed.csv", 4, "field_count", None),
            ("mixed.csv", 5, "missing_value", "sr_number"),
            ("mixed.csv", 6, "bad_value", "created_hour"),
            ("undated.csv", 1, "missing_column", None),
            ("undated.csv", 2, "missing_column", None),
            ("twice.csv", 1, "repeated_column", None),
            ("headless.csv", 2, "no_header", None),
        ],
    )
    [file_metadata] = (
        warehouse[tables.REQUEST_FILES]
        .read()
        .filter("file_name = 'mixed.csv'")
        .collect()
    )
    assert (
        file_metadata.added_columns,
        len(file_metadata.missing_columns),
        file_metadata.refusal,
    ) == (["note"], 15, None)
    assert_same_rows(
        queries.load_request_csv(spark, data_dir, by_header=True),
        loaded_df.drop("file_name", "line_no"),
    )
