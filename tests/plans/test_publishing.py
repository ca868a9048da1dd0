from datetime import date

from streetledger.plans import publishing, queries, upkeep
from streetledger.schemas import POPULATION, PROCESSED, RAW
from streetledger.sources import tables
from streetledger.sources.snapshots import Snapshots
from tests.support.comparing import assert_matches_specification, assert_same_rows
from tests.support.rows import (
    LOOKUP_LINES,
    fact,
    make_file_lines,
    write_all_input_tables,
    make_request,
)


def test_star_schema_has_display_names_and_contiguous_date_dimension(
    spark, warehouse, tmp_path
):
    history_rows = [fact(created_date="2024-02-28"), fact(created_date="2024-03-01")]
    queries.publish_star_schema(
        spark,
        write_all_input_tables(tmp_path / "data", request_history=history_rows),
        warehouse.path,
    )
    assert (
        "SR Sub-Category"
        in spark.read.parquet(*warehouse[publishing.STAR_FACTS].paths()).columns
    )
    assert (
        "Community Area"
        in spark.read.parquet(*warehouse[publishing.STAR_AREAS].paths()).columns
    )
    dates_df = spark.read.parquet(*warehouse[publishing.STAR_DATES].paths()).select(
        "Date"
    )
    assert_same_rows(
        dates_df, [(date(2024, 2, 28),), (date(2024, 2, 29),), (date(2024, 3, 1),)]
    )


def test_refresh_republishes_only_affected_months_and_preserves_referential_integrity(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_csv_line(**overrides) -> str:
        record = make_request(**overrides, last_modified_date=None)
        return ",".join(str(record.get(column) or "") for column in RAW)

    batch_lines = [
        make_csv_line(created_date="2025-03-04T10:00:00"),
        make_csv_line(created_date="2025-03-06T10:00:00", status="Canceled"),
    ]
    data_dir = write_all_input_tables(
        tmp_path / "data",
        request_csv_lines=make_file_lines("batch.csv", ",".join(RAW), *batch_lines),
        lookup_csv_lines=LOOKUP_LINES,
        area_population=[{"area_number": 1, "side": "East", "population": 5}],
        request_history=[
            fact("old", created_date="2025-02-28"),
            fact("gone", created_date="2025-04-01"),
        ],
    )
    fact_table = warehouse[publishing.STAR_FACTS]
    date_table = warehouse[publishing.STAR_DATES]
    original_publish = Snapshots.publish
    published_paths = []

    def publish_and_check_integrity(snapshots: Snapshots, *args, **kwargs) -> None:
        original_publish(snapshots, *args, **kwargs)
        if "/star_" in snapshots.paths([""])[0]:
            assert (
                fact_table.read()
                .select("Created Date")
                .subtract(date_table.read().select("Date"))
                .isEmpty()
            )
            published_paths.append(fact_table.paths())

    monkeypatch.setattr(Snapshots, "publish", publish_and_check_integrity)
    queries.refresh_dashboard_tables(spark, data_dir, warehouse.path, run_date=None)
    monkeypatch.undo()
    dashboard_df = queries.refresh_dashboard_tables(
        spark, data_dir, warehouse.path, run_date=None
    )
    expected = [
        ("old", None, "Elm Park"),
        ("SR1", (date.today() - date(2025, 3, 4)).days, "Elm Park"),
    ]
    assert_same_rows(
        dashboard_df.select("sr_number", "open_days", "community_area"), expected
    )
    assert fact_table.paths()[0] == next(filter(None, published_paths))[0]
    assert (
        date_table.read().count()
        == warehouse[tables.DATE_DIMENSION].read().count()
        == 7
    )
    assert_same_rows(
        warehouse[tables.BACKUP].read().select("sr_number"), [("old",), ("gone",)]
    )


def test_monthly_summary_preserves_earlier_partitions_and_drops_empty_ones(
    warehouse, frame
):
    population_df = frame(POPULATION)
    upkeep.bootstrap_history(
        warehouse,
        frame(
            PROCESSED, *(fact(created_date=date(2025, month, 5)) for month in (1, 2, 3))
        ),
    )
    january_path = publishing.update_monthly_summary(warehouse, population_df).paths()[
        0
    ]
    upkeep.replace_tail(
        warehouse, frame(PROCESSED, fact("SR2", created_date="2025-02-20"))
    )
    for _ in range(2):
        summary_table = publishing.update_monthly_summary(warehouse, population_df)
        assert summary_table.paths()[0] == january_path
        counts_df = summary_table.read().select("month_start", "request_count")
        assert_same_rows(counts_df, [(date(2025, 1, 1), 1), (date(2025, 2, 1), 2)])
