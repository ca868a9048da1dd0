import json
from datetime import date, datetime
from pathlib import Path

from streetledger.plans import loading
from streetledger.schemas import PAGES, RAW
from streetledger.sources import tables
from streetledger.sources.inputs import Inputs
from tests.support.comparing import assert_same_rows
from tests.support.rows import make_page


def test_csv_batch_round_trips_special_characters(warehouse, frame):
    # Synthetic addresses that exercise CSV quoting, escaping and encoding.
    addresses = [
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        " ",
        " a ",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "#",
        "\\N",
        "\0",
        "﻿é",
    ]
    created_at = "2025-03-09T02:30:00.000001"
    records = [
        {"sr_number": text, "street_address": text, "created_date": created_at}
        for text in [*addresses, "sr_number"]
    ]
    batch = loading.extract_batch(
        warehouse, frame(PAGES, make_page(1, json.dumps(records))), date(2025, 1, 1)
    )
    expected = [
        (row["sr_number"], row["street_address"], datetime.fromisoformat(created_at))
        for row in records
    ]
    assert_same_rows(
        batch.read().select("sr_number", "street_address", "created_date"), expected
    )
    [csv_path] = Path(*batch.paths()).glob("*.csv")
    assert csv_path.read_text("utf-8").startswith(",".join(RAW) + "\n")


def test_quarantines_malformed_pages_and_skips_rows_with_null_sr_number(
    warehouse, frame
):
    records = [
        {"sr_number": sr_number, "created_date": "2025-03-04T10:00:00"}
        for sr_number in ("SR1", None)
    ]
    pages_df = frame(
        PAGES,
        make_page(1, json.dumps(records)),
        make_page(2, None),
        make_page(3, json.dumps(records)[:-1]),
    )
    assert (
        loading.extract_batch(warehouse, pages_df, date(2025, 1, 1)).read().count() == 2
    )
    assert_same_rows(
        warehouse[tables.REJECTED_PAGES].read().select("page_id"), [(2,), (3,)]
    )
    assert_same_rows(
        loading.load_batch(warehouse).read().select("sr_number"), [("SR1",)]
    )


def test_loaded_rejected_and_skipped_counts_reconcile_after_rerun(
    spark, warehouse, awkward_dir
):
    lines_df = Inputs(spark, awkward_dir).request_lines
    loading.load_requests(warehouse, lines_df)
    loaded_count = loading.load_requests(warehouse, lines_df).read().count()
    rejected_count = warehouse[tables.REJECTED_REQUEST_LINES].read().count()
    assert loaded_count and rejected_count
    assert (
        loaded_count
        + rejected_count
        + lines_df.filter("line_no = 1 OR line = ''").count()
        == lines_df.count()
    )
