"""Synthetic row builders with defaults, so tests specify only the relevant columns."""

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from streetledger import schemas

Record = dict[str, Any]

LAMP_TYPE = "Road Lamp Dark"
BRANCH_TYPE = "Fallen Branch Pickup"

TABLE_SCHEMAS = {
    "requests_raw": schemas.RAW,
    "request_updates": schemas.UPDATES,
    "request_history": schemas.PROCESSED,
    "request_pages": schemas.PAGES,
    "weekly_pages": schemas.WEEKLY_PAGES,
    "request_csv_lines": schemas.LINES,
    "lookup_csv_lines": schemas.LINES,
    "sr_categories": schemas.CATEGORIES,
    "community_areas": schemas.AREAS,
    "area_population": schemas.POPULATION,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ISO_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def make_request(sr_number: str = "SR1", **columns: Any) -> Record:
    """Build a raw request whose defaults pass every cleaning rule."""
    defaults = {
        "sr_type": LAMP_TYPE,
        "owner_department": "Lighting",
        "status": "Open",
        "origin": "Web Form",
        "created_date": "2025-03-04 10:00",
        "last_modified_date": "2025-03-04 10:00",
        "street_address": "1 N ELM ST",
        "community_area": 1,
        "latitude": 44.7,
        "longitude": -31.7,
    }
    return {"sr_number": sr_number, **defaults, **columns}


def fact(sr_number: str = "SR1", **columns: Any) -> Record:
    """Build a row of the processed table, defaulting to an open request."""
    defaults = {
        "sr_type": LAMP_TYPE,
        "status": "Open",
        "created_date": "2024-03-04",
        "sr_category": "Roads",
        "sr_subcategory": "Lamps",
        "street_address": "1 N ELM ST",
        "area_number": 1,
        "latitude": 44.7,
        "longitude": -31.7,
    }
    return {"sr_number": sr_number, **defaults, **columns}


def make_catalogue_entry(
    sr_type: str | None = LAMP_TYPE,
    category: str | None = "Roads",
    subcategory: str | None = "Lamps",
) -> Record:
    """Build a catalogue row mapping a request type to its category and subcategory."""
    return {"sr_category": category, "sr_subcategory": subcategory, "sr_type": sr_type}


def make_page(page_id: int, body: str | None, **columns: Any) -> Record:
    """Build a landed response from the paginated source."""
    defaults = {
        "extract_id": 1,
        "page_offset": 0,
        "page_limit": 10,
        "attempt": 1,
        "fetched_at": "2025-11-02 19:00",
    }
    return {"page_id": page_id, "body": body, **defaults, **columns}


def make_file_lines(file_name: str, *lines: str) -> list[Record]:
    """Build one record per line of a landed file, numbered from 1."""
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


LOOKUP_LINES = [
    *make_file_lines(
        "categories.csv", "Category,Sub-Category,Type", f"Roads,Lamps,{LAMP_TYPE}"
    ),
    *make_file_lines("areas.csv", "AREA_NUMBE,COMMUNITY", "1,OAK PARK", "1,ELM PARK"),
]


def to_arrow_table(schema: schemas.Schema, records: Iterable[Record]) -> pa.Table:
    """Convert records to an Arrow table. Missing columns are null; dates and timestamps may be ISO strings."""
    records = list(records)

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [record.get(name) for record in records]
        parse = _ISO_PARSERS.get(dtype, str)
        return pa.array(
            [parse(value) if isinstance(value, str) else value for value in values],
            _ARROW_TYPES[dtype],
        )

    return pa.table({name: build_column(name, dtype) for name, dtype in schema.items()})


def write_input_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Append one Parquet file to each named input table and return ``data_dir`` as a string."""
    for name, records in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, then rename it so a running stream never reads a partial file.
        pq.write_table(
            to_arrow_table(TABLE_SCHEMAS[name], records), table_dir / ".landing"
        )
        (table_dir / ".landing").rename(table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


def write_all_input_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Call ``write_input_tables`` for every input table, writing empty files for those not provided."""
    return write_input_tables(
        data_dir, **{name: tables.get(name, []) for name in TABLE_SCHEMAS}
    )
