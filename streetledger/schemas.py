"""Table schemas shared across jobs."""

from collections.abc import Mapping

Schema = Mapping[str, str]

OPEN = "Open"
COMPLETED = "Completed"
CANCELED = "Canceled"
CLOSED = "Closed"

RAW: Schema = {
    "sr_number": "string",
    "sr_type": "string",
    "sr_short_code": "string",
    "owner_department": "string",
    "status": "string",
    "origin": "string",
    "created_date": "timestamp_ntz",
    "last_modified_date": "timestamp_ntz",
    "closed_date": "timestamp_ntz",
    "street_address": "string",
    "street_direction": "string",
    "street_name": "string",
    "street_type": "string",
    "community_area": "bigint",
    "created_hour": "int",
    "created_day_of_week": "int",
    "created_month": "int",
    "latitude": "double",
    "longitude": "double",
}

UPDATES: Schema = {**RAW, "fetched_at": "timestamp_ntz"}

STAGED: Schema = {
    "sr_number": "string",
    "sr_type": "string",
    "status": "string",
    "created_date": "date",
    "closed_date": "date",
    "completion_days": "double",
    "sr_category": "string",
    "sr_subcategory": "string",
    "street_address": "string",
    "area_number": "bigint",
    "latitude": "double",
    "longitude": "double",
}

PROCESSED: Schema = {
    "sr_number": "string",
    "sr_type": "string",
    "status": "string",
    "created_date": "date",
    "completion_days": "double",
    "closed_date": "date",
    "open_days": "bigint",
    "sr_category": "string",
    "sr_subcategory": "string",
    "street_address": "string",
    "area_number": "bigint",
    "latitude": "double",
    "longitude": "double",
}

# Readers derive open_days at read time, so rows stored with this schema never go stale.
PROCESSED_WITHOUT_OPEN_DAYS: Schema = {
    name: dtype for name, dtype in PROCESSED.items() if name != "open_days"
}

PAGES: Schema = {
    "page_id": "bigint",
    "extract_id": "bigint",
    "page_offset": "bigint",
    "page_limit": "int",
    "attempt": "int",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

WEEKLY_PAGES: Schema = {**PAGES, "run_date": "date"}

LINES: Schema = {"file_name": "string", "line_no": "bigint", "line": "string"}

CATEGORIES: Schema = {
    "sr_category": "string",
    "sr_subcategory": "string",
    "sr_type": "string",
}

AREAS: Schema = {"area_numbe": "bigint", "community": "string"}

POPULATION: Schema = {"area_number": "bigint", "side": "string", "population": "bigint"}

DATE_DIMENSION: Schema = {
    "calendar_date": "date",
    "month_number": "int",
    "month_name": "string",
    "year_number": "int",
    "quarter_label": "string",
    "week_start": "date",
    "month_start": "date",
    "quarter_start": "date",
    "year_start": "date",
}

AREA_DIMENSION: Schema = {
    "side": "string",
    "area_number": "bigint",
    "community_area": "string",
    "population": "bigint",
}


def select_fields(schema: Schema, *names: str) -> Schema:
    """Return a schema with only the named columns, in the order given."""
    return {name: schema[name] for name in names}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
