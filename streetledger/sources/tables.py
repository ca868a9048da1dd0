"""Warehouse tables maintained by the batch jobs."""

from streetledger import schemas
from streetledger.sources.warehouse import TableSpec

# CSV options that round-trip whitespace, backslashes, line breaks and microseconds exactly.
LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_REJECTED_LINES = {
    "file_name": "string",
    "line_no": "bigint",
    "reason": "string",
    "column_name": "string",
    "line": "string",
}
_CREATED_DATE_PARTITIONING = {"month_of": "created_date", "order": ("created_date",)}

BATCH_CSV = TableSpec(
    "request_batch", schemas.RAW, file_format="csv", options=LOSSLESS_CSV
)
RAW = TableSpec("requests_raw", schemas.RAW)
CATEGORIES = TableSpec("sr_categories", schemas.CATEGORIES)
AREAS = TableSpec("community_areas", schemas.AREAS)
POPULATION = TableSpec("area_population", schemas.POPULATION)

SOURCED_REQUESTS = TableSpec(
    "requests_with_source", {"file_name": "string", "line_no": "bigint", **schemas.RAW}
)
REQUEST_FILES = TableSpec(
    "request_files",
    {
        "file_name": "string",
        "field_count": "int",
        "positions": "array<int>",
        "missing_columns": "array<string>",
        "added_columns": "array<string>",
        "refusal": "string",
    },
)

REJECTED_PAGES = TableSpec("rejected_pages", {**schemas.PAGES, "reason": "string"})
REJECTED_REQUEST_LINES = TableSpec("rejected_request_lines", _REJECTED_LINES)
REJECTED_CATEGORY_LINES = TableSpec("rejected_category_lines", _REJECTED_LINES)
REJECTED_AREA_LINES = TableSpec("rejected_area_lines", _REJECTED_LINES)

STAGED = TableSpec("requests_staged", schemas.STAGED)
RECENT = TableSpec("requests_recent", schemas.PROCESSED, order=("created_date",))
PROCESSED = TableSpec(
    "request_history", schemas.PROCESSED, **_CREATED_DATE_PARTITIONING
)
BACKUP = TableSpec(
    "request_history_backup", schemas.PROCESSED, **_CREATED_DATE_PARTITIONING
)
DELISTED_REQUESTS = TableSpec("request_history_delisted", schemas.PROCESSED)

REQUEST_VERSIONS = TableSpec(
    "request_versions",
    {
        "sr_number": "string",
        "version_no": "int",
        **schemas.select_fields(schemas.RAW, "status", "sr_type", "community_area"),
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
)

DATE_DIMENSION = TableSpec("date_dimension", schemas.DATE_DIMENSION)
AREA_DIMENSION = TableSpec(
    "area_dimension",
    schemas.AREA_DIMENSION,
    order=("side", "area_number"),
    is_small=True,
)
