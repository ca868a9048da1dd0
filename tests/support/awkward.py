"""Generate small input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed pages and CSV lines. Values are sampled from short
lists so that ties, duplicates, nulls and conflicting values occur in combination.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from streetledger import schemas
from tests.support.rows import (
    BRANCH_TYPE,
    LAMP_TYPE,
    Record,
    make_file_lines,
    make_catalogue_entry,
    make_page,
)

_TYPE_WITH_QUOTES = 'Late Music, "Licensed" Venue'
_TYPES = (
    [LAMP_TYPE] * 6
    + [BRANCH_TYPE] * 3
    + [
        "Hazardous Tree Report",
        _TYPE_WITH_QUOTES,
        "Aircraft Noise Complaint",
        " road lamp dark",
        "Unlisted",
        "",
        None,
    ]
)
_STATUSES = (
    ["Open"] * 5 + ["Completed"] * 7 + ["Canceled", "Closed", "completed", "", None]
)
_TEXTS = [
    "1 N ELM ST",
    " 1  n Elm st ",
    "63RD O'ALDEY-ON-SEA",
    "(THE)ÉLV/øst",
    'A "B", C\\',
    "\\N",
    "#2",
    " ",
    "",
    "null",
    "\U0001f6a7",
    "�",
    None,
]
_AREAS = [1, 1, 1, 2, 2, 3, 4, 5, 6, 99, -1, None]
_COORDINATES = [(44.7, -31.7)] * 8 + [
    (0.0, 0.0),
    (-0.0, 0.0),
    (-31.7, 44.7),
    (44.7, None),
    (None, -31.7),
    (None, None),
    (44.705, -31.705),
    (44.71, -31.71),
]
# Includes year and month boundaries and common daylight saving time transition dates.
_START_TIMES = [
    datetime(2024, 12, 31, 22),
    datetime(2025, 1, 31, 23),
    datetime(2025, 3, 9, 1),
    datetime(2025, 6, 30, 22),
    datetime(2025, 8, 15),
    datetime(2025, 11, 2),
    datetime(2025, 11, 20),
]
_TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 30, 60, 120, 181, 240, 360, 1440, 1500, 2940)
]
_TIME_JITTERS = [timedelta(0)] * 4 + [
    timedelta(microseconds=1),
    timedelta(seconds=-0.5),
]
# Includes rounding ties at both 0.01-day and whole-day precision.
_SECONDS_TO_CLOSE = [
    0,
    0.9,
    -0.9,
    431,
    432,
    -432,
    12_528,
    42_768,
    43_200,
    -43_200,
    86_400,
    604_800,
    1_209_600,
    4e6,
]


def _generate_sr_number(random: Random, prefix: str, num_ids: int) -> str:
    return random.choice(
        [f"{prefix}{random.randrange(num_ids)}"] * 20 + [f"{prefix}0"] * 3 + ["", "é0"]
    )


def _generate_coordinates(random: Random) -> Record:
    nearby = round(44.7 + random.uniform(0, 0.002), 6), round(
        -31.7 + random.uniform(0, 0.002), 6
    )
    distant = round(44.7 + random.uniform(0, 0.04), 3), round(
        -31.7 + random.uniform(0, 0.04), 3
    )
    return dict(
        zip(
            ("latitude", "longitude"),
            random.choice([*_COORDINATES, *[nearby] * 8, *[distant] * 3]),
        )
    )


def _generate_request(random: Random) -> Record:
    created = (
        random.choice(_START_TIMES)
        + random.choice(_TIME_OFFSETS)
        + random.choice(_TIME_JITTERS)
    )
    closed = created + timedelta(seconds=random.choice(_SECONDS_TO_CLOSE))
    return {
        "sr_number": _generate_sr_number(random, "SR", 700),
        "sr_type": random.choice(_TYPES),
        "sr_short_code": random.choice(["A", "b", None]),
        "owner_department": random.choice(["Lighting", "Parks", "", None]),
        "status": random.choice(_STATUSES),
        "origin": random.choice(["Web Form", "Telephone", None]),
        "created_date": created,
        "last_modified_date": random.choice(
            [None, created, closed, _START_TIMES[-1] + random.choice(_TIME_OFFSETS)]
        ),
        "closed_date": random.choice([None, closed, closed]),
        "street_address": random.choice(_TEXTS),
        "street_direction": random.choice(["N", None]),
        "street_name": random.choice(_TEXTS),
        "street_type": random.choice(["ST", "st.", None]),
        "community_area": random.choice(_AREAS),
        "created_hour": random.choice([created.hour] * 5 + [24, None]),
        "created_day_of_week": random.choice(
            [created.isoweekday() % 7 + 1] * 6 + [0, 8, -1, None]
        ),
        "created_month": random.choice([created.month] * 5 + [13, None]),
        **_generate_coordinates(random),
    }


def _generate_requests(
    random: Random, num_rows: int, existing_rows: list[Record]
) -> list[Record]:
    """Generate a mix of new rows, exact duplicates and near-duplicates that differ in one column."""
    rows = [_generate_request(random)]
    while len(rows) < num_rows:
        new_row = _generate_request(random)
        base_row = random.choice(rows + existing_rows)
        column = random.choice(list(schemas.RAW))
        rows.append(
            random.choice(
                [
                    new_row,
                    new_row,
                    new_row,
                    base_row,
                    {**base_row, column: new_row[column]},
                ]
            )
        )
    return rows


def _generate_fact(random: Random) -> Record:
    year_month = random.choice(
        [
            (2022, 12),
            (2023, 1),
            (2023, 7),
            (2023, 12),
            (2024, 1),
            (2024, 7),
            (2024, 12),
            (2026, 1),
        ]
    )
    created = date(*year_month, random.choice([1, 1, 2, 4, 5, 15, 30, 31]))
    completion_days = random.choice(
        [None, None, 0.0, -0.0, -1.5, 0.25, 1.0, 7.0, 7.01, 30.0, 400.5]
    )
    return {
        "sr_number": _generate_sr_number(random, "SR", 900),
        "sr_type": random.choice([name for name in _TYPES if name is not None]),
        "status": random.choice(
            ["Open" if completion_days is None else "Completed"] * 6
            + ["Open", "Completed", "open"]
        ),
        "created_date": created,
        "completion_days": completion_days,
        "closed_date": random.choice(
            [None, created + timedelta(days=round(completion_days or 0))]
            + [created] * (completion_days is None)
        ),
        "open_days": random.choice([None, 3]),
        "sr_category": random.choice(["Roads", "Roads", "Trees", "roads", None]),
        "sr_subcategory": random.choice(["Lamps", "Lamps", "Care", None]),
        "street_address": random.choice([*_TEXTS, f"{random.randrange(30)} OAK RD"]),
        "area_number": random.choice(_AREAS),
        **_generate_coordinates(random),
    }


def _generate_history(random: Random, num_rows: int) -> list[Record]:
    rows = [_generate_fact(random)]
    while len(rows) < num_rows:
        new_row = _generate_fact(random)
        base_row = random.choice(rows)
        column = random.choice(list(schemas.PROCESSED))
        row = random.choice([new_row, new_row, {**base_row, column: new_row[column]}])
        if row not in rows:
            rows.append(row)
    return rows


def _to_source_record(random: Random, row: Record) -> dict[str, str | None]:
    """Serialize a request's values in the source format, occasionally injecting malformed values."""
    malformed_values = [
        "",
        "NaN",
        " 1",
        "1e3",
        "1.",
        "+1",
        "99999999999",
        "2025-02-30T10:00:00",
        "2025-03-04 10:00:00",
    ]
    serialized = {
        name: (
            value.isoformat()
            if isinstance(value, datetime)
            else value if value is None else str(value)
        )
        for name, value in row.items()
    }
    return serialized | {
        name: random.choice(malformed_values)
        for name in serialized
        if random.random() < 0.015
    }


def _generate_pages(random: Random, rows: list[Record]) -> list[Record]:
    def generate_record() -> Record:
        row = random.choice(rows)
        payload = {
            name: text
            for name, text in _to_source_record(random, row).items()
            if text is not None or random.random() < 0.5
        }
        numeric_fields = {name: row[name] for name in ("latitude", "community_area")}
        return payload | random.choice(
            [
                {},
                {},
                numeric_fields,
                {"location": {"latitude": 1.5, "sr_number": "inner"}},
            ]
        )

    def generate_body(num_records: int) -> str | None:
        valid_body = json.dumps(
            [generate_record() for _ in range(num_records)],
            ensure_ascii=random.random() < 0.5,
        )
        malformed_bodies = [
            None,
            "",
            valid_body[:-1],
            f"{valid_body}]",
            json.dumps(generate_record()),
            "[1]",
            "[{},null]",
            "[[]]",
            "null",
        ]
        return random.choice(
            [
                valid_body,
                valid_body,
                valid_body,
                f" {valid_body}\n",
                random.choice(malformed_bodies),
            ]
        )

    responses = [
        {
            "extract_id": extract_id,
            "page_offset": offset,
            "attempt": attempt,
            "body": generate_body(0 if offset == 20 else 10),
        }
        for extract_id in range(16)
        for offset in (0, 10, 20)
        for attempt in range(1, random.choice([1, 2, 2, 2, 2, 2, 3, 4]))
    ]
    return [
        make_page(page_id, **response) for page_id, response in enumerate(responses)
    ]


def _format_csv_line(fields: list[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_request_lines(random: Random, rows: list[Record]) -> list[Record]:
    header = ",".join(schemas.RAW)

    def generate_line() -> str:
        line = _format_csv_line(
            list(_to_source_record(random, random.choice(rows)).values())
        )
        return random.choice(
            [line] * 30
            + ["", " ", header, f"{line},", line.rpartition(",")[0], "," * 18]
        )

    return [
        row
        for name in ("a.csv", "b.csv")
        for row in make_file_lines(name, header, *(generate_line() for _ in range(200)))
    ]


def _make_catalogue() -> list[Record]:
    return [
        make_catalogue_entry(LAMP_TYPE),
        make_catalogue_entry(LAMP_TYPE),
        make_catalogue_entry(LAMP_TYPE, "Roads", "Care"),
        make_catalogue_entry(LAMP_TYPE, None, None),
        make_catalogue_entry(BRANCH_TYPE, "Trees", "Care"),
        make_catalogue_entry(BRANCH_TYPE, "Trees", None),
        make_catalogue_entry("Hazardous Tree Report", None, "Care"),
        make_catalogue_entry(_TYPE_WITH_QUOTES, "Trade, Licensing", ""),
        make_catalogue_entry("Aircraft Noise Complaint", "Airfield", "Noise"),
        make_catalogue_entry("UNLISTED "),
        make_catalogue_entry(""),
        make_catalogue_entry(None),
    ]


def _make_lookup_lines() -> list[Record]:
    category_lines = [
        _format_csv_line(list(row.values())) for row in _make_catalogue()[1:]
    ]
    area_lines = [
        "1,x,ELM",
        "1,x,ELM",
        '2,,"SPIT, THE"',
        "3,x,",
        "",
        "x,x,OAK",
        ",x,OAK",
        "4,ASH",
        "5,x,ASH,",
    ]
    return [
        *make_file_lines(
            "categories.csv",
            "a,b,c",
            *category_lines,
            category_lines[0],
            "",
            "Roads,Unlisted",
            "a,b,Unlisted,",
        ),
        *make_file_lines("areas.csv", "AREA_NUMBE,SHAPE_AREA,COMMUNITY", *area_lines),
        *make_file_lines("notes.csv", "a,b,c", "Roads,Lamps,Unlisted"),
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate the edge-case input tables, keyed by table name."""
    random = Random(seed)
    raw_rows = _generate_requests(random, 1200, [])
    fetch_times = [
        datetime(2025, 11, 9, 19),
        datetime(2025, 11, 16, 19),
        datetime(2025, 11, 16, 19, 0, 0, 1),
    ]
    side_by_area = {1: "East", 2: "East", 3: "West", 4: "east", 6: "Empty", 7: "Quiet"}
    return {
        "requests_raw": raw_rows,
        "request_updates": [
            {**row, "fetched_at": random.choice(fetch_times)}
            for row in _generate_requests(random, 600, raw_rows)
        ],
        "request_history": _generate_history(random, 1200),
        "request_pages": _generate_pages(random, raw_rows),
        "request_csv_lines": _generate_request_lines(random, raw_rows),
        "lookup_csv_lines": _make_lookup_lines(),
        "sr_categories": _make_catalogue(),
        "community_areas": [
            {"area_numbe": area_number, "community": name}
            for area_number, name in enumerate(_TEXTS, -7)
        ],
        "area_population": [
            {"area_number": area, "side": side, "population": area % 6 * 1000}
            for area, side in side_by_area.items()
        ],
    }
