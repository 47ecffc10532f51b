"""Generate small tables by sampling edge-case values. All data, including the corrupt files, is synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from hearthroll.schema import ENROLLMENT_FIELDS
from tests.builders import (
    EXPORT_HEADERS,
    REFERRAL_HEADERS,
    ROSTER_HEADERS,
    RawCell,
    drop,
    make_workbook,
    write_tables,
)

ANSWERS = [
    None,
    "",
    " ",
    "Yes",
    "no",
    "\xa0NO\t",
    "N",
    "0",
    'said "later",\nthen\r\nleft\r',
    "#1 \\ ñ 😀",
]
DATES = [
    None,
    date.min,
    date(1582, 10, 10),
    date(2025, 12, 31),
    date(2026, 3, 8),
    date(2026, 6, 1),
    date(2026, 6, 2),
]

# Archived exports as (week offset, export number, arrival delay in days).
EXPORT_VERSIONS = [
    (0, 1, 0),
    (1, 1, 0),
    (1, 3, 20),
    (2, 1, 9),
    (3, 1, 0),
    (5, 2, 0),
    (5, 1, 4),
    (6, 1, 0),
]

EXPORT_VALUES = {
    "event_label": [
        None,
        "",
        "At Entry",
        "At Entry",
        "At Exit",
        "ZAT Exit",
        "At Exit ",
        "follow-up",
        "Évaluation",
    ],
    "client_id": [None, 0, -1, 2**63 - 1, *range(1, 12), *[99999] * 7],
    "first_name": [None, " ", "Ína", " ÍNA\t", "Ina", "Bo", "Cy", "Di", "Ed"],
    "last_name": [None, "", "O'Dell, Jr.", "Voss", "VOSS ", "Wren"],
    "family_members": [None, -1, 0, 1, 4, 99],
    "program_name": [
        *(
            None,
            "",
            " ",
            "Ash RRH ",
            "ash rrh",
            "Ash RH",
            "Ash Night RRH",
            "Ash night",
            "Line (A)",
            "Line-CES",
        ),
        *(
            "AÑIL PSH",
            "Family Services",
            "it's ${x} \\d",
            "Alderwyn-Levy-RRH 4725",
            "😀" * 60,
        ),
        *["Ash RRH"] * 14,
    ],
    "begin_date": DATES,
    "days_enrolled": [None, -5, 0, 2**31 - 1],
    "move_in_date": [None, None, *DATES],
    "assigned_staff": [
        None,
        "",
        "\t",
        "kim",
        " kim\xa0",
        "KIM",
        "éva",
        "ÉVA",
        "lee",
        "gone",
        "intake_queue",
    ],
    "days_since_recert": [
        None,
        0.0,
        12.9,
        -2.5,
        76.0,
        75.9,
        1e9,
        -1e9,
        739767.9,
        739768.0,
        float("nan"),
        float("inf"),
    ],
    "shallow_subsidy": ANSWERS,
    "referred_hudvash": ANSWERS,
    "soar_connection": ANSWERS,
    "last_note": [
        *(
            None,
            "",
            "pending",
            "5/4/26",
            "2026-02-30",
            "2026-05-01 24:00",
            "4/1/2026 0:30 AM",
            "2026-5-1",
        ),
        *(
            "2026-05-01",
            "5/1/2026 12:00 AM",
            "2026-05-01 10:00",
            " 2026-03-08T02:30:00.25\t",
            "3/8/2026 2:30",
        ),
        *("03/01/2026 12:05:09 PM", "2026-06-01 10:00", "2026-06-02", "2026-04-03"),
    ],
    "pqi_review": ANSWERS,
    "peer_review": ANSWERS,
    "office_location": [None, "", "Pond", "MILLPOND ", "Hill"],
}

CLIENT_REFS = [
    *("1", " 2 ", "3.0", "0004", "5e0", "0.6E+1", "-0", "99999", "555", str(2**63 - 1)),
    *(None, "", "7.5", "1,1", "8d", "ID-9", str(2**63)),
]

ROSTER = [
    (1, "kim", "Old", "Name", "Intern"),
    (2, " kim ", " Kim", "Bo ", None),
    (3, "éva", "Roth", " ", " Peer "),
    (4, "Éva", "Roth", "Éva", "Peer"),
    (5, None, "No", "Login", "Peer"),
    (6, "lee", "Lee", "Ann", "Peer"),
    (7, "intake_queue", "Queue", None, None),
]

MASK_RULES = [
    (1, " Ash RRH\xa0", None, "no", " N ", None, "FALSE", "0", "maybe"),
    (2, "CES", " Contains ", "No", "Yes", "No", "Yes", "No", "No"),
    (3, "CES", "contains", "No", "Yes", "Yes", "Yes", "Yes", "Yes"),
    (4, "Line (A)", "contains", "No", "No", "No", "No", "No", "No"),
    (5, "^$|añil", "CONTAINS", "Yes", "No", "Yes", "Yes", "Yes", "Yes"),
    (6, "ash", "prefix", "No", "No", "No", "No", "No", "No"),
    (7, " ", "contains", "No", "No", "No", "No", "No", "No"),
    (8, "it's ${x} \\d", "exact", "Yes", "Yes", "No", "Yes", "Yes", "Yes"),
    (9, "rrh$", "contains", "Yes", "Yes", "Yes", "Yes", "Yes", "No"),
]

ROUTING_RULES = [
    (1, "Ash", "prefix", "Ash"),
    (2, "Ash", "exclude_contains", "night"),
    (3, "Line", "prefix", "Line ("),
    (4, "Line", "contains", "ces$"),
    (5, "Pond", "location_contains", "pond"),
    (6, "Pond", "location_contains", "pond"),
    (7, "Añil/it's ${x}", "contains", "añil|\\$\\{"),
    (8, "ash", "prefix", None),
    (9, "ash", "require_contains", "rrh"),
    (10, "ash", "require_contains", "^a.h"),
    (11, "No includes", "require_contains", "Ash"),
    (12, "Unknown type", "Prefix", "Ash"),
    (13, " ", "prefix", "Ash"),
    (14, None, "contains", ""),
    (15, "All", "exclude_contains", "Ash"),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all input tables and return their directory path."""
    rng = random.Random(seed)

    def make_export_row() -> dict:
        return {column: rng.choice(values) for column, values in EXPORT_VALUES.items()}

    enrollments = [make_export_row() for _ in range(400)]
    enrollments += rng.sample(enrollments, 40)

    archive = []
    for week, export_no, days_late in EXPORT_VERSIONS:
        exported_at = datetime(2026, 4, 13) + timedelta(weeks=week)
        export_metadata = {
            "export_date": exported_at.date(),
            "export_no": export_no,
            "received_at": exported_at + timedelta(days=days_late),
        }
        for _ in range(60):
            stable_fields = {
                "client_id": rng.choice([None, 1, 2, 3]),
                "last_note": "2026-01-05",
                "assigned_staff": "kim",
            }
            archive.append(
                {
                    "src_row": len(archive),
                    **export_metadata,
                    **make_export_row(),
                    **rng.choice([{}, stable_fields]),
                }
            )
    archive += rng.sample(archive, 30)

    referrals = [
        {
            "client_ref": rng.choice(CLIENT_REFS),
            "referral_status": rng.choice(
                [None, "Approved", "Approved", "approved", "Approved ", "Denied"]
            ),
            "referral_date": rng.choice(DATES),
            "matter": rng.choice([None, "", "Eviction"]),
        }
        for _ in range(70)
    ]
    return write_tables(
        output_dir,
        enrollments=enrollments,
        enrollment_archive=archive,
        legal_referrals=referrals + referrals[:15],
        staff_roster=ROSTER,
        mask_rules=MASK_RULES,
        routing_rules=ROUTING_RULES,
        export_files=_make_edge_case_files(rng),
    )


def _make_edge_case_files(rng: random.Random) -> list[dict]:
    def to_cell_value(value: object) -> object:
        if isinstance(value, str):
            return value.replace("\r", "")
        return value if value is None or isinstance(value, int) else str(value)

    def make_export(*excluded_columns: str) -> bytes:
        fields = [
            field for field in ENROLLMENT_FIELDS if field.name not in excluded_columns
        ]
        rng.shuffle(fields)
        rows = [
            [to_cell_value(rng.choice(EXPORT_VALUES[field.name])) for field in fields]
            for _ in range(25)
        ]
        return make_workbook([f" {field.header}\xa0" for field in fields], *rows)

    routes_csv = 'match_value,tab_name,match_type\r\n\r\n"Ash, ""A""|\nrrh",NA,contains\r\nAsh,Short\r\n,Pond,prefix,x\r\n'
    invalid_routes_csv = b"tab_name,match_type,match_value\nAll,contains,(\nAsh,prefix,(\nAsh,require_contains,[\n"
    malformed_row = [
        "At Entry",
        "12.0",
        "Ash RRH",
        "TBD",
        " kim ",
        RawCell('s="1"><v>46000.5</v>'),
        7,
        "stray",
    ]
    file_overrides = [
        {
            "enrollments/export.xlsx": make_export(),
            "enrollments/~$export.xlsx": b"lock",
            "enrollments/.hidden.xlsx": b"",
            "enrollments/OLD.XLSX": b"",
            "referrals/legal.xlsx": make_workbook(
                REFERRAL_HEADERS, *([ref, "Approved"] for ref in CLIENT_REFS)
            ),
            "roster/b.xlsx": b"not chosen",
            "roster/B.xlsx": make_workbook(
                [*ROSTER_HEADERS, "Job Type"], *(entry[1:] for entry in ROSTER)
            ),
            "masks/rules.xlsx": make_workbook(
                [
                    "Program Name",
                    "Match Type",
                    "Connection With SOAR",
                    "Last 90 Day Recert",
                ],
                ["rrh", " CONTAINS", 0, RawCell('t="b"><v>0</v>')],
                [" ", "contains", "No"],
                ["(", "Fuzzy", "N/A", "No"],
            ),
            "routes/rules.csv": routes_csv.encode(),
            "other/rules.xlsx": b"",
        },
        {
            "enrollments/export.xlsx": make_export(
                "first_name", "days_since_recert", "soar_connection", "office_location"
            )
        },
        {
            "enrollments/export.xlsx": make_export(
                "last_name", "begin_date", "pqi_review"
            ),
            "routes/rules.csv": b"",
        },
        {
            "enrollments/export.xlsx": make_workbook(
                [*EXPORT_HEADERS, "Client ID"],
                [],
                malformed_row,
                ["N/A", "null"],
                malformed_row,
            )
        },
        {
            "enrollments/export.xlsx": make_workbook(EXPORT_HEADERS),
            "routes/rules.csv": b"only,a,header\n",
        },
        {
            "roster/users.xlsx": make_workbook(["Login Name"], ["kim"]),
            "masks/rules.xlsx": make_workbook(["Program"], ["Ash"]),
        },
        {
            "enrollments/second.xlsx": make_workbook(EXPORT_HEADERS),
            "roster/users.xlsx": b"<html>",
        },
        {"referrals/legal.xlsx": None},
        {
            "roster/users.xlsx": make_workbook(
                ROSTER_HEADERS, ["kim", "Kim", "Bo"], cut=5
            )
        },
        {
            "routes/rules.csv": "tab_name,match_type,match_value\nAñil,prefix,A".encode(
                "latin-1"
            )
        },
        {"routes/rules.csv": b"tab_name, match_type,match_value\nAsh,prefix,A"},
        {
            "enrollments/export.xlsx": make_workbook(
                [header.lower() for header in EXPORT_HEADERS], ["At Entry", "x"]
            )
        },
        {"referrals/legal.xlsx": make_workbook()},
        {
            "enrollments/export.xlsx": make_workbook(
                EXPORT_HEADERS, ["At Entry", 1], ["At Entry", "12.5"], ["At Entry", " "]
            )
        },
        {
            "masks/rules.xlsx": make_workbook(
                ["Program Name", "Match Type"], ["Ash (", "contains"]
            )
        },
        {"routes/rules.csv": invalid_routes_csv},
        {
            "enrollments/export.xlsx": None,
            "referrals/legal.xlsx": None,
            "other/notes.txt": b"nothing yet",
        },
        {"referrals/legal.xlsx": make_workbook([], REFERRAL_HEADERS, [1, "Approved"])},
    ]
    return [
        file
        for drop_id, files in enumerate(file_overrides, 1)
        for file in drop(drop_id, files)
    ]
