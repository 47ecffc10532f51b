"""Input and output schemas, defined independently so that tests catch errors in the library's own definitions."""

from typing import NamedTuple


class Column(NamedTuple):
    """A column of an input file."""

    name: str
    header: str
    type: str = "string"
    required: bool = False


MISSING_TOKENS = set(
    "#N/A,#N/A N/A,#NA,-1.#IND,-1.#QNAN,-NaN,-nan,1.#IND,1.#QNAN,<NA>,N/A,NA,NULL,NaN,None,n/a,nan,null".split(
        ","
    )
)

FILE_COLUMNS = {
    "enrollments": [
        Column("event_label", "Event", required=True),
        Column("client_id", "Client ID", "bigint", required=True),
        Column("first_name", "First Name"),
        Column("last_name", "Last Name"),
        Column("family_members", "# Enrolled Family Members", "int"),
        Column("program_name", "Program Name", required=True),
        Column("begin_date", "Begin Date", "date"),
        Column("days_enrolled", "Days Enrolled", "int"),
        Column("move_in_date", "Move-In Date", "date", required=True),
        Column("assigned_staff", "Case Manager", required=True),
        Column("days_since_recert", "Days since Last Recert/Update", "double"),
        Column("shallow_subsidy", "Receiving Shallow Subsidy"),
        Column("referred_hudvash", "Referred From HUD-VASH"),
        Column("soar_connection", "Connection With SOAR"),
        Column("last_note", "Last Case Note Date Per Prog", required=True),
        Column("pqi_review", "PQI Review"),
        Column("peer_review", "Peer Review"),
        Column("office_location", "Current Office Location"),
    ],
    "referrals": [
        Column("client_ref", "CW Client ID", required=True),
        Column("referral_status", "Referral Status", required=True),
    ],
    "roster": [
        Column("login_name", "Login Name", required=True),
        Column("last_name", "Last Name", required=True),
        Column("first_name", "First Name", required=True),
        Column("job_type", "Job Type"),
    ],
    "masks": [
        Column("program_pattern", "Program Name", required=True),
        Column("match_type", "Match Type"),
        Column("show_soar", "Connection With SOAR"),
        Column("show_subsidy", "Current Receive ShallowSub"),
        Column("show_hudvash", "Referred From HUDVASH"),
        Column("show_recert", "Last 90 Day Recert"),
        Column("show_legal", "Received Legal Assistance"),
        Column("show_housed", "Housed Not Housed"),
    ],
    "routes": [
        Column(name, name, required=True)
        for name in ("tab_name", "match_type", "match_value")
    ],
}

# Columns of the full layout, in order: (column name, display name, included in the reduced layout).
DISPLAY_COLUMNS = [
    ("client_id", "Client ID", True),
    ("first_name", "First Name", True),
    ("last_name", "Last Name", True),
    ("family_members", "# Enrolled Family Members", True),
    ("program_name", "Program Name", True),
    ("begin_date", "Begin Date", True),
    ("days_enrolled", "Days Enrolled", True),
    ("move_in_date", "Move-In Date", False),
    ("assigned_staff", "Assigned Staff", True),
    ("staff_job_type", "Staff Job Type", True),
    ("last_recert_date", "Last 90 Day Recert", False),
    ("days_since_recert", "Days since Last Recert/Update", False),
    ("shallow_subsidy", "Current Receive ShallowSub", False),
    ("referred_hudvash", "Referred From HUDVASH", False),
    ("soar_connection", "Connection With SOAR", False),
    ("legal_assistance", "Received Legal Assistance", True),
    ("days_no_contact", "Days With no Service/Contact", True),
    ("housed_status", "Housed Not Housed", False),
    ("pqi_review", "PQI Review", True),
    ("peer_review", "Peer Review", True),
]


def get_display_columns(layout: str, missing_columns: list[str]) -> dict[str, str]:
    """Map each column of a tab to its display name, in output order."""
    columns = [
        (name, header)
        for name, header, in_reduced in DISPLAY_COLUMNS
        if name not in missing_columns and (in_reduced or layout != "reduced")
    ]
    return dict(
        columns[:9]
        + [("office_location", "Location")] * (layout == "location")
        + columns[9:]
    )
