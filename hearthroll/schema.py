"""Input and report schemas, including each column's spreadsheet header."""

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame


class Field(NamedTuple):
    """A column definition: internal name, Spark type, spreadsheet header and whether it is required in the input."""

    name: str
    type: str
    header: str = ""
    required: bool = False


ENROLLMENT_KEY = ("client_id", "program_name")
ALL_TAB = "All"

SOURCE_ROW = Field("src_row", "bigint", required=True)
RULE_NO = Field("rule_no", "bigint", required=True)

# Enrollment export.
ENROLLMENT_FIELDS = (
    Field("event_label", "string", "Event", required=True),
    Field("client_id", "bigint", "Client ID", required=True),
    Field("first_name", "string", "First Name"),
    Field("last_name", "string", "Last Name"),
    Field("family_members", "int", "# Enrolled Family Members"),
    Field("program_name", "string", "Program Name", required=True),
    Field("begin_date", "date", "Begin Date"),
    Field("days_enrolled", "int", "Days Enrolled"),
    Field("move_in_date", "date", "Move-In Date", required=True),
    Field("assigned_staff", "string", "Case Manager", required=True),
    Field("days_since_recert", "double", "Days since Last Recert/Update"),
    Field("shallow_subsidy", "string", "Receiving Shallow Subsidy"),
    Field("referred_hudvash", "string", "Referred From HUD-VASH"),
    Field("soar_connection", "string", "Connection With SOAR"),
    Field("last_note", "string", "Last Case Note Date Per Prog", required=True),
    Field("pqi_review", "string", "PQI Review"),
    Field("peer_review", "string", "Peer Review"),
    Field("office_location", "string", "Current Office Location"),
)

# Legal aid referral export.
REFERRAL_FIELDS = (
    Field("client_ref", "string", "CW Client ID", required=True),
    Field("referral_status", "string", "Referral Status", required=True),
)

# Staff roster: the case management system's user list.
ROSTER_FIELDS = (
    Field("login_name", "string", "Login Name", required=True),
    Field("last_name", "string", "Last Name", required=True),
    Field("first_name", "string", "First Name", required=True),
    Field("job_type", "string", "Job Type"),
)

# Manually maintained mask rules that control which fields are visible for each program.
MASK_FIELDS = (
    Field("program_pattern", "string", "Program Name", required=True),
    Field("match_type", "string", "Match Type"),
    Field("show_soar", "string", "Connection With SOAR"),
    Field("show_subsidy", "string", "Current Receive ShallowSub"),
    Field("show_hudvash", "string", "Referred From HUDVASH"),
    Field("show_recert", "string", "Last 90 Day Recert"),
    Field("show_legal", "string", "Received Legal Assistance"),
    Field("show_housed", "string", "Housed Not Housed"),
)

# Manually maintained rules that route rows to tabs.
ROUTE_FIELDS = (
    Field("tab_name", "string", "tab_name", required=True),
    Field("match_type", "string", "match_type", required=True),
    Field("match_value", "string", "match_value", required=True),
)

# Report columns, in display order.
REPORT_FIELDS = (
    Field("client_id", "bigint", "Client ID"),
    Field("first_name", "string", "First Name"),
    Field("last_name", "string", "Last Name"),
    Field("family_members", "int", "# Enrolled Family Members"),
    Field("program_name", "string", "Program Name"),
    Field("begin_date", "date", "Begin Date"),
    Field("days_enrolled", "int", "Days Enrolled"),
    Field("move_in_date", "date", "Move-In Date"),
    Field("assigned_staff", "string", "Assigned Staff"),
    Field("staff_job_type", "string", "Staff Job Type"),
    Field("last_recert_date", "date", "Last 90 Day Recert"),
    Field("days_since_recert", "double", "Days since Last Recert/Update"),
    Field("shallow_subsidy", "string", "Current Receive ShallowSub"),
    Field("referred_hudvash", "string", "Referred From HUDVASH"),
    Field("soar_connection", "string", "Connection With SOAR"),
    Field("legal_assistance", "string", "Received Legal Assistance"),
    Field("days_no_contact", "int", "Days With no Service/Contact"),
    Field("housed_status", "string", "Housed Not Housed"),
    Field("pqi_review", "string", "PQI Review"),
    Field("peer_review", "string", "Peer Review"),
)

LAYOUTS = ("full", "location", "reduced")

# The 'location' layout shows the serving office as its tenth column.
LOCATION_FIELD = Field("office_location", "string", "Location")
LOCATION_INDEX = 9

# Housing and benefit columns excluded from the 'reduced' layout.
REDUCED_LAYOUT_EXCLUDED_COLUMNS = (
    "move_in_date",
    "last_recert_date",
    "days_since_recert",
    "shallow_subsidy",
    "referred_hudvash",
    "soar_connection",
    "housed_status",
)

TAB_FIELDS = (*REPORT_FIELDS, LOCATION_FIELD)


def layout_fields(layout: str, missing_columns: Collection[str] = ()) -> list[Field]:
    """Return the fields shown in a tab layout, given the optional columns missing from the export."""
    excluded_columns = {
        *missing_columns,
        *(REDUCED_LAYOUT_EXCLUDED_COLUMNS if layout == "reduced" else ()),
    }
    fields = [field for field in REPORT_FIELDS if field.name not in excluded_columns]
    if layout == "location":
        fields.insert(LOCATION_INDEX, LOCATION_FIELD)
    return fields


def names(fields: Iterable[Field]) -> list[str]:
    """Return the column names of the given fields."""
    return [field.name for field in fields]


def select_exprs_with_nulls(
    fields: Iterable[Field], missing_columns: Collection[str]
) -> list[str]:
    """Build select expressions for the fields, substituting a typed null for each missing column."""
    return [
        (
            f"CAST(NULL AS {field.type}) AS {field.name}"
            if field.name in missing_columns
            else field.name
        )
        for field in fields
    ]


def get_scope_columns(df: DataFrame) -> list[str]:
    """Return the columns that partition a table into independent reports.

    ``drop_id`` identifies one agency's run and ``export_date`` one archived export. Operators add these columns to
    their keys, so the same code can build a single report or thousands in one job.
    """
    return [column for column in ("drop_id", "export_date") if column in df.columns]
