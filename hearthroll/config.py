"""Configuration and defaults for a report run."""

from dataclasses import dataclass, field
from datetime import date

# Programs without veteran benefits; they are masked when no mask rules are supplied.
UNFUNDED_PROGRAMS = (
    "All-District-Crisis-Line 4410",
    "Alderwyn-Levy-RRH 4725",
    "Tamberlow-Levy-Intake 4308",
)

# Funding streams as they appear in program names; matching programs do not require a mask rule.
FUNDING_KEYWORDS = ("SSVF", "EHA", "GPD", "HCHV", "HUD-CoC", "CoC", "ESG", "PSH")

# Default tabs, in order, used when no tab table is supplied. Tabs not listed in TAB_LAYOUTS use the full layout.
STANDARD_TABS = (
    "All",
    "Alderwyn",
    "Alderwyn Shelter",
    "Brackmoor",
    "Bridge",
    "Corvane",
    "CRISIS",
    "Dunmarrow",
    "Eskerly",
    "Fennhollow",
    "Gallowmere",
    "HighMarsh",
    "Mere",
    "Puerto Añil",
    "PSH",
    "Quince",
    "Tamberlow",
)
TAB_LAYOUTS = {"CRISIS": "reduced", "Mere": "location", "Quince": "location"}

# Default routing rules, used when no routing table is supplied: (tab, match type, value, case sensitive).
DEFAULT_ROUTES = (
    ("Alderwyn", "prefix", "Alderwyn", True),
    ("Alderwyn", "exclude_contains", "Night Haven", True),
    ("Alderwyn Shelter", "prefix", "Alderwyn", True),
    ("Alderwyn Shelter", "require_contains", "Night Haven", True),
    ("Bridge", "prefix", "Bridge-Beds", True),
    ("Bridge", "prefix", "Aftercare", True),
    ("CRISIS", "prefix", "All-District-Crisis", True),
    ("CRISIS", "prefix", "Wickglow Fund", True),
    ("Mere", "location_contains", "Mere", False),
    ("Quince", "location_contains", "Quince", False),
    ("PSH", "contains", "-PSH", False),
    ("Brackmoor", "prefix", "Brackmoor", True),
    ("Corvane", "prefix", "Corvane", True),
    ("Dunmarrow", "prefix", "Dunmarrow", True),
    ("Eskerly", "prefix", "Eskerly", True),
    ("Fennhollow", "prefix", "Fennhollow", True),
    ("Gallowmere", "prefix", "Gallowmere", True),
    ("HighMarsh", "prefix", "HighMarsh", True),
    ("Puerto Añil", "prefix", "Puerto Añil", True),
    ("Tamberlow", "prefix", "Tamberlow", True),
)


@dataclass(frozen=True)
class ReportConfig:
    """Settings for a report run.

    Attributes:
        report_date: Reference date for computing contact gaps and recertification dates.
        overdue_after_days: A contact gap above this many days is overdue.
        mask_derived: Whether mask rules also apply to legal assistance and housed status.
        unfunded_programs: Programs to mask when no mask rules are supplied.
        funding_keywords: Literal keywords that exempt a program from requiring a mask rule.
        shared_logins: Logins that represent queues rather than individual staff.
        recert_period_days: Maximum number of days between eligibility certifications.
    """

    report_date: date = field(default_factory=date.today)
    overdue_after_days: int = 30
    mask_derived: bool = False
    unfunded_programs: tuple[str, ...] = UNFUNDED_PROGRAMS
    funding_keywords: tuple[str, ...] = FUNDING_KEYWORDS
    shared_logins: tuple[str, ...] = ("intake_queue",)
    recert_period_days: int = 90
