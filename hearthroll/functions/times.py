"""Timestamp parsing and date arithmetic. Timestamps have no time zone, so daylight saving time has no effect."""

from hearthroll.functions.text import full_match_pattern, strip

_YEAR = r"(?!0000)\d{4}"
_US_DATE = rf"(\d\d?)/(\d\d?)/({_YEAR})"

_ISO = full_match_pattern(rf"{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?)?)?")
_US_24_HOUR = full_match_pattern(rf"{_US_DATE}((?: \d\d?:\d\d(?::\d\d)?)?)")
_US_12_HOUR = full_match_pattern(
    rf"{_US_DATE}( (?:0?[1-9]|1[0-2]):\d\d(?::\d\d)?) [AP]M"
)


def parse_time(text: str) -> str:
    """Parse ``yyyy-MM-dd[( |T)HH:mm[:ss[.fraction]]]`` or ``M/d/yyyy[ H:mm[:ss][ AM|PM]]`` as a timestamp.

    The format is detected per value. Other formats, two-digit years and invalid dates or times become null.
    """

    def parse_us_format(pattern: str) -> str:
        return f"try_cast(regexp_replace({text}, {pattern}, '$3-$1-$2$4') AS TIMESTAMP_NTZ)"

    hours_to_add = (
        f"IF(contains({text}, 'PM'), 12, 0) - IF(contains({text}, ' 12:'), 12, 0)"
    )
    return f"""CASE
        WHEN {text} RLIKE {_ISO} THEN try_cast({strip(text)} AS TIMESTAMP_NTZ)
        WHEN {text} RLIKE {_US_24_HOUR} THEN {parse_us_format(_US_24_HOUR)}
        WHEN {text} RLIKE {_US_12_HOUR} THEN {parse_us_format(_US_12_HOUR)} + make_dt_interval(0, {hours_to_add})
    END"""


def parse_date(text: str) -> str:
    """Parse a date from any format supported by `parse_time`."""
    return f"CAST({parse_time(text)} AS DATE)"


def next_midnight(timestamp: str) -> str:
    """Round the timestamp up to a date; a timestamp at exactly midnight keeps its date."""
    return f"date_add(CAST({timestamp} - INTERVAL 1 MICROSECOND AS DATE), 1)"


def full_days_before(timestamp: str, end_date: str) -> str:
    """Count days from the timestamp to the start of ``end_date``, rounded down; negative for later timestamps."""
    return f"datediff({end_date}, {next_midnight(timestamp)})"


def subtract_days(base_date: str, days: str) -> str:
    """Subtract ``days``, truncated toward zero, from ``base_date``; null if the result is outside years 1 to 9999."""
    min_days = f"datediff({base_date}, DATE '9999-12-31')"
    max_days = f"datediff({base_date}, DATE '0001-01-01')"
    return f"CASE WHEN {days} > {min_days} - 1 AND {days} < {max_days} + 1 THEN date_sub({base_date}, CAST({days} AS INT)) END"
