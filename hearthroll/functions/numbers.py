"""Number parsing and formatting."""

from hearthroll.functions.text import full_match_pattern, strip

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT_PATTERN = r"(?:[eE][+-]?\d++)?"
_SHORT_EXPONENT_PATTERN = r"(?:[eE][+-]?0*\d{1,4})?"

_NUMBER_PATTERN = full_match_pattern(_MANTISSA_PATTERN + _EXPONENT_PATTERN)
_INTEGER_PATTERN = full_match_pattern(r"[+-]?\d{1,18}(?:\.0*+)?")
_ZERO_PATTERN = full_match_pattern(r"[+-]?(?:0++\.?0*+|\.0++)" + _EXPONENT_PATTERN)
_SCIENTIFIC_PATTERN = full_match_pattern(
    f"({_MANTISSA_PATTERN}){_SHORT_EXPONENT_PATTERN}"
)


def parse_number(text: str) -> str:
    """Parse a decimal with an optional sign and exponent as a double. '1,200', '31d' and 'NaN' become null."""
    return f"CASE WHEN {text} RLIKE {_NUMBER_PATTERN} THEN CAST({strip(text)} AS DOUBLE) END"


def parse_id(text: str) -> str:
    """Parse a 64-bit integer from formats such as '12', '0012', '12.0' or '1.2E+1'.

    Invalid values become null. IDs are never rounded: a value is accepted only if the cast preserves its
    significant digits.
    """
    rounded = f"try_cast({strip(text)} AS DECIMAL(19, 0))"
    significant_digits = f"btrim(replace(regexp_extract({text}, {_SCIENTIFIC_PATTERN}, 1), '.', ''), '+-0')"
    return f"""CASE
        WHEN {text} RLIKE {_INTEGER_PATTERN} THEN CAST(substring_index({strip(text)}, '.', 1) AS BIGINT)
        WHEN {text} RLIKE {_ZERO_PATTERN} THEN 0L
        WHEN {text} IS NULL OR {text} NOT RLIKE {_SCIENTIFIC_PATTERN} THEN NULL
        WHEN {significant_digits} = btrim(CAST({rounded} AS STRING), '-0') THEN try_cast({rounded} AS BIGINT)
    END"""


def parse_count(text: str) -> str:
    """Parse a 32-bit integer; invalid or out-of-range values become null."""
    return f"try_cast({parse_id(text)} AS INT)"


def format_decimal(number: str) -> str:
    """Format a double as the shortest round-trip decimal without an exponent; non-finite values become null."""
    formatted = f"""CASE
        WHEN {number} = 0 THEN '0.0'
        WHEN abs({number}) >= 1e-3D AND abs({number}) < 1e7D THEN CAST({number} AS STRING)
        WHEN abs({number}) < double('Infinity') THEN format_string('%.340f', {number})
    END"""
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {formatted}))"
