"""Conversions between cell text and typed columns."""

from hearthroll.functions.numbers import (
    parse_count,
    parse_id,
    parse_number,
    format_decimal,
)
from hearthroll.functions.text import or_empty
from hearthroll.functions.times import parse_date
from hearthroll.schema import Field

# Display width of a date cell: the length of 'yyyy-MM-dd HH:mm:ss'.
DATE_LENGTH = 19

_PARSERS = {
    "bigint": parse_id,
    "int": parse_count,
    "double": parse_number,
    "date": parse_date,
}


def parse_cell(field: Field) -> str:
    """Parse the field's string column as its declared type; invalid values become null."""
    return _PARSERS[field.type](field.name) if field.type in _PARSERS else field.name


def format_cell(field: Field) -> str:
    """Format the field for display: MM/dd/yyyy dates, plain decimals, and '' for null."""
    if field.type == "date":
        return or_empty(f"date_format({field.name}, 'MM/dd/yyyy')")
    if field.type == "double":
        return or_empty(format_decimal(field.name))
    return or_empty(f"CAST({field.name} AS STRING)")


def display_length(field: Field) -> str:
    """Return the field's display width in a spreadsheet column, in characters."""
    if field.type == "date":
        return f"IF({field.name} IS NULL, 0, {DATE_LENGTH})"
    return f"length({format_cell(field)})"
