"""Reference parsers for numbers and timestamps, in plain Python."""

import re
from datetime import datetime
from fractions import Fraction

from hearthroll.functions.text import WHITE_SPACE

_TIMESTAMP_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d": "%Y-%m-%d %H:%M",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\.\d+": "%Y-%m-%d %H:%M:%S.%f",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d": "%m/%d/%Y %H:%M",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:[0-5]\d": "%m/%d/%Y %H:%M:%S",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d [AP]M": "%m/%d/%Y %I:%M %p",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:[0-5]\d [AP]M": "%m/%d/%Y %I:%M:%S %p",
}


def strip_whitespace(text: str | None) -> str:
    return (text or "").strip(WHITE_SPACE)


def number(text: str | None) -> Fraction | None:
    text = strip_whitespace(text)
    return (
        Fraction(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        else None
    )


def whole(text: str | None, bits: int = 64) -> int | None:
    value = number(text)
    is_valid = (
        value is not None
        and value.denominator == 1
        and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    )
    return int(value) if is_valid else None


def parse_timestamp(text: str | None) -> datetime | None:
    text = re.sub(r"(-\d\d)T", r"\1 ", strip_whitespace(text))
    for pattern, timestamp_format in _TIMESTAMP_FORMATS.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.strptime(text[:26], timestamp_format)
            except ValueError:
                return None
    return None
