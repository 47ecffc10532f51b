"""Cleaning and normalization of manually entered text."""

from hearthroll.functions.sql import literal

# All characters with the Unicode White_Space property. By default, SQL trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: str) -> str:
    """Trim leading and trailing whitespace, preserving nulls."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def or_empty(text: str) -> str:
    """Replace null with an empty string."""
    return f"coalesce({text}, '')"


def clean_text(text: str) -> str:
    """Trim whitespace and replace null with an empty string."""
    return or_empty(strip(text))


def normalize_text(text: str) -> str:
    """Clean and lowercase the text for comparisons that ignore case and surrounding whitespace."""
    return f"lower({clean_text(text)})"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace."""
    return f"({clean_text(text)} = '')"


def full_match_pattern(pattern: str) -> str:
    """Build a regex literal that matches the entire value, allowing surrounding whitespace."""
    return literal(rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z")


def matches_any_word(text: str, *words: str) -> str:
    """Check whether the text equals one of the plain words, ignoring case and padding; false for null."""
    return (
        f"({or_empty(text)} RLIKE {full_match_pattern('(?i:' + '|'.join(words) + ')')})"
    )
