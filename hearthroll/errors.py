"""Exceptions for invalid input. Messages identify columns, files and rules, but never include client data."""


class InputError(ValueError):
    """Raised when the input is invalid and cannot be processed."""


class MissingColumnsError(InputError):
    """Raised when a table is missing required columns."""


class InvalidPatternError(InputError):
    """Raised when a rule contains an invalid regular expression."""
