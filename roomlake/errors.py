"""Exceptions that abort a job before it modifies any table."""


class MissingDataError(RuntimeError):
    """A required input is missing or empty."""


class LayoutError(ValueError):
    """An input file is missing a required column."""
