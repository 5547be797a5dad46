"""Exceptions that callers can handle."""


class CratewiseError(Exception):
    """Base class for all cratewise exceptions."""


class ConfigurationError(CratewiseError, ValueError):
    """A parameter or session setting is invalid."""


class MissingColumnsError(CratewiseError, ValueError):
    """An input is missing required columns."""


class NotEnoughDataError(CratewiseError, ValueError):
    """The input has too little history or data for the requested model."""


class SourceError(CratewiseError, RuntimeError):
    """The source returned no usable data."""


class IncompleteOutputError(CratewiseError, RuntimeError):
    """A stored output is missing, empty or partially written."""
