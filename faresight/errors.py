"""Exceptions that callers can handle."""


class FaresightError(Exception):
    """Base class for errors explicitly raised by this library."""


class ConfigurationError(FaresightError):
    """A required setting is missing or invalid."""


class MissingTableError(FaresightError):
    """A required table has not been written yet."""


class DataCheckError(FaresightError):
    """The input data fails a check that the job depends on."""


class TableTooLargeError(FaresightError):
    """A table that must be small, such as a model or query catalog, exceeds its size limit."""


class UnansweredQuestionError(FaresightError):
    """A natural-language question matches none of the predefined queries."""
