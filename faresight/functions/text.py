"""Strict parsers for string columns. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_integer(text: Column) -> Column:
    """Parse one to nine ASCII digits, optionally padded with spaces, as an integer."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss``, with a space or ``T`` separator, as TIMESTAMP_NTZ."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(pattern), trimmed.try_cast(data_type))


def has_content(text: Column) -> Column:
    """Check whether the text contains anything other than Unicode whitespace."""
    return text.rlike(r"\P{IsWhite_Space}")
