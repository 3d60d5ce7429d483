"""Parsers for raw tracker fields. Unparseable input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_OFFSET = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIMESTAMP_PATTERN = rf"^\s*{_DATE}[T ]\d\d:\d\d{_SECONDS}(?:{_OFFSET})\s*$"
_PARTIAL_TIMESTAMP_PATTERN = (
    rf"^\s*({_DATE})(?:([T ]\d\d)(?:(:\d\d)({_SECONDS})?)?({_OFFSET})?)?\s*$"
)
# Defaults for missing parts, one per capture group of the partial timestamp pattern.
_TIMESTAMP_PART_DEFAULTS = ("", "T00", ":00", ":00", "Z")

_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_instant(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date with an optional ISO-8601 time and offset; no offset means UTC.

    A plain cast would resolve ``12:30`` against the current date and use the session time zone for a missing offset,
    so the same row could parse differently between runs.
    """
    parts = [
        F.coalesce(
            F.nullif(
                F.regexp_extract(text, _PARTIAL_TIMESTAMP_PATTERN, group), F.lit("")
            ),
            F.lit(default),
        )
        for group, default in enumerate(_TIMESTAMP_PART_DEFAULTS, start=1)
    ]
    full_timestamp = F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_PARTIAL_TIMESTAMP_PATTERN), F.concat(*parts)
    )
    return full_timestamp.try_cast("timestamp")


def parse_number(text: Column) -> Column:
    """Parse a double, accepting scientific notation, NaN and infinities."""
    return text.try_cast("double")


def parse_decimal(text: Column) -> Column:
    """Parse a double in decimal or scientific notation, rejecting NaN and infinity literals."""
    return parse_number(F.regexp_extract(text, _DECIMAL, 0))


def respell_epoch_millis(text: Column) -> Column:
    """Convert 13-digit epoch milliseconds to ISO-8601; leave other values unchanged."""
    timestamp = F.timestamp_millis(F.trim(text).try_cast("long"))
    formatted = F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
    return F.when(text.rlike(r"^ *\d{13} *$"), formatted).otherwise(text)


def respell_decimal_comma(text: Column) -> Column:
    """Convert a decimal comma to a point (``-87,65`` to ``-87.65``); leave other values unchanged."""
    return F.regexp_replace(text, r"^ *(-?\d+),(\d+) *$", "$1.$2")
