"""Strict date parsing, date formatting and hour index conversion.

An hour index encodes a date and a start hour (0 to 23) as hours since 1970-01-01 00:00, ignoring time zones and
daylight saving. The interval between two readings is the difference between their indices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    replace,
    substring,
    trim,
    try_to_date,
    unix_date,
    when,
)

from sitecast.functions.text import null_unless_matches

HOURS_PER_DAY = 24

# A Spark datetime pattern, or several to try in order.
DatePatterns = str | Sequence[str]

# Common date formats. Ambiguous dates are parsed month-first. A year-month or a year alone resolves to
# the first day of that period.
COMMON_DATE_PATTERNS = (
    "yyyyMMdd",
    *(
        pattern.replace("-", separator)
        for pattern in ("yyyy-M-d", "M-d-yyyy", "d-M-yyyy")
        for separator in "-./"
    ),
    *("dMMMyyyy", "d-MMM-yyyy", "d MMM yyyy", "d MMMM yyyy"),
    *("MMM-d-yyyy", "MMM d[,] yyyy", "MMMM d[,] yyyy"),
    *("yyyy-MM", "yyyy"),
)

# Two-digit years at or above the pivot map to 19xx; lower ones map to 20xx.
_TWO_DIGIT_YEAR_PIVOT = "69"

_MONTH_DAY_YEAR_REGEX = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
_COMPACT_DATE_REGEX = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
_ISO_DATE_REGEX = r"\A[ \t]*+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?=[ \t]*+\z)"


def parse_incident_date(text: Column) -> Column:
    """Parse a date such as `8/4/21` or `08/04/21`, with no surrounding characters. Return null if invalid."""
    century = when(substring(text, -2, 2) >= _TWO_DIGIT_YEAR_PIVOT, "19").otherwise(
        "20"
    )
    iso_text = concat(century, regexp_replace(text, _MONTH_DAY_YEAR_REGEX, "$3-$1-$2"))
    return when(text.rlike(_MONTH_DAY_YEAR_REGEX), iso_text).try_cast("date")


def parse_compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd date. Return null if invalid."""
    return when(
        text.rlike(_COMPACT_DATE_REGEX),
        regexp_replace(text, _COMPACT_DATE_REGEX, "$1-$2-$3"),
    ).try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, optionally padded with spaces or tabs. Return null if invalid."""
    return null_unless_matches(text, _ISO_DATE_REGEX).try_cast("date")


def parse_date(text: Column, patterns: DatePatterns | None = None) -> Column:
    """Parse a date with the first matching pattern, or with `parse_iso_date` by default. Return null if invalid."""
    return (
        coalesce(*parse_date_candidates(trim(text), patterns))
        if patterns
        else parse_iso_date(text)
    )


def parse_date_candidates(text: Column, patterns: DatePatterns) -> list[Column]:
    """Return one date column per pattern, with null where parsing fails."""
    return [
        try_to_date(text, pattern)
        for pattern in ([patterns] if isinstance(patterns, str) else patterns)
    ]


def format_compact_date(date: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return replace(date.cast("string"), lit("-"))


def to_hour_index(
    date: Column | str = "date", start_hour: Column | str = "start_hour"
) -> Column:
    """Convert `date` and `start_hour` to an hour index."""
    hour_of_day = col(start_hour) if isinstance(start_hour, str) else start_hour
    return unix_date(date).cast("bigint") * HOURS_PER_DAY + hour_of_day


def from_hour_index(
    hour_index: Column, date_alias: str = "date", hour_alias: str = "start_hour"
) -> list[Column]:
    """Convert an hour index to aliased date and hour columns. Inverse of `to_hour_index`."""
    return [
        date_from_unix_date(floor(hour_index / HOURS_PER_DAY).cast("int")).alias(
            date_alias
        ),
        pmod(hour_index, lit(HOURS_PER_DAY)).cast("int").alias(hour_alias),
    ]
