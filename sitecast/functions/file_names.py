"""Format and parse export file names, which encode the measure, site and date range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract,
    struct,
    when,
    zip_with,
)

from sitecast.functions.dates import (
    DatePatterns,
    parse_date_candidates,
    format_compact_date,
    parse_compact_date,
)

EXPORT_SUFFIX = ".csv"

_DATE_RANGE_SUFFIX_REGEX = r"_([0-9]{8})_to_([0-9]{8})\.csv\z"
_DOWNLOAD_NAME_REGEX = r"(?s)\A(.*)_([0-9]{1,18})" + _DATE_RANGE_SUFFIX_REGEX
_MANUAL_EXPORT_NAME_REGEX = r"\A[^_]*_([^_]*)_[^_]*_([^_]*)\.csv\z"


def is_export(file_name: Column) -> Column:
    """Check whether a file should be cleaned and combined. The match is case-sensitive to exclude `.CSV` copies."""
    return file_name.endswith(EXPORT_SUFFIX)


def format_download_name(
    measure: Column, site: Column, start: Column, end: Column
) -> Column:
    """The name under which a request is stored, such as `TEMP_17_20210814_to_20211025.csv`."""
    date_range_parts = format_compact_date(start), lit("to"), format_compact_date(end)
    return concat(
        concat_ws("_", measure, site.cast("string"), *date_range_parts),
        lit(EXPORT_SUFFIX),
    )


def extract_download_site(file_name: Column, measure: Column) -> Column:
    """Extract the site ID from a name in the `format_download_name` format for this measure; otherwise return null."""
    site = regexp_extract(file_name, _DOWNLOAD_NAME_REGEX, 2)
    return when(
        (regexp_extract(file_name, _DOWNLOAD_NAME_REGEX, 1) == measure) & (site != ""),
        site,
    ).cast("bigint")


def ending_date_range(file_name: Column) -> Column:
    """Parse a `_<date>_to_<date>.csv` suffix into a (start_date, end_date) struct, or null if either is invalid."""
    return _parse_date_range(file_name, _DATE_RANGE_SUFFIX_REGEX)


def is_manual_export_name(file_name: Column) -> Column:
    """Check whether a file name matches the manual export format: `<label>_<date>_<word>_<date>.csv`."""
    return file_name.rlike(_MANUAL_EXPORT_NAME_REGEX)


def four_token_date_range(
    file_name: Column, patterns: DatePatterns | None = None
) -> Column:
    """Parse a manual export's file name into a (start_date, end_date) struct, or null if either date is invalid.

    The first pattern that parses both dates is used, so `3-2-2020_to_20-2-2020` falls within February. If no pattern
    parses both, each date falls back to its own first matching pattern.
    """
    return _parse_date_range(file_name, _MANUAL_EXPORT_NAME_REGEX, patterns)


def _parse_date_range(
    file_name: Column, name_regex: str, patterns: DatePatterns | None = None
) -> Column:
    date_tokens = [regexp_extract(file_name, name_regex, group) for group in (1, 2)]
    if not patterns:
        return _date_range_or_null(*map(parse_compact_date, date_tokens))
    starts, ends = (
        array(*parse_date_candidates(token, patterns)) for token in date_tokens
    )
    same_pattern_range = _first(zip_with(starts, ends, _date_range_or_null))
    fallback_range = _date_range_or_null(_first(starts), _first(ends))
    return when(
        file_name.rlike(name_regex), coalesce(same_pattern_range, fallback_range)
    )


def _date_range_or_null(start: Column, end: Column) -> Column:
    return when(
        start.isNotNull() & end.isNotNull(),
        struct(start.alias("start_date"), end.alias("end_date")),
    )


def _first(values: Column) -> Column:
    return get(array_compact(values), 0)
