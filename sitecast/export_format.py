"""Export file format options, for portals that differ from the default."""

from __future__ import annotations

from dataclasses import dataclass

from sitecast.functions.dates import DatePatterns

# Heading of the footer legend that the portal appends to every export.
FOOTER_MARKER = "Quality Flag Definition"


@dataclass(frozen=True)
class ExportFormat:
    """Settings for cleaning and parsing exports.

    footer_marker: the first line containing this text and all following lines are treated as the footer.
    date_pattern: one or more Spark datetime patterns for the date column. Defaults to yyyy-MM-dd.
    name_date_pattern: patterns for dates in the file names of manual exports. Defaults to yyyyMMdd. For a
        folder with mixed date formats, pass `COMMON_DATE_PATTERNS`.
    dates_from_any_name: whether the combine step also parses dates from regular download file names.
    multiline_fields: whether quoted fields may contain line breaks. When disabled, each line is one record, so a pair
        of stray quotes cannot merge the readings between them into a single field.
    """

    footer_marker: str = FOOTER_MARKER
    date_pattern: DatePatterns | None = None
    name_date_pattern: DatePatterns | None = None
    dates_from_any_name: bool = False
    multiline_fields: bool = False

    def __post_init__(self) -> None:
        if not self.footer_marker or set(self.footer_marker) & set("\r\n"):
            raise ValueError("The footer marker must be some text within one line")


DEFAULT_FORMAT = ExportFormat()
