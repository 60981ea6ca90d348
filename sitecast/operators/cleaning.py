"""Remove the legend footer and trailing blank lines from exports. Each file is one row, so no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    regexp_extract,
    replace,
    substring,
    substring_index,
    try_validate_utf8,
    when,
)

from sitecast.export_format import DEFAULT_FORMAT, FOOTER_MARKER, ExportFormat
from sitecast.functions.file_names import is_export
from sitecast.functions.text import WHITE_SPACE, count_line_feeds

UNREADABLE_ERROR = "The content is not valid UTF-8"


def decode_exports(files: DataFrame) -> DataFrame:
    """Filter a file table to exports and add `text`: the content with LF line endings, or null if not valid UTF-8."""
    text = try_validate_utf8(col("content").cast("string"))
    unix_text = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    return files.filter(is_export(col("file_name"))).withColumn("text", unix_text)


def strip_footer(text: Column, marker: str = FOOTER_MARKER) -> Column:
    """Return the lines before the first line containing `marker`. If there is none, return the text plus a final LF."""
    before_marker = substring_index(concat(text, lit("\n")), marker, 1)
    marker_line_prefix = substring_index(before_marker, "\n", -1)
    # Slice by bytes, as counting characters would scan the whole text. The slice ends at an LF, so no character splits.
    n_bytes = octet_length(before_marker) - octet_length(marker_line_prefix)
    return substring(before_marker.cast("binary"), 1, n_bytes).cast("string")


def trim_trailing_blanks(text: Column) -> Column:
    """Remove trailing whitespace-only lines. Interior blank lines and comma-only lines are preserved."""
    return regexp_extract(text, rf"(?s)\A.*[^{WHITE_SPACE}][^\n]*\n?", 0)


def count_lines(text: Column) -> Column:
    """Count the lines in text with LF line endings, including an unterminated last line."""
    return count_line_feeds(text) + ((text != "") & ~text.endswith("\n")).cast("int")


def clean_files(
    files: DataFrame, export_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Clean the exports in a file table and add the audit columns `n_original`, `n_cleaned`, `modified` and `error`.

    Content is preserved byte for byte if no lines are removed or the file is unreadable. A file's `read_error` is
    reported in `error`.
    """
    text, cleaned_text = col("text"), col("kept")
    missing_content_error = when(
        col("content").isNull(), "The file could not be opened"
    )
    read_error = (
        col("read_error") if "read_error" in files.columns else missing_content_error
    )
    return (
        decode_exports(files)
        .withColumn(
            "kept",
            trim_trailing_blanks(strip_footer(text, export_format.footer_marker)),
        )
        .withColumns(
            {
                "n_original": count_lines(text),
                "n_cleaned": count_line_feeds(cleaned_text),
            }
        )
        .withColumn("modified", expr("coalesce(n_cleaned < n_original, false)"))
        .withColumns(
            {
                "content": expr("if(modified, binary(kept), content)"),
                "error": when(
                    text.isNull(), coalesce(read_error, lit(UNREADABLE_ERROR))
                ),
            }
        )
        .drop("text", "kept", "read_error")
    )


def summarise_cleaning(cleaned: DataFrame) -> DataFrame:
    """Aggregate the audit columns by folder. Unreadable files also count as unchanged."""
    return cleaned.groupBy("folder").agg(
        expr("count(*) AS total"),
        expr("count_if(modified) AS modified"),
        expr("count_if(NOT modified) AS unchanged"),
        expr("count(error) AS unreadable"),
        expr("coalesce(sum(n_original - n_cleaned), 0) AS lines_removed"),
    )
