"""Audit reports for the download folders: file name metadata, headers, inferred types and completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    expr,
    get,
    lit,
    sequence,
    when,
)

from sitecast.functions.columns import with_columns_evaluated_once, quoted
from sitecast.functions.dates import HOURS_PER_DAY, to_hour_index
from sitecast.functions.file_names import extract_download_site, ending_date_range
from sitecast.functions.text import empty_to_null, is_bigint, is_decimal
from sitecast.operators.parsing import (
    READING_COLUMNS,
    count_records,
    explode_export_lines,
    map_readings,
    open_exports,
)

# Strings that represent a missing reading in an export.
NULL_MARKERS = ("", "NaN", "n/a")

# From narrowest to widest; a column gets the widest type that any of its fields needs.
INFERRED_TYPES = ("empty", "bigint", "double", "string")


def with_file_name_parts(files: DataFrame) -> DataFrame:
    """Add start_date and end_date parsed from the file name, plus `named_site` for regular downloads."""
    file_name = col("file_name")
    parts = {
        "_days": ending_date_range(file_name),
        "_site": extract_download_site(file_name, col("folder")),
    }
    return (
        with_columns_evaluated_once(files, parts)
        .selectExpr("*", "_days.*", "nvl2(_days, _site, NULL) AS named_site")
        .drop(*parts)
    )


def catalogue_files(files: DataFrame) -> DataFrame:
    """Derive each file's measure, site and date range from its name where possible, without reading its contents."""
    return with_file_name_parts(files).selectExpr(
        "path",
        "if(named_site IS NULL, NULL, folder) AS measure",
        "named_site AS site",
        "start_date",
        "end_date",
    )


def summarise_headers(files: DataFrame) -> DataFrame:
    """List each folder's distinct headers with their file counts, record counts and missing reading columns."""
    missing = array_join(array_except(lit(list(READING_COLUMNS)), "column_names"), ",")
    return (
        open_exports(files)
        .filter("header IS NOT NULL")
        .select(
            "folder",
            "header",
            missing.alias("missing_columns"),
            count_records().alias("n_records"),
        )
        .groupBy("folder", "header", "missing_columns")
        .agg(expr("count(*) AS n_files"), F.sum("n_records").alias("n_records"))
        .select("folder", "header", "n_files", "n_records", "missing_columns")
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each export, using all records in the file."""
    exports = open_exports(files).select("path", "lines", "header_no", "column_names")
    # Include the header as a record with null fields, so that a header-only file still lists its columns.
    lines = explode_export_lines(
        exports.withColumns(
            {"header_at": col("header_no"), "header_no": col("header_no") - 1}
        )
    )
    field = col("field")
    type_index = (
        when(is_bigint(field), 1)
        .when(is_decimal(field), 2)
        .when(field.isNull() | btrim(field, lit(" \t")).isin(*NULL_MARKERS), 0)
        .otherwise(3)
    )
    return (
        lines.selectExpr(
            "path", "if(line_no = header_at, NULL, fields) AS fields", "column_names"
        )
        .selectExpr(
            "path", "fields", "posexplode(column_names) AS (position, column_name)"
        )
        .withColumn("field", get("fields", col("position")))
        .select("path", "position", "column_name", type_index.alias("width"))
        .groupBy("path", "position", "column_name")
        .agg(expr("count_if(width > 0) AS n_values"), F.max("width").alias("width"))
        .select(
            "path",
            expr("position + 1 AS position"),
            empty_to_null(col("column_name")).alias("column_name"),
            "n_values",
            get(lit(list(INFERRED_TYPES)), col("width")).alias("inferred_type"),
        )
    )


def download_completeness(files: DataFrame) -> DataFrame:
    """Compare the hours expected from each regular download's file name with the distinct hours it contains."""
    return count_delivered_hours(files).select(
        "path", "site", "expected_hours", "found_hours", "state"
    )


def count_delivered_hours(files: DataFrame) -> DataFrame:
    """Return regular downloads with their parsed site and date range, `expected_hours`, `found_hours` and `state`.

    Drops `content` and keeps all other columns. An empty or unreadable file has zero found hours. Each file is read
    once and counted within its partition, without a shuffle.
    """

    def valid_hour_offset(
        site: Column, date: Column, start_hour: Column, value: Column
    ) -> Column:
        hour_of_day = get(sequence(lit(0), lit(HOURS_PER_DAY - 1)), start_hour)
        return when(
            (site == col("site")) & value.isNotNull(),
            to_hour_index(date, hour_of_day) - col("first_hour"),
        )

    downloads = with_file_name_parts(
        files.drop("site", "start_date", "end_date")
    ).withColumnRenamed("named_site", "site")
    expected = downloads.filter(
        "site IS NOT NULL AND start_date <= end_date"
    ).withColumn(
        "expected_hours",
        expr(f"(datediff(end_date, start_date) + 1L) * {HOURS_PER_DAY}"),
    )
    exports = open_exports(
        expected.withColumn("first_hour", to_hour_index("start_date", lit(0)))
    )
    found_hours = expr(
        "bigint(array_size(array_distinct(filter(hours, hour -> hour >= 0 AND hour < expected_hours))))"
    )
    hour_counts = with_columns_evaluated_once(
        map_readings(exports, "hours", valid_hour_offset),
        {"found_hours": coalesce(found_hours, lit(0))},
    )
    state = classify_download("found_hours").alias("state")
    return hour_counts.select(
        *map(quoted, expected.drop("content").columns), "found_hours", state
    )


def classify_download(found_hours: str) -> Column:
    """Classify a download as empty, partial or complete by comparing the `found_hours` column with expected_hours."""
    return expr(
        f"CASE {found_hours} WHEN 0 THEN 'empty' WHEN expected_hours THEN 'complete' ELSE 'partial' END"
    )
