"""Combine the exports in a folder into one table, aligned by column name."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    when,
)

from sitecast.export_format import DEFAULT_FORMAT, ExportFormat
from sitecast.functions.columns import with_columns_evaluated_once, quoted
from sitecast.functions.file_names import (
    ending_date_range,
    four_token_date_range,
    is_manual_export_name,
    is_export,
)
from sitecast.operators.incidents import MalformedDateError
from sitecast.operators.joins import join_lookup
from sitecast.operators.parsing import (
    READING_COLUMNS,
    count_records,
    export_records,
    open_exports,
)
from sitecast.operators.sites import attach_site_names
from sitecast.sources.scratch import materialize

log = logging.getLogger(__name__)

COMBINED_COLUMNS = (
    "path",
    "line_no",
    *READING_COLUMNS,
    "name_x",
    "start_date",
    "end_date",
    "name_y",
)

# Limit on the number of header names across all folders, since they are collected to the driver and broadcast.
MAX_HEADER_NAMES = 100_000

_KNOWN_COLUMNS = (*READING_COLUMNS, "name")


class HeaderValidation(NamedTuple):
    """Per-folder mappings of extra header names to output column names, plus the result of `find_export_problems`."""

    further_columns: Mapping[str, Mapping[str, str]]
    problems: DataFrame


def validate_headers(
    exports: DataFrame,
    strict: bool = False,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> HeaderValidation:
    """Validate the headers from `open_exports` in a single pass, logging one warning per problem type.

    In strict mode, invalid dates in a manual export's name raise instead. Exceeding `MAX_HEADER_NAMES` always raises.
    """
    headers = materialize(
        exports.select(
            "path", "folder", "file_name", "unreadable", "header", "column_names"
        )
    )
    problems = find_export_problems(headers, export_format)
    for problem, n_files, example in (
        problems.groupBy("problem").agg(F.count("*"), F.min("path")).collect()
    ):
        if strict and problem == "bad_dates":
            raise MalformedDateError(
                f"{n_files} file names have bad dates, for example {example}"
            )
        log.warning("%d files are marked %s, for example %s", n_files, problem, example)

    names = headers.select(
        "folder", explode_outer("column_names").alias("name")
    ).fillna({"name": ""})
    if len(name_rows := names.distinct().take(MAX_HEADER_NAMES + 1)) > MAX_HEADER_NAMES:
        raise ValueError(
            f"The exports have more than {MAX_HEADER_NAMES} column names; do many lack a header line?"
        )
    by_folder = {
        folder: [row.name for row in rows]
        for folder, rows in groupby(sorted(name_rows), lambda row: row.folder)
    }
    return HeaderValidation(
        {folder: _map_extra_columns(columns) for folder, columns in by_folder.items()},
        problems,
    )


def combine_exports(
    exports: DataFrame,
    sites: DataFrame,
    extra_columns: Mapping[str, str] | None = None,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Return the records from `open_exports` with their folder, file_name, file date range and lookup site names.

    To keep a folder's extra columns as strings, pass its `further_columns` from `validate_headers` as `extra_columns`.
    """
    names = extra_columns or {}
    placeholders = {
        header_name: f"_further_{index}" for index, header_name in enumerate(names)
    }
    extra_exprs = [
        col(placeholders[header_name]).alias(name)
        for header_name, name in names.items()
    ]
    records = _records_with_file_dates(exports, placeholders, export_format).drop(
        "fields"
    )
    combined = attach_site_names(records, sites.select("site", "name"))
    return combined.select("folder", "file_name", *COMBINED_COLUMNS, *extra_exprs)


def combine_folders(
    exports: DataFrame,
    sites: DataFrame,
    review: HeaderValidation,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Combine folders with differing schemas into one table, and return it with each folder's column names.

    Each row contains `folder`, the `COMBINED_COLUMNS`, an array of its folder's extra export columns, and the lookup's
    extra columns cast to strings.
    """
    detail_columns = [name for name in sites.columns if name not in ("site", "name")]
    placeholders = [f"_detail_{index}" for index in range(len(detail_columns))]
    lookup = sites.select(
        "site", "name", *(col(quoted(name)).cast("string") for name in detail_columns)
    )

    # `review` holds at most `MAX_HEADER_NAMES` names, so they are safe to broadcast.
    extra_columns = [
        (folder, list(names)) for folder, names in review.further_columns.items()
    ]
    extra_columns = broadcast(
        exports.sparkSession.createDataFrame(
            extra_columns, "folder string, wanted array<string>"
        )
    )
    positions = expr(
        "transform(wanted, name -> int(array_position(column_names, name)) - 1)"
    )
    indexed = with_columns_evaluated_once(
        exports.join(extra_columns, "folder"), {"positions": positions}
    ).drop("wanted")
    extra_values = expr("transform(positions, position -> get(fields, position))")
    records = (
        _records_with_file_dates(indexed, {}, export_format)
        .withColumn("further", extra_values)
        .drop("fields", "positions")
    )

    combined = attach_site_names(records, lookup.toDF("site", "name", *placeholders))
    headers = {
        folder: [*COMBINED_COLUMNS, *_disambiguate_names([*names, *detail_columns])]
        for folder, names in review.further_columns.items()
    }
    return (
        combined.select("folder", *COMBINED_COLUMNS, "further", *placeholders),
        headers,
    )


def preview_combined_rows(files: DataFrame, sites: DataFrame, count: int) -> DataFrame:
    """Return the first `count` combined rows, ordered by file, line and lookup name.

    Opens a growing prefix of the sorted files until `count` of them contain records, then parses only those files.
    """
    files = files.filter(is_export(col("file_name")))
    file_limit = 8 * count
    while True:
        n_listed, last_path = (
            files.select("path")
            .orderBy("path")
            .limit(file_limit)
            .agg(F.count("*"), F.max("path"))
            .first()
        )
        exports = open_exports(files.filter(col("path") <= lit(last_path)))
        non_empty = materialize(
            exports.filter(count_records() > 0).orderBy("path").limit(count)
        )
        if n_listed < file_limit or non_empty.count() == count:
            return (
                combine_exports(non_empty, sites)
                .orderBy("path", "line_no", "name_y")
                .limit(count)
            )
        file_limit *= 8


def parse_file_name_dates(export_format: ExportFormat = DEFAULT_FORMAT) -> Column:
    """Parse a (start_date, end_date) struct from file_name. By default only four-token manual export names match."""
    date_range = four_token_date_range(
        col("file_name"), export_format.name_date_pattern
    )
    return (
        coalesce(date_range, ending_date_range(col("file_name")))
        if export_format.dates_from_any_name
        else date_range
    )


def has_invalid_file_name_dates(export_format: ExportFormat = DEFAULT_FORMAT) -> Column:
    """Return whether file_name has four tokens but does not contain two valid dates."""
    file_name = col("file_name")
    return (
        is_manual_export_name(file_name)
        & four_token_date_range(file_name, export_format.name_date_pattern).isNull()
    )


def find_export_problems(
    exports: DataFrame, export_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return (path, problem) for each export that is unreadable, empty, or has a four-token name with invalid dates."""
    problem = (
        when(col("unreadable"), "unreadable")
        .when(col("header").isNull(), "empty")
        .when(has_invalid_file_name_dates(export_format), "bad_dates")
    )
    return exports.select("path", problem.alias("problem")).filter(
        "problem IS NOT NULL"
    )


def summarise_combining(exports: DataFrame, sites: DataFrame) -> DataFrame:
    """Count each folder's files and records, and the rows that joining the site lookup would produce."""
    files = exports.selectExpr(
        "folder",
        "int(header IS NOT NULL) AS n_files",
        "int(header IS NULL) AS n_skipped",
    )
    per_site = (
        export_records(exports, ["site"])
        .groupBy("folder", "site")
        .agg(expr("count(*) AS n_records"))
    )
    records = join_lookup(per_site, sites.groupBy("site").count(), ["site"]).selectExpr(
        "folder", "n_records", "n_records * coalesce(count, 1) AS n_rows"
    )
    totals = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("n_files", "n_skipped", "n_records", "n_rows")
    ]
    return union_by_name([files, records]).groupBy("folder").agg(*totals)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _records_with_file_dates(
    exports: DataFrame, further: Mapping[str, str], export_format: ExportFormat
) -> DataFrame:
    with_dates = (
        exports.withColumn("_days", parse_file_name_dates(export_format))
        .select("*", "_days.*")
        .drop("_days")
    )
    records = export_records(
        with_dates,
        {name: name for name in _KNOWN_COLUMNS} | dict(further),
        export_format,
    )
    return records.drop("line", "column_names")


def _map_extra_columns(header_names: Sequence[str]) -> dict[str, str]:
    extra_names = [name for name in header_names if name not in ("", *_KNOWN_COLUMNS)]
    return dict(zip(extra_names, _disambiguate_names(extra_names)))


def _disambiguate_names(column_names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to colliding names. Spark column names are case-insensitive, so `Value` becomes `Value_2`."""
    used_names = {"folder", "file_name", *COMBINED_COLUMNS}
    names = []
    for original in column_names:
        name, suffix = original, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{original}_{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names
