"""Parse exports into one typed table, resolving columns from each file's own header.

Spark's CSV source aligns the files of a scan by position, which silently swaps values when headers differ. Here
each file's header is resolved to field positions once, and its lines are then split and parsed in the same stage.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    lit,
    regexp_extract,
    size,
    split,
    substr,
    transform,
    when,
)

from sitecast.export_format import DEFAULT_FORMAT, ExportFormat
from sitecast.functions.columns import with_columns_evaluated_once
from sitecast.functions.dates import parse_date
from sitecast.functions.text import (
    WHITE_SPACE,
    count_line_feeds,
    empty_to_null,
    is_blank,
    parse_decimal,
    parse_whole_number,
    split_fields,
    split_records,
)
from sitecast.operators.cleaning import decode_exports, strip_footer

# The columns required to load a record as a reading.
READING_COLUMNS = ("site", "date", "start_hour", "value")
RECORD_COLUMNS = (*READING_COLUMNS, "name", "units")

ColumnSelection = Sequence[str] | Mapping[str, str]

_BYTE_ORDER_MARK = "\ufeff"


def open_exports(
    files: DataFrame, export_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return one row per export, replacing its content with the `lines` before the footer.

    `header` is the first non-blank line, `header_no` its line number and `column_names` its unquoted fields.
    `header` and `column_names` are null for blank or `unreadable` files. In a format with `multiline_fields`, a
    multiline record is stored in full at its first line, and its continuation lines are left blank.
    """
    text, body = col("text"), col("body")
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    lines_before_header = count_line_feeds(
        regexp_extract(body, rf"\A[{WHITE_SPACE}]*+", 0)
    )
    decoded = decode_exports(files).withColumn(
        "body", strip_footer(without_bom, export_format.footer_marker)
    )
    lines = split_records(body) if export_format.multiline_fields else split(body, "\n")
    with_lines = with_columns_evaluated_once(
        decoded,
        {
            "unreadable": text.isNull(),
            "lines": lines,
            "header_no": lines_before_header + 1,
        },
    )
    first_line = expr("get(lines, int(header_no) - 1)")
    return (
        with_lines.drop("content", "text", "body")
        .withColumn("header", when(~is_blank(first_line), first_line))
        .withColumn("column_names", split_fields(col("header")))
    )


def count_records() -> Column:
    """Return the record count for a row of `open_exports` that has a header."""
    return size(F.filter("lines", lambda line: ~is_blank(line))) - 1


def explode_export_lines(exports: DataFrame) -> DataFrame:
    """Explode the output of `open_exports` into one row per record, with its 1-based `line_no`, `line` and `fields`."""
    return (
        exports.selectExpr("*", "posexplode(lines) AS (line_no, line)")
        .drop("lines")
        .withColumn("line_no", expr("line_no + 1L"))
        .filter(expr("line_no > header_no") & ~is_blank(col("line")))
        .withColumn("fields", split_fields(col("line")))
    )


def export_records(
    exports: DataFrame,
    columns: ColumnSelection = RECORD_COLUMNS,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Apply `explode_export_lines` to the output of `open_exports` and add the selected export columns.

    `columns` lists header names, or maps them to output names. A column is matched by exact name, and is null where
    it is missing or empty. Reading columns are parsed to their types, and are null where malformed; all other
    columns remain raw strings.
    """
    column_mapping = (
        dict(columns)
        if isinstance(columns, Mapping)
        else {name: name for name in columns}
    )
    positions = _column_positions(list(column_mapping))
    lines = explode_export_lines(
        with_columns_evaluated_once(exports, positions).drop("header", "unreadable")
    )
    typed_cols, string_cols = {}, {}
    for (header_name, name), position in zip(column_mapping.items(), positions):
        field = get("fields", col(position))
        if header_name in READING_COLUMNS:
            typed_cols[name] = _parse_field(header_name, field, export_format)
        else:
            string_cols[name] = empty_to_null(field)
    return (
        with_columns_evaluated_once(lines, typed_cols)
        .withColumns(string_cols)
        .drop("header_no", *positions)
    )


def map_readings(
    exports: DataFrame,
    output_col: str,
    map_fn: Callable[..., Column],
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Add the array `output_col` to each `open_exports` row by applying `map_fn` to each line's typed `READING_COLUMNS`.

    All four are null for the header and for blank lines. Each file remains one row, so per-file aggregation needs no
    shuffle.
    """
    positions = _column_positions(READING_COLUMNS)

    def parse_and_map(fields: Column) -> Column:
        raw_fields = (get(fields, col(position)) for position in positions)
        return map_fn(
            *(
                _parse_field(column, field, export_format)
                for column, field in zip(READING_COLUMNS, raw_fields)
            )
        )

    mapped = transform(transform("lines", split_fields), parse_and_map)
    return (
        with_columns_evaluated_once(exports, positions)
        .withColumn(output_col, mapped)
        .drop(*positions)
    )


def read_records(
    files: DataFrame,
    columns: ColumnSelection = RECORD_COLUMNS,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Clean and parse a file table into records; see `export_records`. Unreadable files are skipped."""
    return export_records(open_exports(files, export_format), columns, export_format)


def rejection_reason() -> Column:
    """Return the rejection reason for a record's first invalid field, or null if the record is a valid reading."""
    return expr("""
        CASE WHEN site IS NULL THEN 'bad_site'
             WHEN date IS NULL THEN 'bad_date'
             WHEN start_hour IS NULL OR start_hour < 0 OR start_hour > 23 THEN 'bad_hour'
             WHEN value IS NULL THEN 'bad_value' END""")


def validate_records(
    files: DataFrame, export_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return every record with its folder as `measure`. Rejected records have a `reason` and keep their raw `line`."""
    return (
        read_records(files, READING_COLUMNS, export_format)
        .withColumn("reason", rejection_reason())
        .selectExpr(
            "path",
            "line_no",
            "folder AS measure",
            *READING_COLUMNS,
            "reason",
            "if(reason IS NULL, NULL, line) AS line",
        )
    )


def accepted_records(validated: DataFrame) -> DataFrame:
    """Return the typed records that passed `validate_records`."""
    return validated.filter("reason IS NULL").select(
        "path", "line_no", "measure", *READING_COLUMNS
    )


def rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed `validate_records`, with their raw lines."""
    return validated.filter("reason IS NOT NULL").select(
        "path", "line_no", "reason", "line"
    )


def _column_positions(header_names: Sequence[str]) -> dict[str, Column]:
    return {
        f"_position_{index}": (array_position("column_names", header_name) - 1).cast(
            "int"
        )
        for index, header_name in enumerate(header_names)
    }


def _parse_field(
    reading_column: str, field: Column, export_format: ExportFormat
) -> Column:
    if reading_column == "date":
        return parse_date(field, export_format.date_pattern)
    if reading_column == "value":
        return parse_decimal(field)
    return parse_whole_number(field, "bigint" if reading_column == "site" else "int")
