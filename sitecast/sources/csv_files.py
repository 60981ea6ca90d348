"""Read and write standard CSV: a header, double quotes where needed, inner quotes doubled, nulls as empty fields."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, from_csv, lit, struct, when
from pyspark.sql.types import StructType

from sitecast.functions.columns import quoted
from sitecast.functions.dates import parse_iso_date
from sitecast.functions.text import parse_decimal, parse_whole_number
from sitecast.functions.values import nan_to_null
from sitecast.sources.csv_records import ends_in_quoted_field, read_records
from sitecast.sources.paths import SharedPath
from sitecast.sources.tables import SCHEMAS

# Spark's defaults would trim fields, escape with backslashes and write empty strings as "".
_DIALECT = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Disable column pruning so Spark also detects malformed fields in columns the query does not select.
_STRICT_OPTIONS = {"mode": "FAILFAST", "columnPruning": False}

# Part files of this size can each be read by a single task, with no need to scan for multiline fields.
ROWS_PER_FILE = 250_000

# Only split a file if it exceeds this size and is at least twice the average partition size.
_SMALL_FILE_BYTES = 1 << 20


class SplitStrategy(StrEnum):
    """How CSV files are split across tasks. For well-formed files this affects only the query plan, not the result."""

    FILES = "files"
    """Each file is read by one task."""
    LINES = "lines"
    """Files are split at line boundaries, which is only correct if there are no multiline fields."""
    RECORDS = "records"
    """Files are split at line boundaries and multiline records are reassembled; see `csv_records`."""


def choose_split_strategy(spark: SparkSession, paths: Sequence[str]) -> SplitStrategy:
    """Choose the cheapest strategy that uses all cores. If any file is large, this runs one parallel line scan."""
    lines = spark.read.text(paths)
    # Gzip files are not splittable, so there is no benefit in scanning them for multiline fields.
    splittable_size = when(~col("path").endswith(".gz"), col("length"))
    max_size, total_size = (
        spark.read.load(paths, "binaryFile")
        .agg(F.max(splittable_size), F.sum("length"))
        .first()
    )
    if (
        not max_size
        or max_size <= _SMALL_FILE_BYTES
        or max_size * lines.rdd.getNumPartitions() < 2 * total_size
    ):
        return SplitStrategy.FILES
    return (
        SplitStrategy.LINES
        if lines.filter(ends_in_quoted_field(col("value"))).isEmpty()
        else SplitStrategy.RECORDS
    )


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str | None = None,
    infer_types: bool = True,
    split: SplitStrategy | None = None,
    file_col: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read CSV files of any size that have the same header. Quoted fields may contain line breaks.

    The header must match `schema`. Without a schema, types are inferred, or all columns are read as strings if
    `infer_types` is false. Pass `split` to skip the scan in `choose_split_strategy` when the file layout is known.
    Set `file_col` to add a column with the URI of each row's source file.

    By default, extra fields are dropped and missing or unparseable fields become null. With `strict`, a malformed
    record instead fails the query that reads it, so truncated files and extra delimiters are not silently accepted.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    split = split or (
        choose_split_strategy(spark, paths) if paths else SplitStrategy.FILES
    )
    options = _DIALECT | _STRICT_OPTIONS if strict else _DIALECT
    reader = spark.read.options(
        **options, enforceSchema=False, inferSchema=infer_types and schema is None
    )
    if split == SplitStrategy.RECORDS:
        parsed_df = _parse_records(*read_records(spark, paths), reader, options, schema)
    else:
        df = reader.csv(paths, schema=schema, multiLine=split == SplitStrategy.FILES)
        if not file_col:
            return df
        parsed_df = df.select(
            df.metadataColumn("_metadata").file_path.alias("file"),
            struct("*").alias("fields"),
        )
    return parsed_df.select(
        "fields.*", *([col("file").alias(file_col)] if file_col else [])
    )


def _parse_records(
    file_headers: DataFrame,
    records: DataFrame,
    reader: DataFrameReader,
    options: dict,
    schema: StructType | str | None,
) -> DataFrame:
    """Validate the headers against the schema and return each record's source `file` and parsed `fields`."""
    spark = records.sparkSession
    headers = (
        file_headers.groupBy("text")
        .agg(F.min("file").alias("file"))
        .orderBy("file")
        .collect()
    )
    if schema is None:
        # Only Spark's JVM reader can infer a schema from a Dataset of CSV strings.
        with_header_df = (
            spark.createDataFrame(headers[:1], "text string, file string")
            .unionByName(records)
            .select("text")
        )
        jvm_dataset = getattr(with_header_df._jdf, "as")(
            spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        schema = DataFrame(reader._jreader.csv(jvm_dataset), spark).schema
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    for header, file in headers:
        if [name.lower() for name in next(csv.reader([header]))] != [
            name.lower() for name in schema.names
        ]:
            raise ValueError(f"The header of {file} is not {','.join(schema.names)}")
    options = {name: str(value) for name, value in options.items()}
    return records.select(
        "file", from_csv("text", schema.toDDL(), options).alias("fields")
    )


def read_csv_columns(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: str,
    optional: Sequence[str] = (),
    keep_others: bool = False,
    file_col: str | None = None,
) -> DataFrame:
    """Select the columns in `schema` from a CSV by name and cast them to their declared types.

    Malformed fields become null. Missing columns raise an error unless listed in `optional`. With `keep_others`, extra
    columns are appended as strings. The `file_col` added by `read_csv` is treated like any other input column.
    """
    raw_df = read_csv(spark, path, infer_types=False, file_col=file_col)
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    missing_cols = [
        name
        for name in column_types
        if name not in raw_df.columns and name not in optional
    ]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")

    def cast_column(name: str, data_type: str):
        column = (
            col(quoted(name)) if name in raw_df.columns else lit(None).cast("string")
        )
        if data_type in ("bigint", "int"):
            return parse_whole_number(column, data_type)
        parser = {"double": parse_decimal, "date": parse_iso_date}.get(data_type)
        return parser(column) if parser else column.try_cast(data_type)

    extra_cols = [
        quoted(name)
        for name in raw_df.columns
        if keep_others and name not in column_types
    ]
    return raw_df.select(
        *(
            cast_column(name, data_type).alias(name)
            for name, data_type in column_types.items()
        ),
        *extra_cols,
    )


def read_incidents_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an incidents CSV. Only the two date columns and the site column are required."""
    optional_cols = ("incident_id", "incident_name", "site_name", "acres", "notes")
    return read_csv_columns(spark, path, SCHEMAS["incidents"], optional_cols)


def read_sites_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a site lookup table with `site` and `name` columns. Extra columns are kept as strings."""
    return read_csv_columns(spark, path, SCHEMAS["sites"], keep_others=True)


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write CSV part files, each with a header, to a new directory. NaN is written as null."""
    columns = [
        (
            nan_to_null(quoted(name)).alias(name)
            if data_type in ("double", "float")
            else quoted(name)
        )
        for name, data_type in df.dtypes
    ]
    writer = df.select(*columns).write.options(
        **_DIALECT, maxRecordsPerFile=ROWS_PER_FILE
    )
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)


def write_combined_csv(df: DataFrame, partition_col: str, root: str) -> list[str]:
    """Write a CSV directory `<root>/combined_<value>` for each value of `partition_col` and return the paths.

    The input is scanned once regardless of the number of directories, and large directories are written by multiple
    tasks. Rows with a null or empty partition value are written to `combined_`.
    """
    spark = df.sparkSession
    output_df = df.withColumn(
        "csv_folder", concat_ws("", lit("combined_"), partition_col)
    )
    write_csv(output_df, root, partition_by="csv_folder")
    output_dirs = []
    for name in SharedPath(spark, root).child_names():
        if name.startswith("csv_folder="):
            output_dirs.append(f"{root}/{name.removeprefix('csv_folder=')}")
            SharedPath(spark, f"{root}/{name}").move_to(output_dirs[-1])
    return output_dirs
