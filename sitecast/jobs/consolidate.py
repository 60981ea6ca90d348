"""Jobs that consolidate download folders into tables. Each accepts a file table, folder paths or export file paths."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract, url_decode, when
from pyspark.sql.types import StructType

from sitecast.export_format import DEFAULT_FORMAT, ExportFormat
from sitecast.operators.cleaning import (
    UNREADABLE_ERROR,
    clean_files,
    summarise_cleaning,
)
from sitecast.operators.combining import (
    combine_exports,
    combine_folders,
    has_invalid_file_name_dates,
    parse_file_name_dates,
    validate_headers,
    union_by_name,
)
from sitecast.operators.parsing import (
    RECORD_COLUMNS,
    accepted_records,
    open_exports,
    read_records,
    rejected_records,
    validate_records,
)
from sitecast.operators.sites import build_site_dimension
from sitecast.session import get_bounded_session
from sitecast.sources.csv_files import (
    SplitStrategy,
    read_csv,
    read_csv_columns,
    read_sites_csv,
    write_combined_csv,
    write_csv,
)
from sitecast.sources.csv_parts import group_by_header, concat_csv_parts
from sitecast.sources.csv_tables import CsvTable, write_csv_tables
from sitecast.sources.folders import FileSource, open_files, write_folders
from sitecast.sources.paths import SharedPath
from sitecast.sources.scratch import materialize, short_lived_folder, stash
from sitecast.sources.tables import write_table

ARCHIVE_CSV_SCHEMA = "row_id bigint, measure string, site bigint, date date, start_hour int, value double, name string"
COMBINED_CSV_SCHEMA = (
    "path string, line_no bigint, site bigint, date date, start_hour int, value double, name_x string, "
    "start_date date, end_date date, name_y string"
)

_TABLE_PREFIX = "combined_"
# Extracts a table's source folder from the URI of its single file or of one of its part files.
_FOLDER_URI_REGEX = rf"/{_TABLE_PREFIX}([^/]*)(?:\.csv|/(?!{_TABLE_PREFIX})[^/]*)\z"


def write_cleaned_exports(
    spark: SparkSession,
    files: FileSource,
    output: str,
    as_files: bool = False,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Write the cleaned exports and their audit columns to the file table `<output>/cleaned`, and return it.

    If `as_files` is set, also write them as individual files under `<output>/files`. Source files are not modified.
    """
    cleaned = write_table(
        clean_files(open_files(spark, files), export_format), f"{output}/cleaned"
    )
    if as_files:
        write_folders(cleaned, f"{output}/files")
    return cleaned


def read_exports(
    spark: SparkSession, files: FileSource, export_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Read all records into one typed DataFrame with path and line_no. The result is empty if no file is readable."""
    records = read_records(open_files(spark, files), RECORD_COLUMNS, export_format)
    return records.select("path", "line_no", *RECORD_COLUMNS)


def write_site_lookup(
    spark: SparkSession,
    files: FileSource,
    output: str,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Write the distinct (site, name) pairs found in the exports as CSV to `output`, and return them."""
    SharedPath(spark, output).require_new()
    lookup = materialize(
        build_site_dimension(
            read_records(open_files(spark, files), ["site", "name"], export_format)
        )
    )
    write_csv(lookup, output)
    return lookup


def write_combined_exports(
    spark: SparkSession,
    files: FileSource,
    sites: DataFrame | str,
    output: str,
    strict: bool = False,
    export_format: ExportFormat = DEFAULT_FORMAT,
    single_files: bool = False,
    compressed: bool = False,
) -> DataFrame:
    """Write each folder's exports as one CSV table `<output>/combined_<folder>`, and return their union.

    `sites` is the site lookup or the path to its CSV. Each table has all columns of the lookup and of its folder's
    exports, and is header-only if they have no records. Empty and unreadable files are skipped with a warning and
    listed in `<output>/problems`, which also lists manually saved files with invalid dates in their names. In strict
    mode, these problems fail the job before anything is written.

    The files are scanned twice regardless of the number of folders: once for the headers and once to write all tables.
    The returned DataFrame has the columns common to all folders. Evaluating it triggers a third scan, because the
    written CSV cannot distinguish empty strings from nulls.

    Each table is a folder of part files, or one file `combined_<folder>.csv` if `single_files` is set; see `csv_parts`.
    Every row repeats its source path and site attributes, so tables are several times larger than the exports unless
    the part files are `compressed` with gzip.
    """
    if single_files and compressed:
        raise ValueError("Only tables in parts can be compressed, not single files")
    SharedPath(spark, output).require_new()
    sites = sites if isinstance(sites, DataFrame) else read_sites_csv(spark, sites)
    exports = open_exports(open_files(spark, files), export_format)
    validation = validate_headers(exports, strict, export_format)
    rows, headers = combine_folders(exports, sites, validation, export_format)
    tables = {
        folder: CsvTable(_TABLE_PREFIX + quote(folder, safe=""), header)
        for folder, header in headers.items()
    }
    if single_files:
        with short_lived_folder(spark, "parts") as temp_dir:
            folders = write_csv_tables(rows, "folder", tables, temp_dir)
            concat_csv_parts(
                spark,
                {
                    f"{name}.csv": parts
                    for (name, _), parts in zip(tables.values(), folders)
                },
                output,
            )
    else:
        write_csv_tables(rows, "folder", tables, output, compressed)
    write_table(validation.problems, f"{output}/problems")
    return combine_exports(exports, sites, None, export_format)


def read_combined_exports(spark: SparkSession, root: str) -> DataFrame:
    """Read the tables written by `write_combined_exports`, union them by name and add a source `folder` column.

    Common columns are typed. Extra columns are strings, and are null where empty or missing from a table.
    Tables with the same header share one scan, so the query plan grows only with the number of distinct headers.
    """
    tables = [
        spark.createDataFrame([], f"folder string, {COMBINED_CSV_SCHEMA}").limit(0)
    ]
    # Decode twice: the folder name is URL-encoded in the table name and again in the file URI.
    folder = url_decode(url_decode(regexp_extract("folder", _FOLDER_URI_REGEX, 1)))
    for paths in group_by_header(
        spark, [f"{root}/{name}" for name in _list_table_names(spark, root)]
    ):
        table = read_csv_columns(
            spark, paths, COMBINED_CSV_SCHEMA, keep_others=True, file_col="folder"
        )
        tables.append(table.withColumn("folder", folder))
    return union_by_name(tables)


def import_folders(
    spark: SparkSession,
    folders: FileSource,
    sites: DataFrame | str,
    output: str,
    strict: bool = False,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Clean and combine download folders, opening each export once, and return an audit table of all exports.

    Writes the `cleaned` files, the `tables` from `write_combined_exports`, a per-folder `summary` and the audit table
    `account` under `output`. Each export's audit status is unopenable, undecodable, empty or combined.
    """
    SharedPath(spark, output).require_new()
    spark = get_bounded_session(spark)
    cleaned = write_cleaned_exports(spark, folders, output, export_format=export_format)
    write_table(summarise_cleaning(cleaned), f"{output}/summary")
    combined = write_combined_exports(
        spark, cleaned, sites, f"{output}/tables", strict, export_format
    )
    problems = spark.read.parquet(f"{output}/tables/problems")
    status = (
        when(col("error") == UNREADABLE_ERROR, "undecodable")
        .when(col("error").isNotNull(), "unopenable")
        .when(col("problem") == "empty", "empty")
        .otherwise("combined")
    )
    file_stats = cleaned.join(problems, "path", "left").join(
        combined.groupBy("path").count(), "path", "left"
    )
    audit_df = file_stats.withColumn(
        "days", parse_file_name_dates(export_format)
    ).select(
        "path",
        status.alias("status"),
        "modified",
        expr("coalesce(count, 0) AS n_rows"),
        "days.*",
        has_invalid_file_name_dates(export_format).alias("bad_dates"),
        "error",
    )
    return write_table(audit_df, f"{output}/account")


def load_exports(
    spark: SparkSession,
    files: FileSource,
    output: str,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> tuple[DataFrame, DataFrame]:
    """Write valid records to `<output>/accepted` and rejected records to `<output>/quarantine`, and return both."""
    SharedPath(spark, f"{output}/accepted").require_new()
    validated = stash(validate_records(open_files(spark, files), export_format))
    accepted = write_table(accepted_records(validated), f"{output}/accepted")
    return accepted, write_table(rejected_records(validated), f"{output}/quarantine")


def write_archive_csv(observations: DataFrame, output: str) -> list[str]:
    """Export the archive as one CSV folder `<output>/combined_<measure>` per measure, and return the folders."""
    columns = StructType.fromDDL(ARCHIVE_CSV_SCHEMA).names
    return write_combined_csv(observations.select(*columns), "measure", output)


def read_archive_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read `write_archive_csv` output with an explicit schema. Fails on a header mismatch or a malformed record."""
    folders = [f"{root}/{name}" for name in _list_table_names(spark, root)]
    return read_csv(
        spark, folders, ARCHIVE_CSV_SCHEMA, split=SplitStrategy.FILES, strict=True
    )


def _list_table_names(spark: SparkSession, root: str) -> list[str]:
    if not SharedPath(spark, root).exists():
        raise FileNotFoundError(f"No such folder: {root}")
    return [
        name
        for name in SharedPath(spark, root).child_names()
        if name.startswith(_TABLE_PREFIX)
    ]
