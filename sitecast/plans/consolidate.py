"""Plans that load downloaded exports into tables and maintain the site name lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitecast.functions.values import nan_to_null
from sitecast.jobs import consolidate, upserts
from sitecast.operators import combining, export_audits
from sitecast.operators.cleaning import clean_files, summarise_cleaning
from sitecast.operators.parsing import READING_COLUMNS, open_exports
from sitecast.operators.sites import attach_site_names, audit_lookup
from sitecast.sources.scratch import create_scratch_dir
from sitecast.sources.tables import load_files, load_table


def clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the legend and trailing blank lines from each export, and return its audit row and stored text."""
    cleaned = consolidate.write_cleaned_exports(
        spark, load_files(spark, data_dir), create_scratch_dir(spark, "cleaned")
    )
    return cleaned.selectExpr(
        "path",
        "n_original",
        "n_cleaned",
        "modified",
        "error IS NOT NULL AS unreadable",
        "if(error IS NULL, string(content), NULL) AS cleaned_text",
    )


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files modified and lines removed by cleaning, per folder."""
    return summarise_cleaning(clean_files(load_files(spark, data_dir)))


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all exports into one typed table, using each file's header and keeping source path and line number."""
    return consolidate.read_exports(spark, load_files(spark, data_dir))


def quarantine_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records, and return the rejected ones with their rejection reason and raw line."""
    _, rejected = consolidate.load_exports(
        spark, load_files(spark, data_dir), create_scratch_dir(spark, "load")
    )
    return rejected


def build_site_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table of site IDs and names from the exports."""
    return consolidate.write_site_lookup(
        spark,
        load_files(spark, data_dir),
        f"{create_scratch_dir(spark, 'lookup')}/sites",
    )


def combine_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each folder's exports by column name, adding dates from the file names and site names from the lookup."""
    files = load_files(spark, data_dir)
    sites = load_table(spark, data_dir, "sites")
    combined = consolidate.write_combined_exports(
        spark, files, sites, f"{create_scratch_dir(spark, 'combine')}/csv"
    )
    return combined.select(*combining.COMBINED_COLUMNS)


def combined_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each folder's combined table as gzipped CSV, and read back their union with the common extra columns."""
    return _write_and_read_combined_csv(spark, data_dir, single_files=False)


def combined_single_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each folder's combined table in parallel to a single uncompressed CSV file, and read them all back."""
    return _write_and_read_combined_csv(spark, data_dir, single_files=True)


def _write_and_read_combined_csv(
    spark: SparkSession, data_dir: str, single_files: bool
) -> DataFrame:
    files = load_files(spark, data_dir)
    sites = load_table(spark, data_dir, "sites")
    output_dir = f"{create_scratch_dir(spark, 'combine')}/csv"
    compressed = not single_files
    consolidate.write_combined_exports(
        spark,
        files,
        sites,
        output_dir,
        single_files=single_files,
        compressed=compressed,
    )
    extra_columns_df = spark.createDataFrame(
        [], "units string, quality string, monitor string, remark string"
    ).limit(0)
    combined = combining.union_by_name(
        [extra_columns_df, consolidate.read_combined_exports(spark, output_dir)]
    )
    return combined.select(
        "folder", *combining.COMBINED_COLUMNS, *extra_columns_df.columns
    )


def preview_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five combined rows, ordered by file path and line number."""
    files = load_table(spark, data_dir, "raw_files")
    sites = load_table(spark, data_dir, "sites")
    return combining.preview_combined_rows(files, sites, 5).select(
        *combining.COMBINED_COLUMNS
    )


def combine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each folder's combined files, and its rows before and after the site name join."""
    exports = open_exports(load_files(spark, data_dir))
    sites = load_table(spark, data_dir, "sites")
    return combining.summarise_combining(exports, sites)


def filename_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the measure, site and date range from each file name."""
    return export_audits.catalogue_files(load_table(spark, data_dir, "raw_files"))


def export_header_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct headers in each folder, and report any missing columns required to build samples."""
    return export_audits.summarise_headers(load_files(spark, data_dir))


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types from its own records to detect schema drift."""
    return export_audits.infer_types(load_files(spark, data_dir))


def download_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare received and requested hours to detect empty or truncated files that a rerun would skip."""
    return export_audits.download_completeness(load_files(spark, data_dir))


def enrich_site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the full archive with site names from the lookup table."""
    readings = load_table(spark, data_dir, "observations").select(
        "row_id", "measure", *READING_COLUMNS, "name"
    )
    return attach_site_names(
        readings.withColumn("value", nan_to_null("value")),
        load_table(spark, data_dir, "sites"),
    )


def site_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the archive's sites against the lookup for missing keys, duplicate join keys and name conflicts."""
    return audit_lookup(
        load_table(spark, data_dir, "observations"),
        load_table(spark, data_dir, "sites"),
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as CSV, one folder per measure, and read it back with an explicit schema."""
    output_dir = f"{create_scratch_dir(spark, 'handover')}/csv"
    consolidate.write_archive_csv(
        load_table(spark, data_dir, "observations"), output_dir
    )
    return consolidate.read_archive_csv(spark, output_dir)


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with the archive's current values, upsert the exports, and return the merge action per hour."""
    observations = load_table(spark, data_dir, "observations")
    table = upserts.readings_table(
        observations.sparkSession, create_scratch_dir(spark, "readings")
    )
    upserts.start_readings(table, observations)
    upserts.merge_exports(table, load_files(spark, data_dir))
    return table.read().select("measure", *READING_COLUMNS, "action")


def upsert_site_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the lookup table and upsert each site's latest name from the readings, leaving one row per site."""
    table = upserts.lookup_table(spark, create_scratch_dir(spark, "lookup"))
    table.replace(load_table(spark, data_dir, "sites"))
    return upserts.merge_site_names(table, load_table(spark, data_dir, "observations"))
