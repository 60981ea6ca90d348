"""Input table schemas, batch and streaming readers, and Parquet writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sitecast.catalogue import Measure, read_catalogue
from sitecast.session import get_session_for_size, session_setting
from sitecast.sources.paths import SharedPath

_RESPONSE_SCHEMA = (
    "response_id bigint, param string, site bigint, start_date date, end_date date, "
    "http_status int, elapsed_ms int, body binary"
)

SCHEMAS = {
    "measures": "measure string, param string, units string, ptype string",
    "sites": "site bigint, name string",
    "incidents": (
        "incident_id bigint, incident_name string, incident_dateonly_created string, "
        "incident_dateonly_extinguished string, site bigint, site_name string, acres double, notes string"
    ),
    "raw_files": "path string, folder string, file_name string, content binary, modified_at timestamp_ntz",
    "portal_responses": _RESPONSE_SCHEMA,
    "refetch_responses": _RESPONSE_SCHEMA,
    "observations": (
        "row_id bigint, measure string, site bigint, date date, start_hour int, value double, name string, "
        "quality int, loaded_at timestamp_ntz"
    ),
    "logger_hours": (
        "row_id bigint, site bigint, date date, start_hour int, pm25 double, temperature double, humidity double, "
        "wind_speed double, peak_speed double, precip double, solar double, dew_point double"
    ),
}

# Cap the input size per micro-batch so that little work is lost if a stream is interrupted during a backlog.
BYTES_PER_BATCH = 64 << 30

# Overlapping samples repeat long runs of values, which dictionary encoding would hide from the compression codec.
_TENSOR_OPTIONS = {"parquet.enable.dictionary": False, "compression": "zstd"}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema.

    Large tables are read with the session from `get_bounded_session` to limit the size of downstream tasks.
    """
    path = f"{data_dir}/{name}.parquet"
    return (
        get_session_for_size(spark, SharedPath(spark, path).matching_bytes())
        .read.schema(SCHEMAS[name])
        .parquet(path)
    )


def load_catalogue(spark: SparkSession, data_dir: str) -> list[Measure]:
    """Load the measure catalogue from the `measures` table."""
    return read_catalogue(load_table(spark, data_dir, "measures"))


def load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `raw_files` table, partitioned for parallel processing of the file contents."""
    return repartition_files(load_table(spark, data_dir, "raw_files"))


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a freshly scanned file table across all cores.

    Parsing costs far more than reading the compressed bytes, so a scan with few splits is worth a shuffle. A table
    with more partitions than cores is returned unchanged.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(parallelism, "path")
        if files.rdd.getNumPartitions() <= parallelism
        else files
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of incoming Parquet files."""
    # Using a glob allows the path to be either a single file or a folder.
    return build_file_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def build_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a rate-limited stream reader that picks up new files regardless of their modification time."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.schema(schema).options(maxFileAge="36500d", **rate_limit)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new Parquet folder with an encoding suited to the schema, optionally partitioned by `partition_by`."""
    if any(data_type.startswith("array<array") for _, data_type in df.dtypes):
        # Concurrent output writers avoid having to sort the tensors by the partition column first.
        with session_setting(
            df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "4"
        ):
            df.write.options(**_TENSOR_OPTIONS).parquet(path, partitionBy=partition_by)
    else:
        df.write.parquet(path, partitionBy=partition_by)
