"""Intermediate results, kept in the shared folder `spark.checkpoint.dir` so that they outlive any executor."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sitecast.sources.paths import SharedPath
from sitecast.sources.tables import write_table


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, creating one on Hadoop's default file system if none is set."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or active_dir
        or _create_default_checkpoint_dir(spark)
    )
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _create_default_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = SharedPath(spark, f"/tmp/sitecast-{uuid4().hex}")
    if checkpoint_dir.uri().startswith(
        "file:"
    ) and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "The default file system is local: set spark.checkpoint.dir to a folder that all can reach"
        )
    checkpoint_dir.create_temporary_folder()
    return checkpoint_dir.uri()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    scratch_dir = _new_scratch_path(spark, purpose)
    SharedPath(spark, scratch_dir).create_temporary_folder()
    return scratch_dir


@contextmanager
def short_lived_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create an empty directory in shared storage that is deleted when the `with` block exits."""
    scratch_dir = _new_scratch_path(spark, purpose)
    with SharedPath(spark, scratch_dir).created_for_block():
        yield scratch_dir


def _new_scratch_path(spark: SparkSession, purpose: str) -> str:
    return f"{get_checkpoint_dir(spark)}/sitecast-{purpose}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint. Best for aggregated or packed rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stash(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like `materialize`, but write Parquet, which is far cheaper per row and allows column pruning on later reads.

    Filters on the `partition_by` column also benefit from partition pruning.
    """
    return write_table(
        df, f"{create_scratch_dir(df.sparkSession, 'stash')}/rows", partition_by
    )
