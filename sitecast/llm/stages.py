"""Pipeline stages that turn raw documents into training sequences. Each is a function of (spark, docs, data_dir).

Every stage except packing preserves the input columns. Nulls, long texts, ties and duplicate rows are handled as in
the underlying operators, and an empty input produces an empty output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, length, size, struct, when, xxhash64

from sitecast.functions.columns import quoted
from sitecast.llm import queries
from sitecast.llm.frames import columns_except, read_or_compute
from sitecast.llm.mixing import seeded_sample_key, apply_mix
from sitecast.llm.near_duplicates import drop_near_duplicates
from sitecast.llm.repeats import remove_repeats
from sitecast.llm.toxicity import score_toxicity
from sitecast.sources.paths import SharedPath
from sitecast.sources.scratch import create_scratch_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels")

_log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `data_dir`'s labels. Null and empty texts are kept."""
    rows = docs.select(struct(*map(quoted, docs.columns)).alias("row"), "text")
    return (
        score_toxicity(rows, queries.train_toxicity_model(spark, data_dir))
        .filter("predicted = 0")
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster. Rows with null or blank text or a null id are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that already occur in earlier documents, and recompute `n_chars` where the text changed.

    Documents that become empty are dropped; those whose text was already null or empty are kept.
    """
    other_cols = columns_except(docs, ["text"])
    rows = docs.select("doc_id", "text", struct(*other_cols).alias("rest"))
    deduped = remove_repeats(rows, queries.REPEAT_BYTES, whole_characters=True).filter(
        "n_bytes = 0 OR length(kept) > 0"
    )
    text = col("kept").cast("string")
    updates = {
        "text": text,
        "n_chars": when(size("spans") > 0, length(text)).otherwise(col("rest.n_chars")),
    }
    return deduped.select(
        *(updates.get(name, col("rest")[name]).alias(name) for name in docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the standard source mix. Each document appears zero, one or two times, and copies share its id."""
    return apply_mix(docs, queries.plan_standard_mix(docs)[1], seeded_sample_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's chunks with their positions in the training sequences. Duplicates are packed separately."""
    return queries.pack_documents(docs)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Run named stages on the documents in `data_dir`. Each output is written to Parquet and read by the next stage.

    With a `checkpoint_dir`, outputs persist there and a rerun resumes after the last completed stage. Checkpoints are
    keyed only on the input files and the sequence of stage names, so rename a stage when you change its logic.
    """
    docs = queries.read_table(spark, data_dir, "documents")
    fingerprint = _fingerprint_inputs(spark, data_dir) if checkpoint_dir else ""
    checkpoint_dir = checkpoint_dir or create_scratch_dir(spark, "pipeline")
    for name, stage in stages:
        fingerprint = sha256(f"{fingerprint} {name}".encode()).hexdigest()[:16]
        docs = read_or_compute(
            spark,
            f"{checkpoint_dir}/{name}-{fingerprint}",
            partial(stage, spark, docs, data_dir),
        )
        if _log.isEnabledFor(logging.INFO):
            _log.info("The stage %s leaves %d rows", name, docs.count())
    return docs


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    """Hash the paths, sizes and modification times of each input table's files, without reading any data columns."""
    digests = {}
    for name in _INPUT_TABLES:
        if SharedPath(spark, f"{data_dir}/{name}.parquet").exists():
            file_hash = xxhash64(
                "_metadata.file_path",
                "_metadata.file_size",
                "_metadata.file_modification_time",
            )
            file_hashes = (
                queries.read_table(spark, data_dir, name)
                .select(file_hash.alias("file"))
                .distinct()
            )
            digests[name] = file_hashes.agg(bit_xor("file")).first()[0]
    return repr(digests)
