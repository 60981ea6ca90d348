"""Predefined corpus queries, each a function of (spark, data_dir), and the settings that they share with pipelines.

`data_dir` holds the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) and
`embeddings` (vec_id, embedding, label). Tokenizer files are loaded from the directory set in TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit

from sitecast.functions.columns import with_columns_evaluated_once
from sitecast.llm import merkle, mixing
from sitecast.llm.frames import store
from sitecast.llm.hard_negatives import mine_hard_negatives
from sitecast.llm.languages import fit_languages, identify_languages
from sitecast.llm.license_templates import ALL_TEMPLATES, LICENSE_NAMES
from sitecast.llm.licenses import scan_licenses
from sitecast.llm.near_duplicates import find_near_duplicates
from sitecast.llm.nearest_vectors import nearest_vectors
from sitecast.llm.neighbour_graph import find_near_vectors
from sitecast.llm.packing import pack_texts
from sitecast.llm.products import quantize
from sitecast.llm.repeats import remove_repeats
from sitecast.llm.token_counts import count_tokens
from sitecast.llm.top_products import top_k_inner_products
from sitecast.llm.toxicity import ToxicityModel, score_toxicity
from sitecast.llm.toxicity_training import fit_toxicity
from sitecast.llm.vector_index import build_index
from sitecast.llm.vocabularies import PieceVocabulary, get_tokenizer_path
from sitecast.sources.scratch import create_scratch_dir

PIECE_FILE = "piece_bpe_32k.model"
PACKING_FILE = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
REPEAT_BYTES = 50
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
RESOLUTION = 256
LEAF_METADATA = ("doc_id", "source", "lang", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents held out from training for evaluation. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True)).alias(
        "held_out"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents in the training split."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def plan_standard_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the per-document word counts and sampling keys, and the source mixing plan."""
    sizes = docs.select(
        "doc_id",
        "source",
        mixing.word_count().alias("size"),
        mixing.seeded_sample_key().alias("draw"),
    )
    sizes = store(sizes)
    return sizes, mixing.plan_mix(
        sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences, returning each document chunk with its position."""
    return pack_texts(docs, get_tokenizer_path(PACKING_FILE), END_ID, SEQUENCE_LENGTH)


def mine_embedding_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine triplets for every hundredth embedding: five positives, each with ten negatives at 30-90% of its score."""
    vectors = embeddings.select(
        "vec_id", quantize("embedding", RESOLUTION).alias("embedding"), "label"
    )
    return mine_hard_negatives(vectors.filter("vec_id % 100 = 0"), vectors)


def audit_documents(docs: DataFrame, received_col: str) -> DataFrame:
    """Write a manifest of the documents and verify each text in `received_col` against its Merkle proof."""
    leaves = docs.select(
        "doc_id",
        "source",
        merkle.leaf_digest(*LEAF_METADATA, "text").alias("leaf"),
        merkle.leaf_digest(*LEAF_METADATA, received_col).alias("received"),
    )
    proofs = merkle.build_proofs(
        merkle.write_manifest(
            leaves, f"{create_scratch_dir(docs.sparkSession, 'audit')}/manifest"
        )
    )
    proof = col("proof")
    received = col("received")
    checks = {
        "proof_sha256": merkle.proof_digest(proof),
        "folded_root": merkle.compute_root_from_proof(received, proof),
    }
    audited = with_columns_evaluated_once(proofs, checks)
    return audited.selectExpr(
        "doc_id", "leaf", "subroot", "root", *checks, "folded_root = root AS verified"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a SHA-256 of the remaining bytes."""
    deduplicated = remove_repeats(_read_texts(spark, data_dir), REPEAT_BYTES)
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(coalesce(kept, X''), 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models fitted on the training split."""
    piece_scores = PieceVocabulary.load(get_tokenizer_path(PIECE_FILE)).scores
    model = fit_languages(
        read_table(spark, data_dir, "documents").filter(~is_held_out()), piece_scores
    )
    predictions = identify_languages(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out(), "lang_pred", "score", "lang_share"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's licence name matches (the `base` columns) and the labels of all names and notices."""
    scanned = scan_licenses(_read_texts(spark, data_dir), ALL_TEMPLATES)
    name_matches = scanned.withColumn(
        "named", F.filter("licenses", lambda match: match.template < len(LICENSE_NAMES))
    )
    return name_matches.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(named)) AS n_base",
        "array_min(named.word) AS first_word",
        "array_max(named.word) AS last_word",
        "array_join(sort_array(array_distinct(named.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    counted = mixing.count_repeats(
        *plan_standard_mix(read_table(spark, data_dir, "documents")), col("draw")
    )
    return counted.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "repeats",
        "source",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for every fiftieth embedding, quantized to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", RESOLUTION)
    )
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and connected component at a cosine similarity of at least 0.9."""
    components = find_near_vectors(read_table(spark, data_dir, "embeddings"))
    return components.select("vec_id", "n_links", "component_id", "kept")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens."""
    return pack_documents(_read_texts(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and log probability, using the unigram tokenizer and standard vocabulary."""
    return count_tokens(
        _read_texts(spark, data_dir),
        PieceVocabulary.load(get_tokenizer_path(PIECE_FILE)),
    ).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a weighted Jaccard similarity of 0.8 over five-word shingles."""
    return find_near_duplicates(_read_texts(spark, data_dir)).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", is_held_out(), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and return ten approximate nearest neighbours for every hundredth one, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(
        vectors.filter("vec_id % 100 = 0"), build_index(vectors), 10
    ).neighbours


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
