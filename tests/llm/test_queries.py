"""Tests for the built-in corpus queries: output schemas, parity with any reference SQL, edge cases and empty tables."""

from __future__ import annotations

import pytest

from sitecast.llm import queries, queries_sql
from sitecast.llm.queries_sql import NEAREST_EMBEDDINGS
from tests.compare import connect
from tests.llm.corpora import assert_matches_sql

STATEMENTS = {
    "repeated_passages": queries_sql.REPEATED_PASSAGES,
    "document_licenses": queries_sql.LICENSE_NAME_MATCHES,
    "source_mix": queries_sql.MIX_TARGETS,
    "top_inner_products": queries_sql.TOP_INNER_PRODUCTS,
}

COLUMNS = {
    "repeated_passages": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double, lang_share double",
    "document_licenses": (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double"
    ),
    "source_mix": (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, repeats int, source string"
    ),
    "top_inner_products": "query_id bigint, rank int, vec_id bigint, score bigint",
    "near_duplicate_embeddings": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "packed_sequences": (
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
        "offset bigint"
    ),
    "document_token_counts": "doc_id bigint, n_tokens bigint, token_score double",
    "near_duplicate_documents": "doc_id bigint, class_id bigint, kept boolean",
    "document_toxicity": "doc_id bigint, held_out boolean, score double, predicted int",
    "nearest_embeddings": "query_id bigint, rank int, vec_id bigint, score double",
}


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), STATEMENTS[name], data_dir
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus"])
def test_nearest_embeddings_has_high_recall_and_exact_distances(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in connect(data_dir)
        .sql(NEAREST_EMBEDDINGS)
        .fetchall()
    }
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in queries.nearest_embeddings(
            spark, data_dir
        ).collect()
    }
    common_pairs = expected.keys() & actual.keys()
    assert len(actual) == len(expected) and len(common_pairs) >= 0.9 * len(expected)
    assert [actual[pair] for pair in common_pairs] == pytest.approx(
        [expected[pair] for pair in common_pairs], rel=1e-14
    )


@pytest.mark.parametrize("name", ["document_languages", "document_toxicity"])
def test_models_score_every_edge_case_document(spark, odd_corpus, name):
    scored = (
        getattr(queries, name)(spark, odd_corpus)
        .dropna()
        .filter("score BETWEEN 0 AND 1")
    )
    assert scored.count() == queries.read_table(spark, odd_corpus, "documents").count()


@pytest.mark.parametrize("name", COLUMNS)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_corpus, name
):
    result = getattr(queries, name)(spark, empty_corpus)
    assert (
        ", ".join(map(" ".join, result.dtypes)) == COLUMNS[name]
        and result.collect() == []
    )
