"""Test operators on a document larger than both a slice and a block, with the content to detect at the very end."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from sitecast.llm import queries
from sitecast.llm.languages import fit_languages, identify_languages
from sitecast.llm.licenses import scan_licenses
from sitecast.llm.near_duplicates import find_near_duplicates
from sitecast.llm.packing import tokenize_and_chunk
from sitecast.llm.repeats import remove_repeats
from sitecast.llm.texts import SLICE_BYTES
from sitecast.llm.token_counts import count_tokens
from sitecast.llm.toxicity import score_toxicity
from sitecast.llm.toxicity_training import fit_toxicity
from sitecast.llm.vocabularies import get_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    make_numbered_documents,
    generate_text,
    words,
    write_tables,
)

RNG = random.Random(21)
REPEATED_PASSAGE = " " + " ".join(words(RNG, 500))
N_REPEATS = SLICE_BYTES // len(REPEATED_PASSAGE.encode()) + 1
# The insults are synthetic test data.
ENDING = " " + " ".join(words(RNG, 20)) + " MIT License numbskull blockhead"


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    texts = [ENDING, REPEATED_PASSAGE * N_REPEATS + ENDING]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    data_dir = write_tables(tmp_path_factory.mktemp("long"), {"documents": rows})
    return queries.read_table(spark, data_dir, "documents").select("doc_id", "text")


def test_removes_duplicate_span_at_end_of_document(docs):
    _, (n_bytes, [(start, end)]) = collect_sorted_rows(
        remove_repeats(docs), "n_bytes", "spans"
    )
    assert n_bytes > SLICE_BYTES and (start, end) == (
        n_bytes - len(ENDING.encode()),
        n_bytes,
    )


def test_detects_near_duplicate_with_appended_word(docs):
    near_duplicate_df = docs.filter("doc_id = 1").selectExpr(
        "2L", "concat(text, ' more')"
    )
    assert collect_sorted_rows(
        find_near_duplicates(docs.union(near_duplicate_df)), "doc_id", "class_id"
    ) == [(0, 0), (1, 1), (2, 1)]


def test_detects_license_at_end_of_document(docs):
    assert collect_sorted_rows(scan_licenses(docs), "licenses.word") == [
        ([20],),
        ([500 * N_REPEATS + 20],),
    ]


def test_counts_and_chunks_all_tokens(docs, vocabulary):
    def get_expected_token_count(tokenizer: Tokenizer) -> int:
        count_once, count_twice = (
            len(
                tokenizer.encode(
                    REPEATED_PASSAGE * n + ENDING, add_special_tokens=False
                )
            )
            for n in (1, 2)
        )
        return count_once + (count_twice - count_once) * (N_REPEATS - 1)

    long_doc_df = docs.filter("doc_id = 1")
    path = get_tokenizer_path(queries.PACKING_FILE)
    assert collect_sorted_rows(count_tokens(long_doc_df, vocabulary), "n_tokens") == [
        (get_expected_token_count(vocabulary.as_tokenizer()),)
    ]
    lengths = collect_sorted_rows(
        tokenize_and_chunk(long_doc_df, path, queries.END_ID), "length"
    )
    assert (
        sum(length for (length,) in lengths)
        == get_expected_token_count(Tokenizer.from_file(path)) + 1
    )


def test_toxicity_score_is_independent_of_document_length(spark, docs):
    rng = random.Random(22)
    texts = [
        generate_text(rng, 40) + "numbskull. blockhead." * (n % 4 == 0)
        for n in range(120)
    ]
    labels_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "int(id % 4 = 0) AS toxic"
    )
    (short_score,), (long_score,) = collect_sorted_rows(
        score_toxicity(
            docs, fit_toxicity(make_numbered_documents(spark, texts), labels_df)
        ),
        "score",
    )
    assert short_score > 0.5 and long_score == pytest.approx(short_score)


def test_identifies_language(spark, docs, vocabulary):
    labelled_df = spark.createDataFrame(
        [("own", REPEATED_PASSAGE), ("other", "krzt schpf tzck")],
        "lang string, text string",
    )
    model = fit_languages(labelled_df, vocabulary.scores, passes=1)
    assert (
        collect_sorted_rows(identify_languages(docs, model), "lang_pred")
        == [("own",)] * 2
    )
