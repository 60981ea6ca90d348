from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sitecast.llm import languages
from sitecast.llm.languages import (
    LanguageModel,
    PieceTrie,
    fit_languages,
    identify_languages,
)
from sitecast.llm.queries import document_languages, read_table
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    generate_text,
    add_conflicting_columns,
)

PIECES = sorted([" ", " a", "a", "ab", "aba", "b", "ba", "bé", "ééé"])
WORDS = ["a", "abab", "ababa", "béab", "éééé", "xyz", "baba"]
SOFT = "la le li lo mi mo na".split()
HARD = "kr zt sch pf tz ck".split()


def enumerate_segmentations(text: str) -> list[list[int]]:
    """Return every segmentation of the text as a list of piece IDs, where 0 denotes an unknown character."""
    prefixes = [
        text[:end]
        for end in range(1, len(text) + 1)
        if end == 1 or text[:end] in PIECES
    ]
    piece_ids = {
        prefix: PIECES.index(prefix) + 1 if prefix in PIECES else 0
        for prefix in prefixes
    }
    return [
        [piece_ids[prefix], *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(text[len(prefix) :])
    ] or [[]]


@pytest.fixture(scope="module")
def toy() -> LanguageModel:
    probabilities = np.random.default_rng(2).dirichlet(np.ones(len(PIECES) + 1), 2).T
    return LanguageModel(
        PieceTrie(PIECES), ["one", "two"], np.array([0.5, 0.5]), probabilities
    )


def test_forward_algorithm_sums_over_all_segmentations(toy):
    expected = [
        sum(
            toy.probabilities[segmentation].prod(axis=0)
            for segmentation in enumerate_segmentations(f" {word}")
        )
        for word in WORDS
    ]
    np.testing.assert_allclose(toy.log_likelihoods(pa.array(WORDS)), np.log(expected))


def reference_log_likelihood(model: LanguageModel, word: str) -> np.ndarray:
    text, forward = f" {word}", [np.zeros(2)]
    for end in range(1, len(text) + 1):
        suffixes = [text[start:end] for start in range(max(end - 3, 0), end)]
        candidates = [
            (suffix, PIECES.index(suffix) + 1 if suffix in PIECES else 0)
            for suffix in suffixes
        ]
        log_probs = [
            forward[-len(suffix)] + np.log(model.probabilities[piece_id])
            for suffix, piece_id in candidates
            if piece_id or len(suffix) == 1
        ]
        forward.append(np.logaddexp.reduce(log_probs))
    return forward[-1]


@pytest.mark.parametrize("n_cells", [100, 1 << 16])
def test_scores_long_words_in_full(toy, monkeypatch, n_cells):
    monkeypatch.setattr(languages, "_LATTICE_CELLS", n_cells)
    rng = random.Random(3)
    words = [
        "".join(rng.choices("aabbéx", k=length))
        for length in [5, 10_000, *range(30, 200)]
    ] + ["ab" * 5_000]
    expected = [reference_log_likelihood(toy, word) for word in words]
    np.testing.assert_allclose(
        toy.log_likelihoods(pa.array(words)), expected, rtol=1e-12
    )


def test_document_predictions_match_reference_implementation(spark, toy):
    texts = [
        "www.example.org/articles/babababababab",
        "ABA béé, ba",
        "é" * 40 + " a",
        "b",
    ]
    predictions = identify_languages(
        make_numbered_documents(spark, texts), toy
    ).collect()
    for text, row in zip(texts, predictions):
        word_likelihoods = np.exp(
            [
                reference_log_likelihood(toy, word)
                for word in re.findall("[a-zé]+", text.lower())
            ]
        )
        joint = word_likelihoods.prod(axis=0)
        assert row.lang_pred == toy.languages[
            joint.argmax()
        ] and row.score == pytest.approx(joint.max() / joint.sum())
        assert row.lang_share == pytest.approx(
            (word_likelihoods[:, joint.argmax()] / word_likelihoods.sum(axis=1)).mean()
        )


def test_expected_counts_weight_segmentations_by_probability(toy):
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES) + 1)
    for word, count in zip(WORDS, counts):
        segmentations = enumerate_segmentations(f" {word}")
        probabilities = [
            math.prod(toy.probabilities[segmentation, 1])
            for segmentation in segmentations
        ]
        for segmentation, probability in zip(segmentations, probabilities):
            np.add.at(expected, segmentation, count * probability / sum(probabilities))
    np.testing.assert_allclose(
        toy.expected_counts(pa.array(WORDS), counts, 1), expected
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    held_out = (
        predictions_df.where("held_out AND lang_pred != 'und'")
        .select("lang", "lang_pred", "score")
        .toPandas()
    )
    assert (
        len(held_out) > 150
        and (held_out["lang"] == held_out["lang_pred"]).mean() >= 0.98
    )
    assert held_out["score"].between(0.25, 1).all()


def test_handles_edge_case_rows(spark, vocabulary):
    rng = random.Random(10)
    rows = [
        (name, generate_text(rng, 40, syllables))
        for name, syllables in [("soft", SOFT), ("hard", HARD)] * 20
    ]
    rows += [(None, generate_text(rng, 500, SOFT)), ("hard", None), ("soft", "")]
    model = fit_languages(
        spark.createDataFrame(rows, "lang string, text string"), vocabulary.scores, 10
    )

    mixed_language_text = generate_text(rng, 10_000, SOFT) + generate_text(
        rng, 40_000, HARD
    )
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 … !? 🔥", "und"),
        ("LALO MINA", "soft"),
        ("LALO MINA", "soft"),
    ]
    cases += [("krzt" * 20_000, "hard"), (mixed_language_text, "hard")]
    docs_df = add_conflicting_columns(
        documents(spark, [(None, text) for text, _ in cases]), "score", "lang"
    )
    predictions = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in predictions] == [language for _, language in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )


def test_handles_ties_empty_training_set_and_too_many_labels(spark, monkeypatch):
    labelled_df = spark.createDataFrame(
        [("b", "aba"), ("a", "aba")], "lang string, text string"
    )
    for train_df, expected in [
        (labelled_df, ("a", pytest.approx(0.5))),
        (labelled_df.limit(0), ("und", 0)),
    ]:
        predictions_df = identify_languages(
            make_numbered_documents(spark, ["ab"]),
            fit_languages(train_df, PIECES, None, passes=1),
        )
        assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [expected]
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="distinct labels"):
        fit_languages(labelled_df, PIECES)
