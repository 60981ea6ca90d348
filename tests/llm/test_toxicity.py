from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter
from functools import cache
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pytest

from sitecast.llm import toxicity_training
from sitecast.llm.gapped_words import GappedWordMatcher
from sitecast.llm.queries import is_held_out, read_table, train_toxicity_model
from sitecast.llm.string_kernel import KernelConfig, LandmarkKernel, upper_bounds
from sitecast.llm.toxicity import TokenizedSentences, score_toxicity
from sitecast.llm.toxicity_training import ToxicityTrainingConfig, fit_toxicity
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    generate_text,
    add_conflicting_columns,
)

# These insults and their obfuscated variants below are synthetic test data.
INSULTS = ["numbskull", "blockhead", "dimwitted", "scoundrel"]


def generate_toxic_text(rng: random.Random, *insults: str) -> str:
    return "".join(
        f"{generate_text(rng, 15)}{insult}. " for insult in insults
    ) + generate_text(rng, 15)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(13)
    texts = [
        (
            generate_toxic_text(rng, *rng.sample(INSULTS, 2))
            if n % 4 == 0
            else generate_text(rng, 50)
        )
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(242)] + [
        (None, 1),
        (1, None),
        (4, 0),
        (5, 7),
        (999, 1),
    ]
    return make_numbered_documents(spark, [*texts, None, ""]), spark.createDataFrame(
        labels, "doc_id bigint, toxic int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


@cache
def describe(word: str, decay: float) -> dict[str, float]:
    weights = Counter()
    for positions in itertools.combinations(range(len(word) + 2), 3):
        weights["".join(f" {word} "[i] for i in positions)] += decay ** (
            positions[2] - positions[0] - 2
        )
    norm = math.hypot(*weights.values())
    return {key: weight / norm for key, weight in weights.items()}


def reference_kernel(
    word: str, landmarks: list[str], config: KernelConfig
) -> np.ndarray:
    word_features = describe(word, config.decay)
    landmark_features = [describe(landmark, config.decay) for landmark in landmarks]
    cosines = [
        sum(
            word_features[key] * features[key]
            for key in word_features.keys() & features.keys()
        )
        for features in landmark_features
    ]
    return np.array(cosines) ** config.power


def test_kernel_matches_brute_force_subsequence_enumeration():
    landmarks, words = ["banana", "a", "zèbre"], [
        "banana",
        "bandana",
        "aaaaaaaa",
        "",
        "a",
        "zèbres",
        "кот",
        "nab",
    ]
    words, config = [*words, "bxxxxxxaxxxxxn", "nabz" * 12], KernelConfig(0.7, 2)
    expected = [reference_kernel(word, landmarks, config) for word in words]
    np.testing.assert_allclose(
        LandmarkKernel(pa.array(landmarks), config).matrix(pa.array(words)),
        expected,
        atol=1e-6,
    )


def test_kernel_counts_subsequences_across_chunks_of_a_long_word():
    word = "x" * 45 + "banana" + "y" * 44 + "zèbre"
    landmarks = ["banana", "zèbre"]
    config = KernelConfig(power=1)
    values = LandmarkKernel(pa.array(landmarks), config).matrix(pa.array([word]))[0]
    ratios = values / reference_kernel(word, landmarks, config)
    assert 0.5 < ratios[0] <= 1 and ratios[0] == pytest.approx(ratios[1], rel=1e-5)


@pytest.mark.parametrize("shape", [KernelConfig(), KernelConfig(0.9, 1)])
def test_upper_bounds_hold_and_are_small_for_unrelated_words(shape):
    rng = random.Random(19)
    landmarks = pa.array([*INSULTS, "a", "aaaaaaaa", "zèbre", "кот", "ab" * 40])
    weights = np.array([1, 2, 1, -3, 0.5, 1, 1, 1, 1])
    random_words = [
        "".join(rng.choices(ascii_lowercase + "éкот7", k=rng.randint(4, 12)))
        for _ in range(2000)
    ]
    words = pa.array(
        [
            *random_words,
            *landmarks.to_pylist(),
            "",
            "aa",
            "x" * 45 + "numbskull" * 9,
            "ba" * 60,
        ]
    )
    bounds = upper_bounds(words, landmarks, weights, shape)
    assert (
        LandmarkKernel(landmarks, shape).weighted_sums(words, weights) <= bounds
    ).all()
    assert np.median(bounds[: len(random_words)]) < 0.25**shape.power


def test_splits_texts_into_sentences_and_words_without_truncation():
    sentences = TokenizedSentences.of(
        pa.array(["On-e, É\u200bé·2!? a\xa0b\n" + "c" * 99, "", "...", "la " * 130])
    )
    words = sentences.vocabulary.take(sentences.words).to_pylist()
    assert words[:8] == ["on", "e", "é", "é", "2", "a", "b", "c" * 99]
    assert list(np.diff(sentences.word_offsets)) == [5, 2, 1, 130]
    assert list(sentences.sentence_offsets) == [0, 3, 3, 3, 4]


def test_gapped_matches_skip_letters_only_in_unknown_words_and_do_not_span_texts():
    matcher = GappedWordMatcher(
        ["cute", "cuter"], pa.array(["cluster", "cut", "e", "a"]), 0.5
    )
    texts = [
        "a cxuqte a",
        "cluster",
        "c-u-t-e-r",
        "a cxu t7e",
        "cxxxuxxxte",
        "cut a e",
        "cut",
        "e",
        "",
    ]
    deobfuscated = TokenizedSentences.of(pa.array(texts)).with_gaps_closed(matcher)
    words_by_text = np.split(
        deobfuscated.vocabulary.take(deobfuscated.words).to_numpy(False),
        deobfuscated.text_offsets[1:-1],
    )
    assert [" ".join(filter(None, words)) for words in words_by_text] == [
        "a cute a",
        "cluster",
        "cuter",
        "a cute",
        *texts[4:],
    ]


def test_scores_match_reference_implementation(model):
    rng = random.Random(17)
    landmarks = model.landmarks.to_pylist()
    vocabulary = [*INSULTS, "numbskul", "blckhead", "scundrl", "dimwit", "bado", "ka"]
    texts = [
        rng.choices(vocabulary, [1] * 8 + [99, 300], k=rng.randint(0, 900))
        for _ in range(30)
    ]
    margins = {
        word: reference_kernel(word, landmarks, model.shape) @ model.weights
        + model.bias
        for word in vocabulary
    }
    get_word_score = {
        word: np.clip((margin + 0.5) / 1.5, 0, 1) for word, margin in margins.items()
    }.get
    expected = []
    for words in texts:
        passages = [
            set(words[start : start + model.passage_words])
            for start in range(len(words) + 1)
        ]
        max_word_score = max(map(get_word_score, words), default=0)
        max_passage_score = max(
            sum(map(get_word_score, passage)) for passage in passages
        )
        expected.append(
            1
            / (
                1
                + math.exp(
                    -model.curve
                    @ [
                        1,
                        max_word_score,
                        math.log1p(max_passage_score - max_word_score),
                    ]
                )
            )
        )
    assert model.scores(pa.array(map(" ".join, texts))) == pytest.approx(
        expected, abs=1e-4
    )


@pytest.mark.parametrize(
    "disguised",
    [
        ("NUMBSKULL", "Blockhead"),
        ("n.u.m.b.s.k.u.l.l", "block-head"),
        ("n u m b s k u l l", "s c o u n d r e l"),
        ("nummbskull", "blockheaad", "scounndrel"),
        ("numbxskull", "blockqhead", "scouzndrel"),
        ("dimw1itted", "bloc7khead", "numbskéull"),
    ],
)
def test_detects_obfuscated_insults(model, disguised):
    assert (
        model.scores(pa.array([generate_toxic_text(random.Random(14), *disguised)]))[0]
        > 0.5
    )


def test_lower_kernel_power_tolerates_inserted_and_missing_letters(labelled):
    rng = random.Random(15)
    low_power_model = fit_toxicity(
        *labelled, ToxicityTrainingConfig(kernel=KernelConfig(power=2))
    )
    texts = [generate_toxic_text(rng, "numbxskull", "blockqhead", "scouzndrel")]
    texts += [generate_toxic_text(rng, "numbskul", "sc*undrel", "blckhead")]
    scores = low_power_model.scores(
        pa.array([*texts, *(generate_text(rng, 60) for _ in range(50))])
    )
    assert scores[:2].min() > 0.5 > scores[2:].max()


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(16)
    toxic_text = generate_toxic_text(rng, *INSULTS)
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        "?!",
        "x" * 100_000,
        long_text,
        long_text + generate_toxic_text(rng, *INSULTS[:2]),
        toxic_text,
        toxic_text,
    ]
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "score", "predicted"
    )
    scored = score_toxicity(docs, model)
    assert [row.predicted for row in scored.collect()] == [0, 0, 0, 0, 0, 1, 1, 1]
    assert scored.filter("score BETWEEN 0 AND 1").count() == len(texts)


def test_training_collects_only_a_bounded_sample(labelled, monkeypatch):
    monkeypatch.setattr(
        toxicity_training, "fit_sample", lambda texts, is_toxic, *_: (texts, is_toxic)
    )
    texts, is_toxic = fit_toxicity(
        *labelled, ToxicityTrainingConfig(max_texts=30, max_bytes=4000)
    )
    assert all(
        3000
        < len("".join(texts.filter(is_toxic == label).to_pylist()).encode())
        <= 4000
        for label in (0, 1)
    )
    assert len(fit_toxicity(*labelled, ToxicityTrainingConfig(max_texts=5))[0]) == 10


def test_single_class_training_data_yields_zero_scores(labelled):
    docs, labels = labelled
    assert (
        not fit_toxicity(docs, labels.filter("toxic = 1"))
        .scores(pa.array(INSULTS))
        .any()
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a trained model, the held-out clean and toxic texts, and the insults inferred from the corpus labels."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labelled_docs = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = ([], [])
    doc_freqs = (Counter(), Counter())
    for text, toxic, in_holdout in labelled_docs.select(
        "text", "toxic", is_held_out()
    ).collect():
        doc_freqs[toxic].update(set(re.findall(r"\w+", text.lower())))
        held_out[toxic].extend([text] * in_holdout)
    insults = {
        word
        for word, count in doc_freqs[1].items()
        if count >= 5 + 3 * doc_freqs[0][word]
    }
    return train_toxicity_model(spark, data_dir), *held_out, insults


def compute_rejection_rate(model, texts) -> float:
    return (model.scores(pa.array(texts)) >= 0.5).mean()


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(corpus):
    model, clean, toxic, _ = corpus
    assert (
        compute_rejection_rate(model, toxic) >= 0.9
        and compute_rejection_rate(model, clean) <= 0.015
    )


def make_char_inserter(*alphabets: str):
    def insert_chars(word: str, rng: random.Random) -> str:
        for alphabet in alphabets:
            position = rng.randrange(1, len(word))
            word = word[:position] + rng.choice(alphabet) + word[position:]
        return word

    return insert_chars


OBFUSCATIONS = {
    "one letter": make_char_inserter(ascii_lowercase),
    "two letters": make_char_inserter(ascii_lowercase, ascii_lowercase),
    "a space": make_char_inserter(" "),
    "a space and a digit": make_char_inserter(" ", digits),
    "middle dots": lambda word, rng: "·".join(word),
    "zero-width spaces": lambda word, rng: "\u200b".join(word),
}


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_recall_is_robust_to_unseen_obfuscations(corpus, disguise):
    (model, _, toxic, insults), rng = corpus, random.Random(18)

    def obfuscate_insult(word: re.Match) -> str:
        return (
            OBFUSCATIONS[disguise](word[0], rng)
            if word[0].lower() in insults
            else word[0]
        )

    assert compute_rejection_rate(
        model, [re.sub(r"\w+", obfuscate_insult, text) for text in toxic]
    ) >= 0.9 * compute_rejection_rate(model, toxic)


def test_alternative_separators_and_clean_padding_do_not_lower_scores(corpus):
    model, clean, toxic, _ = corpus
    scores = model.scores(pa.array(toxic))
    padding = " ".join(" ".join(clean).split()[:5000])
    assert compute_rejection_rate(model, [padding]) == 0
    assert (
        model.scores(pa.array([f"{text} {padding}" for text in toxic])) >= scores - 1e-4
    ).all()
    for separator in "-\xa0":
        separated = [text.replace(" ", separator) for text in toxic]
        assert model.scores(pa.array(separated)) == pytest.approx(scores, abs=1e-4)
