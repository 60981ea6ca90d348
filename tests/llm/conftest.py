from __future__ import annotations

import random

import pytest

from sitecast.llm.queries import PIECE_FILE
from sitecast.llm.vocabularies import PieceVocabulary, get_tokenizer_path
from tests.llm import corpora


@pytest.fixture(scope="session")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary.load(get_tokenizer_path(PIECE_FILE))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpora.write_tables(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write edge-case tables with unique IDs whose other values may be null, empty, tied or non-finite."""
    rng = random.Random(1)
    shared_text = corpora.generate_text(rng, 40)
    texts = [
        None,
        "",
        " \n",
        "é" * 80,
        "é" * 90,
        "CC BY, cc-by MIT\nLICENSE",
        "Apache Licenses İ",
        shared_text,
        shared_text,
    ]
    texts += [
        corpora.generate_text(rng, rng.randint(1, 90))
        + shared_text[: rng.randint(0, 120)]
        for _ in range(40)
    ]
    docs = [
        {
            "doc_id": n - 3,
            "text": text,
            "lang": rng.choice(["xx", None]),
            "source": rng.choice(["b", "B", "é", None]),
        }
        for n, text in enumerate(texts)
    ]
    vectors = [
        None,
        [0, 0, 0],
        [1, None, 2],
        [float("nan"), 1, 1],
        [float("-inf"), 1, 1],
    ]
    vectors += [
        [rng.choice([-1.5, -0.001, 0, 0.25, 3]) for _ in range(3)] for _ in range(60)
    ]
    tables = {
        "documents": docs,
        "labels": [
            {"doc_id": n, "toxic": rng.choice([0, 0, 1, None])} for n in range(-3, 60)
        ],
        "embeddings": [
            {"vec_id": 25 * n - 100, "embedding": vector}
            for n, vector in enumerate(vectors)
        ],
    }
    return corpora.write_tables(tmp_path_factory.mktemp("odd-corpus"), tables)
