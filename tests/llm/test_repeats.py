from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitecast.llm import blocks, packets, repeats
from sitecast.llm.repeats import remove_repeats
from sitecast.llm.suffix_sort import lcp_array, suffix_array
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    generate_text,
    add_conflicting_columns,
)


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """Compute the expected (doc_id, n_bytes, spans, kept) rows by mapping every byte window to its earliest document."""
    encoded_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for doc_key, data in sorted(encoded_docs):
        for offset in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[offset : offset + length], doc_key)
    results = []
    for (doc_id, text), (doc_key, data) in zip(rows, encoded_docs):
        spans = []
        for offset in range(len(data) - length + 1):
            if first_doc_by_window[data[offset : offset + length]] < doc_key:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + length))
        boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
        retained_bytes = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        results.append(
            (doc_id, len(data), spans, None if text is None else retained_bytes)
        )
    return sorted(results, key=repr)


def outcome(df) -> list[tuple]:
    return sorted(
        ((*row[:2], list(map(tuple, row.spans)), row.kept) for row in df.collect()),
        key=repr,
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    passages = [generate_text(rng, size) for size in (6, 8, 9, 12, 70)]
    texts = [
        "".join(
            generate_text(rng, rng.randint(0, 9)) + passage
            for passage in rng.sample(passages, 3)
        )
        for _ in range(90)
    ]
    texts += [passages[-1]] * 40 + [
        "ab" * 300,
        "ba" * 100,
        "\0" * 200,
        "\0" * 49,
        "🔥" * 30,
        "é🔥" * 20,
        "",
        None,
    ]
    return [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        (None, texts[0]),
        *[(None, "z" * 99)] * 2,
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 97, 255]), max_size=90).map(bytes) | st.binary(),
    st.integers(1, 100),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    order = suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[offset : offset + depth] for offset in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert list(lcp_array(np.frombuffer(text, np.uint8), order, depth)) == expected_lcp


@pytest.mark.parametrize("length", [1, 7, 50, 90])
def test_repeats_match_brute_force(spark, rows, length):
    assert outcome(
        remove_repeats(documents(spark, rows), length)
    ) == brute_force_repeats(rows, length)


@pytest.mark.parametrize("crowded", [1, 30])
def test_result_is_independent_of_partitioning_and_skew_threshold(
    spark, rows, monkeypatch, crowded
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 700)
    monkeypatch.setattr(blocks, "BUCKET_BYTES", 3000)
    monkeypatch.setattr(repeats, "CROWDED_ANCHOR", crowded)
    assert outcome(remove_repeats(documents(spark, rows))) == brute_force_repeats(
        rows, 50
    )


def test_result_is_unchanged_by_multi_stage_shuffle(spark, rows, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 700)
    monkeypatch.setattr(blocks, "BUCKET_BYTES", 7000)
    monkeypatch.setattr(packets, "MAX_DIRECT_BUCKETS", 1)
    monkeypatch.setattr(repeats, "CROWDED_ANCHOR", 60)
    assert outcome(remove_repeats(documents(spark, rows))) == brute_force_repeats(
        rows, 50
    )
    assert outcome(remove_repeats(make_numbered_documents(spark, ["short", None]))) == [
        (0, 5, [], b"short"),
        (1, 0, [], None),
    ]


def test_matches_require_fifty_bytes_and_do_not_span_documents(spark):
    text = generate_text(random.Random(3), 50).replace("é", "e")
    result = remove_repeats(
        make_numbered_documents(
            spark,
            [text[:70], text[70:140], text[30:110], text[1:50], text[1:51], text[:140]],
        )
    )
    assert [spans for _, _, spans, _ in outcome(result)] == [
        [],
        [],
        [],
        [],
        [(0, 50)],
        [(0, 140)],
    ]


def test_handles_very_long_texts_and_duplicate_rows(spark):
    long_text = generate_text(random.Random(4), 40_000)
    rows = [
        (5, long_text),
        (5, long_text),
        (9, "new: " + long_text[-100_000:]),
        (1, long_text[150_000:150_060]),
    ]
    assert outcome(remove_repeats(documents(spark, rows))) == brute_force_repeats(
        rows, 50
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    docs = make_numbered_documents(
        spark, ["Ā" + "x" * 60 + "é", "aƀ" + "x" * 60 + "èb"]
    )
    assert remove_repeats(docs).filter("doc_id = 1").first().kept == b"a\xc6\xa8b"
    assert (
        remove_repeats(docs, whole_characters=True).filter("doc_id = 1").first().kept
        == b"ab"
    )


def test_extra_columns_pass_through_despite_internal_name_conflicts(spark):
    result = remove_repeats(
        add_conflicting_columns(
            make_numbered_documents(spark, ["x" * 60] * 2),
            "block",
            "owner",
            "KEPT",
            "a.b",
        )
    )
    assert result.columns == [
        "doc_id",
        "block",
        "owner",
        "a.b",
        "n_bytes",
        "spans",
        "kept",
    ]
    assert collect_sorted_rows(result, "block", "owner", "kept") == [
        ("block", "owner", b""),
        ("block", "owner", b"x" * 60),
    ]
