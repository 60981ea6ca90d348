from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitecast.functions.text import WHITE_SPACE
from sitecast.llm.cutting_stock import (
    Knapsack,
    _build_initial_basis,
    choose_patterns,
    solve_relaxation,
)
from sitecast.llm.encoding import TextEncoder
from sitecast.llm.packing import tokenize_and_chunk, pack_chunks, pack_texts
from sitecast.llm.queries import PACKING_FILE, packed_sequences, read_table
from sitecast.llm.vocabularies import to_tiktoken_encoding, get_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.measuring import with_read_counter


@pytest.fixture(scope="module")
def engines():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_FILE))
    return tokenizer, to_tiktoken_encoding(tokenizer.to_str())


def expected_pieces(rows, tokenizer, chunk_length):
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), chunk_length):
            chunk = token_ids[start : start + chunk_length]
            yield doc_id, start, len(chunk), zlib.crc32(chunk), len(
                token_ids
            ), chunk.tobytes()


def get_validated_sequence_lengths(packed, max_length) -> list[int]:
    """Return each sequence's length, asserting that sequence IDs and chunks are contiguous and fit in max_length."""
    lengths = []
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        lengths += [0] * (offset == 0)
        assert (sequence_id, offset) == (
            len(lengths) - 1,
            lengths[-1],
        ) and offset + length <= max_length
        lengths[-1] += length
    return lengths


def test_knapsack_finds_optimal_pattern():
    rng = np.random.default_rng(1)
    sizes = np.array([3, 5, 7, 11])
    feasible_patterns = np.array(
        [
            counts
            for counts in itertools.product(range(8), repeat=4)
            if sizes @ counts <= 23
        ]
    )
    for prices in rng.uniform(-0.3, 1, (50, 4)):
        knapsack = Knapsack(sizes, prices, 23)
        best, *others = knapsack.good_patterns(3)
        assert (
            knapsack.value
            == pytest.approx((feasible_patterns @ prices).max())
            == pytest.approx(best @ prices)
        )
        assert all(pattern @ sizes <= 23 for pattern in [best, *others])


def test_linear_program_reaches_a_known_optimum():
    # Chvátal's paper-mill example: the optimum is 452.25 rolls for the LP relaxation and 453 for the integer problem.
    sizes = np.array([14, 31, 36, 45])
    demands = np.array([211, 395, 610, 97])
    assert solve_relaxation(sizes, demands * 1000, 100)[1].sum() == pytest.approx(
        452_250
    )
    patterns, pattern_counts = choose_patterns(sizes, demands, 100)
    assert (
        pattern_counts.sum() == 453
        and (pattern_counts @ patterns >= demands).all()
        and (patterns @ sizes <= 100).all()
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from([" ", "\n", "'s", "ing", "<|endoftext|>", "\xa0", "00"])
    ).map("".join)
)
def test_tiktoken_encoding_matches_reference_tokenizer(engines, text):
    assert (
        engines[1].encode(text, allowed_special="all")
        == engines[0].encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("name", [PACKING_FILE, "word_bpe_49k.json"])
def test_chunks_contain_every_token_exactly_once(spark, name):
    long_text = generate_text(random.Random(8), 30_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "é🔥 <|endoftext|>"),
        (4, long_text),
        (5, "twice"),
        (5, "twice"),
        (6, " " * 1_100_000),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "id", "pieces", "start")
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path(name), end_id=1, piece_length=1000, with_ids=True
    )
    expected = expected_pieces(
        rows, Tokenizer.from_file(get_tokenizer_path(name)), 1000
    )
    assert sorted(collect_sorted_rows(chunks), key=repr) == sorted(expected, key=repr)


def test_packs_without_padding_when_exact_fit_exists(spark):
    # First-fit decreasing would need 1,100 sequences for these lengths.
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    chunks = add_conflicting_columns(
        spark.createDataFrame([(n,) for n in lengths], "length int"),
        "offset",
        "size",
        "position",
    )
    packed = pack_chunks(chunks, 100)
    assert packed.columns == ["length", "size", "position", "sequence_id", "offset"]
    assert get_validated_sequence_lengths(packed, 100) == [100] * 900


def test_uses_smaller_chunks_when_documents_do_not_fit_together(spark):
    packed = pack_texts(
        make_numbered_documents(spark, [" a" * 64] * 100),
        get_tokenizer_path(PACKING_FILE),
        end_id=1,
        sequence_length=128,
    )
    lengths = get_validated_sequence_lengths(packed, 128)
    assert (sum(lengths), len(lengths)) == (6500, 51)


@pytest.mark.parametrize(
    "n_docs, shortest, longest", [(20_000, 9, 9), (20_000, 6, 31), (300, 1100, 1400)]
)
def test_short_and_hard_to_pack_documents_are_tokenized_once_and_fill_sequences(
    spark, engines, n_docs, shortest, longest
):
    rng = random.Random(shortest)
    rows = [
        (n, " a" * (rng.randint(shortest, longest) - 2) + " b") for n in range(n_docs)
    ]
    docs, read_counter = with_read_counter(documents(spark, rows))
    packed = pack_texts(docs, get_tokenizer_path(PACKING_FILE), end_id=1, with_ids=True)
    assert (
        np.mean(get_validated_sequence_lengths(packed, 2048)) > 0.98 * 2048
        and read_counter.value == n_docs
    )
    chunks = collect_sorted_rows(packed, *packed.columns[:6])
    assert chunks == list(
        expected_pieces(rows, engines[0], max(chunk[2] for chunk in chunks))
    )


def test_column_generation_improves_on_initial_basis():
    sizes = np.arange(400, 900, 3)
    demands = np.random.default_rng(2).integers(100, 300, len(sizes))
    patterns, pattern_counts = choose_patterns(sizes, demands, 2048)
    assert (pattern_counts @ patterns >= demands).all() and (
        patterns @ sizes <= 2048
    ).all()
    assert (
        pattern_counts.sum()
        < 1.005 * sizes @ demands / 2048
        < 0.96 * _build_initial_basis(sizes, demands, 2048)[1].sum()
    )


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            spark.createDataFrame([(0,), (None,), (1001,), (1002,)], "length int"), 1001
        )


def test_packs_corpus_with_little_padding(spark, medium_dir, engines):
    packed = packed_sequences(spark, medium_dir)
    rows = collect_sorted_rows(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(packed, *packed.columns[:5]) == [
        chunk[:5] for chunk in expected_pieces(rows, engines[0], 2048)
    ]
    assert np.mean(get_validated_sequence_lengths(packed, 2048)) > 0.985 * 2048


def test_deduplicated_word_encoding_matches_reference_tokenizer(engines):
    rng = random.Random(23)
    encoder = TextEncoder(get_tokenizer_path(PACKING_FILE))
    fragments = [
        *WHITE_SPACE,
        *" " * 20,
        *"aéà7.'\x1c🔥",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|",
        "endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    for batch in (texts, [""], [" ", "", " "]):
        token_ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            encoded.ids
            for encoded in engines[0].encode_batch(batch, add_special_tokens=False)
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected
