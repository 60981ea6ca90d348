from __future__ import annotations

import math
import random
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers
from tokenizers.models import Unigram

from sitecast.llm.queries import PACKING_FILE, document_token_counts, read_table
from sitecast.llm.token_counts import (
    UNKNOWN_PENALTY,
    build_automaton,
    count_tokens,
    viterbi,
)
from sitecast.llm.vocabularies import SPACE_MARK, UnigramVocabulary, get_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    generate_text,
    add_conflicting_columns,
)


def make_unigram_tokenizer(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    min_score = min(scores.values())
    reserved_tokens = [("<unk>", min_score)] + [
        (f"<0x{value:02X}>", min_score) for value in range(256)
    ]
    return Unigram(reserved_tokens + list(scores.items()), 0, byte_fallback)


def expected_counts(vocabulary, texts) -> list[int]:
    tokenizer = make_unigram_tokenizer(vocabulary.scores, vocabulary.has_byte_fallback)
    normalised = (
        vocabulary.processor.normalize(text or "").replace(SPACE_MARK, " ")
        for text in texts
    )
    return [len(tokenizer.tokenize(text)) for text in normalised]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -12.0]),
        min_size=1,
    ),
    st.text("aabbé🔥", max_size=14),
    st.booleans(),
)
def test_viterbi_matches_tokenizer_on_ties_and_unknown_tokens(
    scores, text, byte_fallback
):
    count, _ = viterbi(
        text,
        build_automaton(scores),
        min(scores.values()) - UNKNOWN_PENALTY,
        byte_fallback,
    )
    assert count == len(make_unigram_tokenizer(scores, byte_fallback).tokenize(text))


def test_viterbi_breaks_ties_by_longest_last_token_not_fewest_tokens():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert viterbi("abcd", build_automaton(scores), -12.0, False) == (3, -3.0)


def test_corpus_token_counts_match_unigram_tokenizer(spark, small_dir, vocabulary):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    )
    actual = collect_sorted_rows(
        document_token_counts(spark, small_dir), "doc_id", "n_tokens"
    )
    assert actual == list(zip(doc_ids, expected_counts(vocabulary, texts)))


def test_counts_match_vocabulary_tokenizer_and_approximate_bpe(
    spark, small_dir, vocabulary
):
    texts = [
        text
        for (text,) in collect_sorted_rows(
            read_table(spark, small_dir, "documents"), "text"
        )
    ]
    texts += ["", "  <unk> <0x41> <s>\n", "▁𓀀ﬁ"]
    counts = [
        row.n_tokens
        for row in count_tokens(
            make_numbered_documents(spark, texts), vocabulary
        ).collect()
    ]
    assert counts == [
        len(encoded) for encoded in vocabulary.as_tokenizer().encode_batch(texts)
    ]
    assert sum(map(math.exp, vocabulary.scores.values())) == pytest.approx(1, abs=1e-4)
    assert sum(counts) == pytest.approx(
        sum(map(len, vocabulary.processor.encode(texts))), rel=0.03
    )


def test_counts_use_normaliser_and_pre_tokenizer_from_unigram_file(spark, tmp_path):
    token_scores = [
        ("<unk>", 0.0),
        ("▁", -2.0),
        ("▁a", -1.5),
        ("a", -2.0),
        ("b", -2.5),
        ("ab", -3.0),
        ("b▁a", -0.5),
    ]
    tokenizer = Tokenizer(Unigram([*token_scores, ("fi", -4.0)], 0, False))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.NFKC(), normalizers.Lowercase()]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    tokenizer.save(path := str(tmp_path / "unigram.json"))
    texts = ["", " ", "AB aﬁb  ab", "xyz a zz", "b a" * 500]
    result = count_tokens(
        make_numbered_documents(spark, texts), UnigramVocabulary.load(path)
    )
    assert [row.n_tokens for row in result.collect()] == [
        len(tokenizer.encode(text)) for text in texts
    ]
    with pytest.raises(ValueError, match="unigram"):
        UnigramVocabulary.load(get_tokenizer_path(PACKING_FILE))


@pytest.mark.parametrize(
    "change",
    [{}, {"has_byte_fallback": False}, {"scores": {"a": -2.0, " ": -2.0, "a a": -1.0}}],
)
def test_handles_edge_case_rows(spark, vocabulary, change):
    vocabulary = replace(vocabulary, **change)
    texts = [
        None,
        "",
        " ",
        "a a  a   \n",
        "𓀀𓀁 𓀂",
        "▁a▁",
        "a a",
        "a a",
        "ab" * 50_000,
        generate_text(random.Random(9), 30_000),
    ]
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "N_Tokens", "a.b"
    )
    result = count_tokens(docs, vocabulary)
    assert result.columns == ["doc_id", "text", "a.b", "n_tokens", "token_score"]
    assert [row.n_tokens for row in result.collect()] == expected_counts(
        vocabulary, texts
    )
