"""Count a unigram tokenizer's tokens without materializing them.

An Aho-Corasick automaton finds the vocabulary matches, and the Viterbi recursion tracks only the best score and its
token count, with no lattice or back pointers. It follows the standard unigram tokenizer rules:

- Ties between paths to a position are broken in favor of the longest last piece.
- An out-of-vocabulary character can be consumed as unknown, at the lowest vocabulary score minus ten.
- With byte fallback, an unknown character counts as one token per UTF-8 byte; otherwise, a run of them counts as one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame

from sitecast.llm.arrays import pack_binary_rows, reduce_rows, unpack
from sitecast.llm.broadcasts import CloudpickleBroadcast
from sitecast.llm.texts import add_text_features, find_masked_runs
from sitecast.llm.vocabularies import PieceVocabulary, UnigramVocabulary

UNKNOWN_PENALTY = 10.0


def count_tokens(
    docs: DataFrame,
    vocabulary: PieceVocabulary | UnigramVocabulary,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_tokens` and `token_score`: the token count and total score of the normalized text's best segmentation.

    Counts match the vocabulary's unigram tokenizer, excluding special tokens. Null and empty texts have zero tokens.
    Texts and words are never truncated, and each row is counted independently, regardless of its other columns.
    """
    unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
    byte_fallback = vocabulary.has_byte_fallback
    # If no piece or run of unknowns can cross a word boundary, Viterbi only needs to run once per distinct word.
    can_split_words = " " in vocabulary.scores and not any(
        " " in piece.lstrip(" ") for piece in vocabulary.scores
    )
    broadcast = CloudpickleBroadcast(
        docs.sparkSession, (build_automaton(vocabulary.scores), vocabulary.segments)
    )

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        automaton, pre_tokenize = broadcast.value
        segments = pa.array(
            (pre_tokenize(text.as_py()) for text in texts), pa.list_(pa.string())
        )
        units, offsets = segments.values, segments.offsets.to_numpy()
        if can_split_words:
            units, word_offsets = _split_before_spaces(units)
            offsets = word_offsets[offsets]
        units = units.dictionary_encode()
        distinct = units.dictionary.to_numpy(zero_copy_only=False)
        results = np.fromiter(
            (
                viterbi(unit, automaton, unknown_score, byte_fallback)
                for unit in distinct
            ),
            "i8, f8",
        )
        counts, scores = (
            reduce_rows(results[name][units.indices.to_numpy()], offsets)
            for name in results.dtype.names
        )
        return {"n_tokens": counts, "token_score": scores}

    return add_text_features(
        docs, text_col, count_batch, "n_tokens bigint, token_score double"
    )


def build_automaton(scores: Mapping[str, float]) -> Automaton:
    """Build an automaton that yields each match's length and score, ordered by end position and then longest first."""
    automaton = Automaton()
    for piece, score in scores.items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    return automaton


def viterbi(
    text: str, automaton: Automaton, unknown_score: float, byte_fallback: bool
) -> tuple[int, float]:
    """Return the token count and score of the best segmentation of a text."""
    scores, counts = [-math.inf] * (len(text) + 1), [0] * (len(text) + 1)
    scores[0], finalized_pos, unknown_end = 0.0, 0, -1

    def consume_unknowns(stop: int) -> None:
        nonlocal finalized_pos, unknown_end
        for i in range(finalized_pos, stop):
            if scores[i] + unknown_score > scores[i + 1]:
                n_tokens = (
                    len(text[i].encode()) if byte_fallback else int(i != unknown_end)
                )
                scores[i + 1], counts[i + 1], unknown_end = (
                    scores[i] + unknown_score,
                    counts[i] + n_tokens,
                    i + 1,
                )
        finalized_pos = stop

    for last_pos, (length, score) in automaton.iter(text):
        if finalized_pos < last_pos:
            consume_unknowns(last_pos)
        end = last_pos + 1
        score += scores[end - length]
        if score > scores[end]:
            scores[end], counts[end] = score, counts[end - length] + 1
        if length == 1:
            finalized_pos = end
    if finalized_pos < len(text):
        consume_unknowns(len(text))
    return counts[-1], scores[-1]


def _split_before_spaces(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return the words with their leading spaces attached, and per-text offsets into them."""
    data, offsets = unpack(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        find_masked_runs(data == ord(" "), offsets)[0]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary_rows(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
