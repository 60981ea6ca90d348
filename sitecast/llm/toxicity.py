"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the subsequence kernel summed over all word pairs. A Nystroem approximation with
landmark words makes the SVM linear: each word's value is a weighted sum of its similarities to the landmarks, and a
sentence's margin is the sum of its word values plus a bias. Subsequences may span separators: letters that spell an
insult with gaps between them are treated as that single word; see `gapped_words`.

A text is scored by its most toxic passage, so surrounding clean text cannot dilute an insult. A logistic model computes
the score from the words that would each make a sentence toxic. See `toxicity_training` for model fitting.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sitecast.llm.arrays import (
    lengths_to_offsets,
    pack_binary_rows,
    reduce_rows,
    unpack,
)
from sitecast.llm.gapped_words import GappedWordMatcher
from sitecast.llm.string_kernel import KernelConfig, LandmarkKernel, upper_bounds
from sitecast.llm.texts import (
    add_text_features,
    byte_class,
    find_masked_runs,
    slice_by_bytes,
)

# Non-ASCII characters other than letters, marks and digits separate words: spaces, punctuation, invisible characters.
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"
_WORD_BYTES = byte_class(rb"[a-z0-9\x80-\xff]")
_SENTENCE_END_BYTES = byte_class(rb"[.!?\r\n]")

# Tokenization needs many times the input size in memory, so it uses smaller batches than scoring.
_SPLIT_BATCH_BYTES = 1 << 19

# Words with a margin at or below this do not affect the score. A margin of 1 or more is an insult with full confidence.
_NON_TOXIC_MARGIN = -0.5


@dataclass(frozen=True)
class TokenizedSentences:
    """Texts split into sentences and words, with each word encoded as an index into `vocabulary`."""

    vocabulary: pa.Array
    words: np.ndarray
    word_offsets: np.ndarray
    sentence_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedSentences:
        """Tokenize texts into lowercase runs of letters and digits. Words and sentences are never truncated."""
        words, n_words, n_sentences = zip(
            *[
                _tokenize(texts[part])
                for part in slice_by_bytes(texts, _SPLIT_BATCH_BYTES)
            ]
        )
        words = pa.concat_arrays(words).dictionary_encode()
        offsets = lengths_to_offsets(np.concatenate(n_words)), lengths_to_offsets(
            np.concatenate(n_sentences)
        )
        return cls(words.dictionary, words.indices.to_numpy(), *offsets)

    @property
    def text_offsets(self) -> np.ndarray:
        return self.word_offsets[self.sentence_offsets]

    def with_gaps_closed(self, matcher: GappedWordMatcher) -> TokenizedSentences:
        vocabulary, word_ids = matcher.restore(
            self.vocabulary, self.words, self.text_offsets
        )
        return replace(self, vocabulary=vocabulary, words=word_ids)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the word values in each sentence."""
        return reduce_rows(word_values[self.words], self.word_offsets)

    def evidence(self, word_margins: np.ndarray, window_size: int) -> np.ndarray:
        """Return per-text features: intercept, max word confidence, and log1p of the top window sum minus that max."""
        confidences = np.clip(
            (word_margins - _NON_TOXIC_MARGIN) / (1 - _NON_TOXIC_MARGIN), 0, 1
        )
        positions = np.flatnonzero((confidences > 0)[self.words])
        text_idx = np.searchsorted(self.text_offsets, positions, "right") - 1
        word_ids = self.words[positions]

        # An insult contributes from its position until it leaves the sliding window or the same word occurs again.
        ends = np.minimum(positions + window_size, self.text_offsets[text_idx + 1])
        order = np.argsort(word_ids, kind="stable")
        is_repeat = word_ids[order[1:]] == word_ids[order[:-1]]
        np.minimum.at(ends, order[:-1][is_repeat], positions[order[1:][is_repeat]])
        # Fixed-point values keep the cumulative sum exact, so a text's sums do not depend on the preceding texts.
        quantized = np.rint(confidences[word_ids] * 2**20)
        expired = np.bincount(
            np.searchsorted(positions, ends), quantized, len(positions) + 1
        )[:-1]
        scores = np.column_stack([quantized, np.cumsum(quantized - expired)]) / 2**20
        word_max, window_max = reduce_rows(
            scores, np.searchsorted(positions, self.text_offsets), np.maximum
        ).T
        return np.column_stack(
            [np.ones(len(word_max)), word_max, np.log1p(window_max - word_max)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: kernel `landmarks` and config (`shape`), SVM `weights` and `bias`, the `insults` matcher, and
    logistic coefficients (`curve`).
    """

    landmarks: pa.Array
    shape: KernelConfig
    weights: np.ndarray
    bias: float
    insults: GappedWordMatcher
    passage_words: int
    curve: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each text, or all zeros if the model has no landmarks."""
        if len(self.landmarks) == 0:
            return np.zeros(len(texts))
        sentences = TokenizedSentences.of(texts).with_gaps_closed(self.insults)
        # Compute exact margins only for words whose upper bound is high enough to affect the score.
        margins = (
            upper_bounds(sentences.vocabulary, self.landmarks, self.weights, self.shape)
            + self.bias
        )
        kernel = LandmarkKernel(self.landmarks, self.shape)
        candidates = margins > _NON_TOXIC_MARGIN
        margins[candidates] = (
            kernel.weighted_sums(sentences.vocabulary.filter(candidates), self.weights)
            + self.bias
        )
        return logistic(sentences.evidence(margins, self.passage_words) @ self.curve)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, and a `predicted` label that is 1 when the score is at least 0.5.

    Texts, sentences and words are never truncated, and adding clean text does not lower a score. Null and empty texts
    get the same score as a text with no insults. Each row is scored independently on its text, regardless of its
    other columns.
    """
    scored = add_text_features(
        docs, text_col, lambda texts: {"score": model.scores(texts)}, "score double"
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the words, the word count per sentence and the sentence count per text."""
    data, offsets = unpack(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " ")
    )
    in_word = _WORD_BYTES[data]
    starts, ends, text_offsets = find_masked_runs(in_word, offsets)
    word_offsets = np.union1d(
        text_offsets, np.searchsorted(starts, np.flatnonzero(_SENTENCE_END_BYTES[data]))
    )
    words = pack_binary_rows(data[in_word], lengths_to_offsets(ends - starts)).view(
        pa.string()
    )
    return (
        words,
        np.diff(word_offsets),
        np.diff(np.searchsorted(word_offsets, text_offsets)),
    )
