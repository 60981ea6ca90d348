"""Licence detection using a positional inverted index of rare template words.

Template words are weighted by IDF, computed in one pass over the corpus. The index stores the positions of each
template's rarest words, enough of them that every valid match contains at least one. Each index hit in a text gives a
candidate start position. The remaining template words are then compared with the text by relative position, and the
candidate is reported if it covers enough IDF weight and contains all key phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecast.llm.arrays import run_offsets
from sitecast.llm.license_templates import ALL_TEMPLATES, Template
from sitecast.llm.texts import (
    add_text_features,
    byte_class,
    split_words,
    slice_by_bytes,
    sanitize_text,
)

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_UNKNOWN_WORD_ID = -1
# Verify candidates in batches of about this many words to bound memory, even if a template is a full licence text.
_VERIFY_BATCH_SIZE = 1 << 19
_MATCH_DTYPE = np.dtype(
    [("text", np.int64), ("word", np.int64), ("template", np.int32), ("score", float)]
)
_RESULT_SCHEMA = "n_words bigint, licenses array<struct<template: int, label: string, word: bigint, score: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = ALL_TEMPLATES,
    min_score: float = 0.75,
    slack: int = 2,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all template matches ordered by position in the text.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. Each match has the `template`
    index, its `label`, the zero-based `word` position of its first key phrase, and a `score`: the fraction of the
    template's IDF weight found within `slack` words of the expected positions. Matches may overlap; matches at the
    same position are ordered by template index.

    Null and empty texts have no words and no matches. Each row is scanned independently and in full, regardless of its
    length or other columns. Duplicate rows each count towards the IDF.
    """
    if not 0 < min_score <= 1 or slack < 0:
        raise ValueError(
            "min_score must be above 0 and at most 1, and slack must not be negative"
        )
    vocabulary = _tokenize(
        pa.array([template.text for template in templates], "string")
    )[0].unique()
    idf = _inverse_document_frequencies(
        docs.select(sanitize_text(text_col)), vocabulary
    )
    postings = [
        _Postings(template, vocabulary, idf, min_score, slack) for template in templates
    ]
    index = _InvertedIndex(postings)
    labels = pa.array([template.label for template in templates], "string")

    def scan_batch(texts: pa.Array) -> dict[str, pa.Array]:
        tokens, offsets = _tokens(texts, vocabulary)
        # Nearby candidates can produce the same match. Sort so that deduplication keeps the last, highest-scoring one.
        matches = np.sort(
            np.concatenate([np.empty(0, _MATCH_DTYPE), *index.matches(tokens, offsets)])
        )
        dedup_keys = matches[["text", "word", "template"]]
        matches = np.delete(matches, np.flatnonzero(dedup_keys[:-1] == dedup_keys[1:]))
        matches = np.delete(
            matches, list(_find_orphan_continuations(matches, templates, postings))
        )
        columns = {
            "template": matches["template"],
            "label": labels.take(matches["template"]),
        }
        structs = pa.record_batch(
            columns | {"word": matches["word"], "score": matches["score"]}
        ).to_struct_array()
        match_offsets = np.searchsorted(matches["text"], np.arange(len(texts) + 1))
        return {
            "n_words": np.diff(offsets),
            "licenses": pa.ListArray.from_arrays(match_offsets, structs),
        }

    return add_text_features(docs, text_col, scan_batch, _RESULT_SCHEMA)


def _find_orphan_continuations(
    matches: np.ndarray, templates: Sequence[Template], postings: list[_Postings]
) -> Iterator[int]:
    """Yield the indices of `continues_list` matches that do not follow an open list. `matches` must be sorted."""
    list_end = (-1, 0)
    for i, (text_idx, position, template_id, _) in enumerate(matches.tolist()):
        if templates[template_id].continues_list and (text_idx, position) > list_end:
            yield i
        elif templates[template_id].continues_list or templates[template_id].opens_list:
            list_end = max(list_end, (text_idx, position + postings[template_id].reach))


class _InvertedIndex:
    """Maps each rare token to its (template ID, position) postings, so templates without a hit are never checked."""

    def __init__(self, templates: Sequence[_Postings]):
        self._templates = templates
        self._entries = defaultdict(list)
        for template_id, template in enumerate(templates):
            for token, pos in template.posted:
                self._entries[token].append((template_id, pos))

    def matches(self, tokens: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the verified matches in a batch of tokenized texts."""
        hits = np.flatnonzero(np.isin(tokens, list(self._entries)))
        hits = hits[np.argsort(tokens[hits], kind="stable")]
        for start, end in pairwise(run_offsets(tokens[hits])):
            for template_id, pos in self._entries[tokens[hits[start]]]:
                yield from self._templates[template_id].matches(
                    template_id, pos, hits[start:end], tokens, offsets
                )


class _Postings:
    """Positional postings for one template. `posted` lists the rarest tokens to index, as (token, position) pairs.

    Text directly follows a match if it starts at most `reach` words after the start of the match's first key phrase.
    """

    def __init__(
        self,
        template: Template,
        vocabulary: pa.Array,
        idf: np.ndarray,
        min_score: float,
        slack: int,
    ):
        self._min_score, self._slack = min_score, slack
        self._tokens = _tokens(pa.array([template.text]), vocabulary)[0]
        phrases = [
            _tokens(pa.array([phrase]), vocabulary)[0]
            for phrase in template.key_phrases or [template.text]
        ]
        self._key_phrases = [
            (self._place_of(phrase, template), phrase) for phrase in phrases
        ]
        self.reach = len(self._tokens) - self._key_phrases[0][0] + slack
        self._weights = idf[self._tokens] / idf[self._tokens].sum()

        # Prefix filtering: a match contains every key phrase token and can miss at most 1 - min_score of the weight.
        rarest_first = np.argsort(-self._weights, kind="stable")
        required = np.concatenate(
            [pos + np.arange(len(phrase)) for pos, phrase in self._key_phrases]
        )
        is_sufficient = np.isin(rarest_first, required) | (
            np.cumsum(self._weights[rarest_first]) > 1 - min_score
        )
        self.posted = [
            (self._tokens[pos], pos)
            for pos in rarest_first[: is_sufficient.argmax() + 1]
        ]

    def matches(
        self,
        template_id: int,
        position: int,
        hits: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the verified matches in a batch of texts, given the `hits` for the template token at `position`."""
        window_offsets = (
            np.arange(-self._slack, len(self._tokens) + self._slack) - position
        )
        batch_size = max(1, _VERIFY_BATCH_SIZE // len(window_offsets))
        for start in range(0, len(hits), batch_size):
            batch_hits = hits[start : start + batch_size]
            text_idx = np.searchsorted(offsets, batch_hits, "right") - 1
            idx = batch_hits[:, None] + window_offsets
            in_text = (offsets[text_idx, None] <= idx) & (
                idx < offsets[text_idx + 1, None]
            )
            is_match, key_pos, scores = self._verify(
                np.where(in_text, tokens.take(idx, mode="clip"), _UNKNOWN_WORD_ID)
            )
            candidates = np.empty(len(batch_hits), _MATCH_DTYPE)
            candidates["text"], candidates["word"] = (
                text_idx,
                idx[:, 0] + key_pos - offsets[text_idx],
            )
            candidates["template"], candidates["score"] = template_id, scores
            yield candidates[is_match]

    def _verify(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the match flag, first key phrase position and score for each candidate token window."""
        n_shifts = 2 * self._slack + 1
        is_equal = (
            sliding_window_view(windows, len(self._tokens), axis=1) == self._tokens
        )
        scores = 1 - ~is_equal.any(axis=1) @ self._weights
        phrase_masks = [
            is_equal[:, :, pos : pos + len(phrase)].all(axis=2)
            for pos, phrase in self._key_phrases
        ]
        is_match = np.logical_and.reduce(
            [scores >= self._min_score, *(mask.any(axis=1) for mask in phrase_masks)]
        )
        nearest_shift = np.where(
            phrase_masks[0], abs(np.arange(n_shifts) - self._slack), n_shifts
        ).argmin(axis=1)
        return is_match, self._key_phrases[0][0] + nearest_shift, scores

    def _place_of(self, phrase: np.ndarray, template: Template) -> int:
        for pos in range(len(self._tokens)):
            if len(phrase) and np.array_equal(
                self._tokens[pos : pos + len(phrase)], phrase
            ):
                return pos
        raise ValueError(
            f"A key phrase of {template.label} is empty or not part of its text"
        )


def _tokenize(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _tokens(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as a flat array of vocabulary IDs, and return it with each text's offset into it."""
    words, offsets = _tokenize(texts)
    return (
        pc.index_in(words, vocabulary).fill_null(_UNKNOWN_WORD_ID).to_numpy(),
        offsets,
    )


def _inverse_document_frequencies(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word. An extra counter tracks the total number of documents."""
    size = len(vocabulary)

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 1, np.int64)
        for batch in batches:
            counts[size] += len(batch)
            for chunk in slice_by_bytes(batch[0]):
                tokens, offsets = _tokens(batch[0][chunk], vocabulary)
                known = np.flatnonzero(tokens != _UNKNOWN_WORD_ID)
                np.add.at(
                    counts,
                    np.unique(
                        np.searchsorted(offsets, known, "right") * size + tokens[known]
                    )
                    % size,
                    1,
                )
        yield pa.record_batch({"token": np.arange(size + 1), "n": counts})

    totals = dict(
        texts.mapInArrow(count_docs, "token bigint, n bigint")
        .groupBy("token")
        .agg(F.sum("n"))
        .collect()
    )
    counts = np.array([totals.get(token, 0) for token in range(size + 1)])
    return 1 + np.log((1 + counts[size]) / (1 + counts[:size]))
