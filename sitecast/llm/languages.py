"""Language identification using unigram models marginalised over segmentations.

Each language has a probability for every subword piece in a shared, fixed vocabulary. A word's likelihood is the sum
over all its segmentations, computed with the forward algorithm, and a text's likelihood is the product over its words.
The probabilities are fitted by expectation-maximisation (EM). Each pass runs one Spark job that returns only the
expected piece counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, shiftrightunsigned, xxhash64

from sitecast.functions.columns import quoted
from sitecast.llm.arrays import GOLDEN_RATIO_64, reduce_rows, run_offsets
from sitecast.llm.frames import store
from sitecast.llm.texts import (
    add_text_features,
    batch_by_length,
    byte_class,
    to_code_points,
    split_words,
    slice_by_bytes,
    sanitize_text,
)

UNDETERMINED = "und"

# The model's pieces-by-languages matrix is shipped to every task, so the number of labels is capped.
MAX_LANGUAGES = 512

_WORD_BYTES = byte_class(rb"[a-z\x80-\xff]")
# The uniform smoothing below prevents underflow for words up to this length. Longer words are scored in log space.
_SHORT_WORD = 31
_UNIFORM_SHARE = 0.01
_LATTICE_CELLS = 1 << 16
_CODE_POINT_BITS = 21
_NO_CHARACTER = 0x110000
_LONG_WORDS_AT_ONCE = 128


class PieceTrie:
    """A vocabulary trie with vectorised lookups. Piece ID 0 represents any unknown character."""

    def __init__(self, pieces: Iterable[str]):
        piece_ids = {piece: i for i, piece in enumerate(sorted(set(pieces)), 1)}
        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(len(piece) + 1)}
        )
        states = {prefix: i for i, prefix in enumerate(prefixes)}
        self.n_pieces = len(piece_ids) + 1
        self.longest = max(map(len, piece_ids), default=1)
        self._piece = np.array(
            [piece_ids.get(prefix, 0) for prefix in prefixes], np.int32
        )

        # Index each state by its incoming edge in a linear-probing hash table. The root (state 0) has no incoming edge.
        self._edges = np.array(
            [
                -1,
                *(
                    states[p[:-1]] << _CODE_POINT_BITS | ord(p[-1])
                    for p in prefixes[1:]
                ),
            ]
        )
        self._table = np.zeros(4 << len(prefixes).bit_length(), np.int32)
        for state, slot in enumerate(self._slots(self._edges[1:]).tolist(), 1):
            while self._table[slot]:
                slot -= 1
            self._table[slot] = state

    def lattice(
        self, words: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Build the segmentation lattice for a code point matrix with one column per word.

        Returns groups of (starts, ends, pieces), where starts and ends index the flattened matrix. Matches in a group
        share a start row and a length, and groups are sorted by start row.
        """
        n_words, groups = words.shape[1], []
        for length, starts, pieces in self.matches(words):
            for group in itertools.starmap(
                slice, itertools.pairwise(run_offsets(starts // n_words))
            ):
                groups.append(
                    (starts[group], starts[group] + length * n_words, pieces[group])
                )
        return sorted(groups, key=lambda group: group[0][0] // n_words)

    def matches(
        self, words: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, starts, pieces) for each match length, starting at 1. Starts are indexed as in `lattice`."""
        n_words = words.shape[1]
        code_points = words.ravel()
        starts = np.arange(words.size)
        states = np.zeros(words.size, np.int64)
        length = 1
        while len(starts) and length <= self.longest:
            states = self._follow(
                states << _CODE_POINT_BITS
                | code_points[starts + (length - 1) * n_words]
            )
            pieces = self._piece[states]
            matched = np.flatnonzero((pieces > 0) | (length == 1))
            yield length, starts[matched], pieces[matched]
            active = np.flatnonzero(
                (states > 0) & (starts < words.size - length * n_words)
            )
            starts = starts[active]
            states = states[active]
            length = length + 1

    def _follow(self, edges: np.ndarray) -> np.ndarray:
        """Return the target state of each edge, or 0 if the edge is not in the trie."""
        slots = self._slots(edges)
        states = self._table[slots].astype(np.int64)
        collisions = np.flatnonzero((states > 0) & (self._edges[states] != edges))
        while len(collisions):
            slots[collisions] -= 1
            states[collisions] = probed = self._table[slots[collisions]]
            collisions = collisions[
                (probed > 0) & (self._edges[probed] != edges[collisions])
            ]
        return states

    def _slots(self, edges: np.ndarray) -> np.ndarray:
        return (
            edges.view(np.uint64) * GOLDEN_RATIO_64
            >> 65 - len(self._table).bit_length()
        ).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A unigram model with language `priors` and piece `probabilities`, one column per entry in `languages`."""

    trie: PieceTrie
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each space-prefixed word's log-likelihood per language, marginalised over all segmentations."""
        result = np.empty((len(words), len(self.languages)))
        lengths = pc.utf8_length(words).to_numpy()
        short_idx = np.flatnonzero(lengths <= _SHORT_WORD)
        long_idx = np.flatnonzero(lengths > _SHORT_WORD)
        for indices, lattice, n_cells in self._lattices(words.take(short_idx)):
            forward = _forward(lattice, self.probabilities, n_cells, len(indices))
            result[short_idx[indices]] = np.log(forward[-len(indices) :])
        long_idx = long_idx[np.argsort(-lengths[long_idx])]
        for start in range(0, len(long_idx), _LONG_WORDS_AT_ONCE):
            batch_idx = long_idx[start : start + _LONG_WORDS_AT_ONCE]
            result[batch_idx] = self._long_log_likelihoods(words.take(batch_idx))
        return result

    def _long_log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Run the forward algorithm in log space, in chunks so that working memory is independent of word length."""
        code_points, offsets = to_code_points(
            pc.binary_join_element_wise("", words, " ")
        )
        lengths = np.diff(offsets)
        lookback = self.trie.longest
        n_languages = len(self.languages)
        result = np.empty((len(words), n_languages))
        active = np.arange(len(words))
        chunk_start = 0
        forward = np.full((lookback, len(words), n_languages), -np.inf)
        forward[-1] = 0
        while len(active):
            n_rows = min(
                _LATTICE_CELLS // (len(active) * n_languages) + lookback,
                lengths.max() - chunk_start,
            )
            rows = np.arange(chunk_start - lookback + 1, chunk_start + n_rows)[:, None]
            in_bounds = (0 <= rows) & (rows < lengths[active])
            chunk = np.where(
                in_bounds,
                code_points.take(offsets[active] + rows, mode="clip"),
                _NO_CHARACTER,
            )

            # Log-probabilities of the pieces ending at each row, longest piece first.
            matches = list(self.trie.matches(chunk))
            log_probs = np.full((len(rows), len(matches), *forward.shape[1:]), -np.inf)
            for length, starts, pieces in matches:
                row_idx, word_idx = np.divmod(starts, len(active))
                log_probs[row_idx + length - 1, -length, word_idx] = np.log(
                    self.probabilities[pieces]
                )
            forward = np.concatenate([forward, np.empty((n_rows, *forward.shape[1:]))])
            for end in range(lookback, lookback + n_rows):
                np.logaddexp.reduce(
                    forward[end - len(matches) : end] + log_probs[end - 1],
                    out=forward[end],
                )

            is_done = lengths[active] <= chunk_start + n_rows
            result[active[is_done]] = forward[
                lengths[active[is_done]] - chunk_start + lookback - 1, is_done
            ]
            forward = forward[-lookback:, ~is_done]
            active = active[~is_done]
            chunk_start = chunk_start + n_rows
        return result

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, language: int
    ) -> np.ndarray:
        """Compute expected piece counts for short words, weighted by `counts`, with the forward-backward algorithm."""
        probabilities = self.probabilities[:, language]
        expected = np.zeros(self.trie.n_pieces)
        for indices, lattice, n_cells in self._lattices(words):
            forward = _forward(lattice, probabilities, n_cells, len(indices))
            backward = np.zeros(n_cells)
            backward[-len(indices) :] = counts[indices] / forward[-len(indices) :]
            for starts, ends, pieces in reversed(lattice):
                edge_backward = probabilities[pieces] * backward[ends]
                backward[starts] += edge_backward
                np.add.at(expected, pieces, forward[starts] * edge_backward)
        return expected

    def _lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, list, int]]:
        for indices, code_points in batch_by_length(
            words, max(1024, _LATTICE_CELLS // len(self.languages))
        ):
            space_prefixed = np.vstack([np.full(len(indices), ord(" ")), code_points])
            yield indices, self.trie.lattice(space_prefixed), space_prefixed.size + len(
                indices
            )


def fit_languages(
    labelled_df: DataFrame,
    pieces: Iterable[str],
    docs_per_language: int | None = 2000,
    passes: int = 3,
    label_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Fit piece probabilities for each label. Unlabelled rows are dropped, and texts are deduplicated per label.

    Languages with more than `docs_per_language` rows are downsampled to about that many by text hash; pass None to use
    all rows. Words longer than 31 characters are split during fitting, but not during scoring. If there are no
    labelled rows, the returned model has no languages.
    """
    trie = PieceTrie(pieces)
    df = (
        labelled_df.select(
            col(quoted(label_col)).cast("string"), sanitize_text(text_col)
        )
        .toDF("label", "text")
        .dropna()
    )
    label_counts = dict(sorted(df.groupBy("label").count().take(MAX_LANGUAGES + 1)))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} distinct labels")
    languages = list(label_counts)
    doc_counts = np.array(list(label_counts.values()))
    priors = doc_counts / max(doc_counts.sum(), 1)
    model = LanguageModel(
        trie,
        languages,
        priors,
        np.full((trie.n_pieces, len(languages)), 1 / trie.n_pieces),
    )
    if not languages:
        return model

    df = df.select(
        (array_position(lit(languages), col("label")) - 1)
        .cast("int")
        .alias("language"),
        "text",
    )
    if docs_per_language is not None:
        hash_fraction = shiftrightunsigned(xxhash64("text"), 11) / 2**53
        df = df.filter(
            hash_fraction
            < lit((docs_per_language / doc_counts).tolist())[col("language")]
        )
    words = df.distinct().mapInArrow(
        _count_words, "language int, word string, n bigint"
    )
    words = store(
        words.groupBy("language", "word")
        .agg(F.sum("n").alias("n"))
        .sortWithinPartitions("language")
    )
    for _ in range(passes):
        counts = _expected_counts(words, model)
        probs = counts / np.maximum(counts.sum(axis=0), 1)
        model = LanguageModel(
            trie,
            languages,
            priors,
            (1 - _UNIFORM_SHARE) * probs + _UNIFORM_SHARE / trie.n_pieces,
        )
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` (the text's most likely language), `score` (its posterior probability) and `lang_share`.

    The posterior over a full text usually saturates at 1. To filter out mixed or garbled texts, use `lang_share`: the
    mean probability of the predicted language when each word is scored independently.

    Case, digits and ASCII punctuation are ignored. Null texts and texts without letters get "und" and zero scores, as
    do all texts if the model has no languages. Ties go to the first language in code point order. Texts and words are
    never truncated, and each row's result depends only on its text.
    """

    def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        if not model.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": [0] * len(texts),
                "lang_share": [0] * len(texts),
            }
        words, offsets = _tokenize(texts)
        words = words.dictionary_encode()
        n_words = np.diff(offsets)
        log_probs = model.log_likelihoods(words.dictionary).T.copy()
        word_ids = words.indices.to_numpy()
        joint = np.array(
            [reduce_rows(row.take(word_ids), offsets) for row in log_probs]
        ).T + np.log(model.priors)
        posterior = 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(model.languages, object)[joint.argmax(axis=1)]
        word_probs = np.exp(log_probs - np.logaddexp.reduce(log_probs))[
            joint.argmax(axis=1).repeat(n_words), word_ids
        ]
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": posterior * has_letter,
            "lang_share": reduce_rows(word_probs, offsets)
            / np.maximum(n_words, 1)
            * has_letter,
        }

    return add_text_features(
        docs,
        text_col,
        predict_batch,
        "lang_pred string, score double, lang_share double",
    )


def _tokenize(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    return split_words(pc.utf8_lower(texts), _WORD_BYTES)


def _forward(
    lattice: list, probabilities: np.ndarray, n_cells: int, n_words: int
) -> np.ndarray:
    """Compute each lattice cell's forward probability: the sum over all segmentations of the prefix ending there."""
    forward = np.zeros((n_cells, *probabilities.shape[1:]))
    forward[:n_words] = 1
    for starts, ends, pieces in lattice:
        forward[ends] = forward.take(ends, axis=0) + forward.take(
            starts, axis=0
        ) * probabilities.take(pieces, axis=0)
    return forward


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, rows in _group_by_language(batches):
        for chunk in slice_by_bytes(rows["text"]):
            words, counts = _tokenize(rows["text"][chunk])[0].value_counts().flatten()
            words, offsets = _tokenize(
                pc.replace_substring_regex(words, f".{{{_SHORT_WORD}}}", r"\0 ")
            )
            counts = counts.to_numpy().repeat(np.diff(offsets))
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(words)),
                    "word": words,
                    "n": counts,
                }
            )


def _expected_counts(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run the E-step and return the expected counts as a pieces-by-languages matrix."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.probabilities.shape)
        for language, rows in _group_by_language(batches):
            counts[:, language.as_py()] += model.expected_counts(
                rows["word"], rows["n"].to_numpy(), language.as_py()
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    totals = (
        words.mapInArrow(count_pieces, "cell bigint, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(model.probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts
