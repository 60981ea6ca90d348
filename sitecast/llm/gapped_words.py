"""Match target words as subsequences of a text, ignoring separators and inserted characters.

A match spans one or more whole consecutive words. A word whose character n-grams all occur in clean text must match
in full, so `cluster` never matches `cute`. Any other word may contribute a subsequence, provided it covers a minimum
fraction of that word. For example, `stu pid`, `s.t.u.p.i.d`, `stxuqpid` and `sxtu p1id` all match `stupid`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitecast.llm.arrays import enumerate_rows, lengths_to_offsets, reduce_rows

_CONTEXT_BITS = 22
_HASH_FACTOR = np.uint32(0x9E3779B1)


class GappedWordMatcher:
    """Subsequence matcher for `targets`. Words whose n-grams all occur in `clean_words` must match without gaps."""

    def __init__(
        self, targets: Sequence[str], clean_words: pa.Array, min_coverage: float
    ):
        self.targets = list(targets)
        self._least_share = min_coverage
        # Each state is the target prefix matched so far. State 0 is the empty prefix.
        self._starts = sorted(
            {
                "",
                *(
                    target[:end]
                    for target in targets
                    for end in range(1, len(target) + 1)
                ),
            },
            key=len,
        )
        self._states = {prefix: state for state, prefix in enumerate(self._starts)}
        self._target_of = np.full(len(self._starts), -1)
        self._target_of[[self._states[target] for target in targets]] = np.arange(
            len(targets)
        )
        is_known = np.zeros(1 << _CONTEXT_BITS, bool)
        is_known[_hash_letter_contexts(clean_words)[0]] = True
        self._known_contexts = np.packbits(is_known)

    def find(
        self, vocab: pa.Array, word_ids: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each match's first word index, last word index and target id, for texts encoded as word ids.

        Overlapping matches are resolved by earliest start, then latest end, then longest target.
        """
        contexts, offsets = _hash_letter_contexts(vocab)
        is_clean = reduce_rows(
            np.unpackbits(self._known_contexts)[contexts], offsets, np.minimum
        ).astype(bool)
        can_extend = np.ones(len(word_ids) + 1, bool)
        can_extend[text_offsets] = False

        starts = np.arange(len(word_ids))
        states = np.zeros(len(word_ids), np.int64)
        n_consumed = 0
        match_batches = [np.zeros((3, 0), np.int64)]
        while len(starts):
            # Deduplicate (state, word) pairs so that each transition is computed only once.
            transitions = pa.array(
                states * len(vocab) + word_ids[starts + n_consumed]
            ).dictionary_encode()
            state, word_id = np.divmod(transitions.dictionary.to_numpy(), len(vocab))
            successors = map(
                self._advance,
                state.tolist(),
                vocab.take(word_id).to_pylist(),
                is_clean[word_id].tolist(),
            )
            successors = pa.array(successors, pa.list_(pa.int64())).take(
                transitions.indices
            )
            starts = starts[successors.value_parent_indices().to_numpy()]
            states = successors.flatten().to_numpy()
            match_batches.append(
                np.stack([starts, starts + n_consumed, states])[
                    :, self._target_of[states] >= 0
                ]
            )
            n_consumed += 1
            starts, states = (
                starts[can_extend[starts + n_consumed]],
                states[can_extend[starts + n_consumed]],
            )

        starts, ends, states = matches = np.hstack(match_batches)
        starts, ends, states = matches[:, np.lexsort((-states, -ends, starts))]
        is_disjoint = starts > np.maximum.accumulate(np.append(-1, ends))[:-1]
        return (
            starts[is_disjoint],
            ends[is_disjoint],
            self._target_of[states[is_disjoint]],
        )

    def restore(
        self, vocab: pa.Array, word_ids: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Replace each match with its target, padded with empty words. Return the extended vocabulary and word ids."""
        starts, ends, targets = self.find(vocab, word_ids, text_offsets)
        extended_vocab = pa.concat_arrays(
            [vocab, pa.array([*self.targets, ""], vocab.type)]
        ).dictionary_encode()
        replacement_ids = extended_vocab.indices.to_numpy()[len(vocab) :]
        word_ids = word_ids.copy()
        match, position = enumerate_rows(ends - starts + 1)
        word_ids[starts[match] + position] = np.where(
            position == 0, replacement_ids[targets[match]], replacement_ids[-1]
        )
        return extended_vocab.dictionary, word_ids

    def _advance(self, state: int, word: str, is_clean: bool) -> list[int]:
        """Return the states reachable from `state` by consuming `word`."""
        prefix = self._starts[state]
        if is_clean:
            return (
                [self._states[prefix + word]] if prefix + word in self._states else []
            )
        min_length = len(prefix) + self._least_share * len(word)
        reachable = {prefix}
        for char in word if min_length <= len(self._starts[-1]) else "":
            reachable.update(
                [
                    matched + char
                    for matched in reachable
                    if matched + char in self._states
                ]
            )
        return [
            self._states[matched] for matched in reachable if len(matched) >= min_length
        ]


def _hash_letter_contexts(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 4-gram hash per character (with the two before and one after it in its word), and each word's offset."""
    codepoints = np.frombuffer(
        ("  " + "  ".join(words.to_pylist()) + " ").encode("utf-32-le"), "<u4"
    )
    hashes = np.zeros(len(codepoints) - 3, np.uint32)
    for shift in range(4):
        hashes += codepoints[shift : len(hashes) + shift]
        hashes *= _HASH_FACTOR
    return hashes[
        codepoints[2:-1] != ord(" ")
    ] >> 32 - _CONTEXT_BITS, lengths_to_offsets(pc.utf8_length(words).to_numpy())
