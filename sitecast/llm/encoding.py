"""Tokenize batches of text using the fastest backend compatible with a `tokenizers` file.

Byte-level BPE never merges a space with a preceding non-whitespace character, so texts are split into words at those
boundaries and each distinct word is tokenized once per batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from sitecast.functions.text import WHITE_SPACE
from sitecast.llm.arrays import lengths_to_offsets, pack_binary_rows, unpack
from sitecast.llm.vocabularies import to_tiktoken_encoding

# Lookup table by byte value: True if no UTF-8 whitespace character ends with that byte.
_IS_NON_SPACE_END_BYTE = ~np.isin(
    np.arange(256), [space.encode()[-1] for space in WHITE_SPACE]
)


class TextEncoder:
    """Encoder that matches `Tokenizer.encode` with added special tokens, truncation and padding disabled."""

    def __init__(self, tokenizer_path: str):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        tiktoken_encoding = to_tiktoken_encoding(self._definition)
        self._engine = tiktoken_encoding or tokenizer
        self._token_bytes = None
        if tiktoken_encoding and not any(
            " " in token for token in tiktoken_encoding.special_tokens_set
        ):
            ids = list(tokenizer.get_vocab().values())
            self._token_bytes = np.zeros(max(ids) + 1, np.int32)
            self._token_bytes[ids] = list(
                map(len, tiktoken_encoding.decode_tokens_bytes(ids))
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        data, offsets = unpack(texts)
        is_split_point = _split_point_mask(data)
        is_split_point[offsets] = True
        words = pack_binary_rows(
            data, split_points := np.flatnonzero(is_split_point)
        ).dictionary_encode()
        ids, word_offsets = unpack(
            self._encode_words(words.dictionary).take(words.indices), np.uint32
        )
        return ids, word_offsets[np.searchsorted(split_points, offsets)]

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return packed token ids for each word. Adjacent words that BPE cannot merge are tokenized in one call."""
        data, offsets = unpack(words)
        ids, _ = self._encode_each(
            pack_binary_rows(data, offsets[~_split_point_mask(data)[offsets]]).view(
                pa.string()
            )
        )
        return pack_binary_rows(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(self._encode_one(text.as_py()), np.uint32) for text in texts
        ]
        return np.concatenate([np.empty(0, np.uint32), *encoded]), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _encode_one(self, text: str) -> list[int]:
        engine = self._engine
        if isinstance(engine, Encoding):
            try:
                return engine.encode(text, allowed_special="all")
            except ValueError:
                # tiktoken's regex fails on about a million consecutive spaces; fall back to the slower `tokenizers`.
                engine = Tokenizer.from_str(self._definition)
        return engine.encode(text, add_special_tokens=False).ids


def _split_point_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets, including the end, marking spaces that follow a non-whitespace character."""
    mask = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[1:] == ord(" ")) + 1
    mask[space_offsets] = _IS_NON_SPACE_END_BYTE[data[space_offsets - 1]]
    return mask
