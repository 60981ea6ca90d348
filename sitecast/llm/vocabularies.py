"""Load public tokenizer files. They are read on the driver and shipped to the executors."""

from __future__ import annotations

import json
import math
import os
from dataclasses import dataclass

import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers

# The marker that SentencePiece substitutes for a space.
SPACE_MARK = "▁"

# The pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class PieceVocabulary:
    """The non-special pieces of a SentencePiece model, with space markers decoded, and their log probabilities."""

    scores: dict[str, float]
    has_byte_fallback: bool
    processor: SentencePieceProcessor

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Load a SentencePiece model. Unigram scores are used as is; BPE models have only ranks, so use `zipf_scores`."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        scores = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): model.get_score(i)
            for i in regular_ids
        }
        if all(score.is_integer() for score in scores.values()):
            scores = zipf_scores(list(scores))
        return cls(scores, any(map(model.is_byte, ids)), model)

    def segments(self, text: str) -> list[str]:
        """Normalise the text and return it as a single segment to tokenize."""
        return [self.processor.normalize(text).replace(SPACE_MARK, " ")]

    def as_tokenizer(self) -> Tokenizer:
        """Build a unigram tokenizer from these pieces and scores. The model must not normalise anything but spaces."""
        probe = " ﬁÅ\u200b  \t①"
        if self.segments(probe) != [f" {probe}"]:
            raise ValueError(
                "The model has normalisation rules that cannot be carried over"
            )
        reserved = [
            "<unk>",
            *(f"<0x{value:02X}>" for value in range(256 * self.has_byte_fallback)),
        ]
        # Score reserved tokens low enough that they are never preferred when their names appear literally in the text.
        reserved_score = min(self.scores.values()) * (max(map(len, reserved)) + 1)
        pieces = [(name, reserved_score) for name in reserved] + list(
            self.scores.items()
        )
        tokenizer = Tokenizer(models.Unigram(pieces, 0, self.has_byte_fallback))
        tokenizer.normalizer = normalizers.Sequence(
            [normalizers.Prepend(" "), normalizers.Replace(SPACE_MARK, " ")]
        )
        return tokenizer


@dataclass(frozen=True)
class UnigramVocabulary:
    """The pieces and scores of a `tokenizers` unigram file. Special tokens in the input are treated as plain text."""

    scores: dict[str, float]
    has_byte_fallback: bool
    tokenizer: Tokenizer

    @classmethod
    def load(cls, path: str) -> UnigramVocabulary:
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        if config["model"]["type"] != "Unigram" or not all(
            token["special"] for token in config["added_tokens"]
        ):
            raise ValueError(f"{path} is not a plain unigram tokenizer")
        return cls(
            dict(config["model"]["vocab"]), config["model"]["byte_fallback"], tokenizer
        )

    def segments(self, text: str) -> list[str]:
        """Split the text into segments using the tokenizer's own normaliser and pre-tokenizer."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [segment for segment, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Return Zipf log probabilities by rank, rounded to multiples of 2 ** -16 so that their sums are exact."""
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {
        piece: round(-math.log(rank * total) * 2**16) / 2**16
        for rank, piece in enumerate(pieces, 1)
    }


def to_tiktoken_encoding(tokenizer_json: str) -> tiktoken.Encoding | None:
    """Convert a `tokenizers` definition to tiktoken (five times as fast). Return None unless it is plain byte-level BPE."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    # tiktoken applies merges in token id order.
    merged_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if merged_ids != sorted(merged_ids):
        return None

    # The vocabulary encodes printable bytes as themselves, and the rest as consecutive characters starting at U+0100.
    printable = [
        value for value in range(256) if chr(value).isprintable() and value != ord(" ")
    ]
    unprintable = [value for value in range(256) if value not in printable]
    char_to_byte = {chr(value): value for value in printable} | {
        chr(256 + i): value for i, value in enumerate(unprintable)
    }
    special = {token["content"]: token["id"] for token in added_tokens}
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in model["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special,
    )
