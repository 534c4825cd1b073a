"""Tokenization that produces the same ids as a ``tokenizers`` model, but several times faster."""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from reeltrail.llm.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_RUN_BLOCK_SIZE = 512


class Encoder:
    """Encodes texts without adding special tokens.

    The merges of a plain byte-level BPE model are loaded into ``tiktoken`` as a fast path. Encoding
    falls back to the original model wherever the two could differ: for text that contains an added
    token, a character whose category varies between Unicode versions, or a very long run of
    whitespace or non-whitespace.
    """

    def __init__(self, definition: str):
        self.model = Tokenizer.from_str(definition)
        self.model.no_truncation()
        self.model.no_padding()
        config = json.loads(definition)
        self.added = [token["content"] for token in config.get("added_tokens") or ()]
        self.fast = _to_tiktoken(config) if _is_plain_byte_level_bpe(config) else None
        self.settled = np.array(
            [_has_stable_category(chr(code_point)) for code_point in range(2**16)]
        )

    def encode(self, utf8: bytes) -> np.ndarray:
        text = utf8.decode(errors="replace")
        if self.fast and not _has_long_run(utf8) and self._is_ordinary(text):
            return self.fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self.model.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _is_ordinary(self, text: str) -> bool:
        if any(token in text for token in self.added):
            return False
        if text.isascii():
            return True
        return self.settled.take(
            np.frombuffer(text.encode("utf-16-le"), np.uint16)
        ).all()


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check that the tokenizer only pre-tokenizes and merges, with token ids in merge order."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (pre_tokenizer.get("type"), model.get("type", "BPE")) != ("ByteLevel", "BPE")
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or any(map(model.get, unsupported_options))
    ):
        return False
    ids = [model["vocab"][token] for token in _get_merged_tokens(model)]
    return ids == sorted(set(ids)) and all(
        char in model["vocab"] for char in _build_byte_decoder()
    )


def _to_tiktoken(config: dict) -> tiktoken.Encoding:
    byte_decoder = _build_byte_decoder()
    model = config["model"]
    tokens = (*byte_decoder, *_get_merged_tokens(model))
    ranks = {
        bytes(map(byte_decoder.get, token)): model["vocab"][token] for token in tokens
    }
    return tiktoken.Encoding(
        "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _get_merged_tokens(model: dict) -> list[str]:
    """Return the token each merge produces. Merges are token pairs or space-separated strings."""
    return ["".join(merge).replace(" ", "") for merge in model["merges"]]


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Non-printable bytes use code points from U+0100 up."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    remapped = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {**{chr(byte): byte for byte in _PRINTABLE_BYTES}, **remapped}


def _has_stable_category(character: str) -> bool:
    """Check whether a character's major category is unchanged since Unicode 3.2."""
    old_category = unicodedata.ucd_3_2_0.category(character)
    current_category = unicodedata.category(character)
    return old_category[0] == current_category[0] and old_category not in ("Cn", "Cs")


def _has_long_run(utf8: bytes) -> bool:
    """Check whether any block is all whitespace or has none. Such runs can overflow ``tiktoken``."""
    blocks = np.frombuffer(
        utf8, np.uint8, len(utf8) // _RUN_BLOCK_SIZE * _RUN_BLOCK_SIZE
    )
    blocks = blocks.reshape(-1, _RUN_BLOCK_SIZE)
    has_whitespace = ((blocks == 0x20) | (blocks == 0x0A)).any(axis=1)
    return not (has_whitespace & (blocks > 0x20).any(axis=1)).all()
