"""Byte-level BPE encoding with a word cache. The `tokenizers` library is called only on cache misses."""

import json
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hazeline.llm.arrays import WordEncodingCache, to_byte_buffer

_ASCII_SPACES = b" \t\n\v\f\r"
# UTF-8 leading bytes of all other characters that can count as whitespace.
_OTHER_SPACE_STARTS = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_SENTENCE_MARKS = b".,;:!?"
_WORDS_PER_CALL = 256
_CUT_BEFORE, _CUT_BETWEEN = 1, 2


def _is_splittable_at_spaces(config: dict) -> bool:
    """Check whether the tokenizer encodes a word and its single leading space independently of context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_are_simple = all(
        not (token["lstrip"] or token["rstrip"])
        and token["content"].split() == [token["content"]]
        for token in config["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and added_tokens_are_simple
    )


def _build_split_table(config: dict) -> np.ndarray:
    """Build a lookup table of word boundaries, indexed by byte pair.

    A word starts before the last whitespace character of a run, or between a letter and sentence punctuation.
    """
    added_tokens = [token["content"].encode() for token in config["added_tokens"]]
    excluded_start_bytes = {
        *_ASCII_SPACES,
        *_OTHER_SPACE_STARTS,
        *(token_bytes[0] for token_bytes in added_tokens),
    }
    punctuation = [
        mark for mark in _SENTENCE_MARKS if mark not in b"".join(added_tokens)
    ]
    split_table = np.zeros((256, 256), np.uint8)
    split_table[
        np.ix_(
            list(_ASCII_SPACES),
            [byte for byte in range(256) if byte not in excluded_start_bytes],
        )
    ] = _CUT_BEFORE
    split_table[np.ix_(list(string.ascii_letters.encode()), punctuation)] = _CUT_BETWEEN
    return split_table.ravel()


class ByteBpeEncoder:
    """Cached encoder that produces the same token IDs as running `tokenizers` on whole texts.

    Texts are passed through unsplit if the tokenizer does not support word-level splitting.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._cuts = (
            _build_split_table(config)
            if _is_splittable_at_spaces(config)
            else np.zeros(1 << 16, np.uint8)
        )
        self._memo = WordEncodingCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-text offsets. Nulls are treated as empty strings."""
        data, offsets = to_byte_buffer(texts)
        split_types = self._cuts.take(data.astype(np.uint16) << 8 | np.roll(data, -1))
        split_types[offsets[offsets > 0] - 1] = 0
        return self._memo.encode(
            data,
            offsets,
            (split_types == _CUT_BEFORE) | np.roll(split_types == _CUT_BETWEEN, 1),
        )
