"""Encode texts to the same token ids that the ``tokenizers`` library produces for a tokenizer file.

For plain byte-level BPE, ``tiktoken`` yields the same ids from the same vocabulary about four
times as fast, so it is used wherever the two agree. Such a tokenizer never merges across word
boundaries, so each distinct word in a batch is encoded only once.
"""

import json
import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from lapsewise.llm.arrays import (
    EncodedWords,
    to_byte_buffer,
    split_at_offsets,
    iter_slices,
)

# The byte-level BPE pre-tokenization regex. Merges never cross its match boundaries.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The final UTF-8 byte of each whitespace character. The highest such code point is U+3000.
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]
# An internal special token that delimits words so they can be encoded in a single call.
_SEPARATOR = chr(sys.maxunicode)
_SEPARATOR_ID = (1 << 31) - 1
# tiktoken's pre-tokenizer cannot handle arbitrarily long words or whitespace runs.
_MAX_WORD_BYTES = 1 << 15


class TokenEncoder:
    """Encodes whole texts without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        spec = json.loads(tokenizer_json)
        self._special = [
            _SEPARATOR,
            *(token["content"] for token in spec["added_tokens"]),
        ]
        self._fast = _to_tiktoken_encoding(spec) if _is_plain_byte_bpe(spec) else None

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids, recognizing special tokens. Texts must not be null."""
        if self._fast is None:
            yield from map(self._encode_generally, texts.to_pylist())
            return
        for chunk in iter_slices(texts):
            special_mask = [
                any(token in text for token in self._special)
                for text in chunk.to_pylist()
            ]
            words = _split_with_leading_whitespace(pc.if_else(special_mask, "", chunk))
            word_tokens = self._encode_words(words.vocabulary).take(words.codes)
            text_tokens = np.split(
                word_tokens.values.to_numpy(),
                word_tokens.offsets.to_numpy()[words.bounds],
            )
            for text, has_special, ids in zip(chunk, special_mask, text_tokens[1:]):
                yield self._encode_generally(text.as_py()) if has_special else ids

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word."""
        words = words.cast(pa.large_string())
        is_oversized = pc.binary_length(words).to_numpy() > _MAX_WORD_BYTES
        fast_path_words = pc.if_else(is_oversized, "", words).to_numpy(
            zero_copy_only=False
        )
        ids = self._fast.encode_to_numpy(
            _SEPARATOR.join([*fast_path_words, ""]), allowed_special="all"
        )
        separators = np.flatnonzero(ids == _SEPARATOR_ID)
        for idx in np.flatnonzero(is_oversized)[::-1]:
            ids = np.insert(
                ids, separators[idx], self._encode_generally(words[idx].as_py())
            )
        ends = np.flatnonzero(ids == _SEPARATOR_ID) - np.arange(len(words))
        return pa.LargeListArray.from_arrays(
            np.append(0, ends), ids[ids != _SEPARATOR_ID]
        )

    def _encode_generally(self, text: str) -> np.ndarray:
        (encoding,) = self._general.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _split_with_leading_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts at unambiguous starts of whitespace runs, so words keep leading whitespace."""
    data, offsets = to_byte_buffer(texts)
    whitespace_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_offsets] = ~np.isin(
        data[whitespace_offsets - 1], _WHITESPACE_LAST_BYTES
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_at_offsets(data, boundaries, np.searchsorted(boundaries, offsets))


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Return whether the tokenizer only pre-tokenizes and merges, with ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        spec["normalizer"]
        or model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
    ):
        return False
    if pre_tokenizer.get("type") != "ByteLevel" or pre_tokenizer["add_prefix_space"]:
        return False
    ids = [model["vocab"][token] for token in _merged_tokens(model)]
    return pre_tokenizer.get("use_regex", True) and ids == sorted(set(ids))


def _merged_tokens(model: dict) -> list[str]:
    return ["".join(pair).replace(" ", "") for pair in model["merges"]]


def _to_tiktoken_encoding(spec: dict) -> tiktoken.Encoding:
    # The tokenizer file maps unprintable bytes to code points starting at U+0100.
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    byte_decoder = {0x100 + idx: byte for idx, byte in enumerate(unprintable)}
    vocabulary = spec["model"]["vocab"]
    tokens = [token for token in vocabulary if len(token) == 1] + _merged_tokens(
        spec["model"]
    )
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "byte-bpe",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={_SEPARATOR: _SEPARATOR_ID},
    )
