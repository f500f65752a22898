"""Batch computation of the text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa

from lapsewise.llm.arrays import EncodedWords, to_byte_buffer, factorize, split_words

SYMBOLS = "#*$%&|<>"
SHORT_WORD_BYTES = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_short_words",
)

# Byte values counted per character statistic. Each non-continuation UTF-8 byte starts a character.
_COUNTED_BYTES = {
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]),
    "n_symbols": SYMBOLS.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` of each full text; all are 0 for null text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_lines`` the
    non-blank lines and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by a trigram that occurs more than once in the text.
    """
    words = split_words(texts)
    vocab_bytes, offsets = to_byte_buffer(words.vocabulary)
    word_stats = {
        name: _segment_sums(
            np.isin(np.arange(256), list(byte_values))[vocab_bytes], offsets
        )
        for name, byte_values in _COUNTED_BYTES.items()
    }
    word_stats["n_short_words"] = np.diff(offsets) <= SHORT_WORD_BYTES
    stats = {
        name: _segment_sums(values[words.codes], words.bounds)
        for name, values in word_stats.items()
    }
    stats["n_words"] = np.diff(words.bounds)
    stats["n_repeat_words"] = _segment_sums(_in_repeated_trigram(words), words.bounds)

    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    ]
    stats["n_lines"] = np.array([len(lines) for lines in lines_per_text], np.int64)
    stats["n_dup_lines"] = stats["n_lines"] - [
        len(set(lines)) for lines in lines_per_text
    ]
    return {name: stats[name] for name in STATISTICS}


def _in_repeated_trigram(words: EncodedWords) -> np.ndarray:
    codes = words.codes
    vocab_size = len(words.vocabulary)
    text_ids = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigrams = factorize(
        (text_ids[starts] * vocab_size + codes[starts]) * vocab_size + codes[starts + 1]
    )
    trigrams = factorize(bigrams * vocab_size + codes[starts + 2])
    repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(codes), bool)
    mask[repeat_starts] = mask[repeat_starts + 1] = mask[repeat_starts + 2] = True
    return mask


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
