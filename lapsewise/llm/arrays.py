"""NumPy views of Arrow text batches for vectorized processing on executors."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n texts and their n + 1 offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES``, split on text boundaries, to limit memory use."""
    _, offsets = to_byte_buffer(texts)
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // SLICE_BYTES))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by combining two smaller, possibly overlapping windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-dependent 64-bit hashes."""
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each unsigned 64-bit integer."""
    return chain_hashes(chain_hashes(values, values), values) * _HASH_MULTIPLIER


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a text batch, as a flat array of indices into ``vocabulary``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace. The words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``."""
    data, offsets = to_byte_buffer(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_boundary = np.concatenate([[True], ~in_word])
    follows_boundary[offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    return split_at_offsets(
        word_bytes,
        word_offsets,
        np.searchsorted(np.flatnonzero(is_word_start), offsets),
    )


def split_at_offsets(
    data: np.ndarray, word_offsets: np.ndarray, bounds: np.ndarray
) -> EncodedWords:
    """Split a byte buffer into words at the given offsets and dictionary-encode them."""
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    return EncodedWords(
        words.indices.to_numpy().astype(np.int64), words.dictionary, bounds
    )
