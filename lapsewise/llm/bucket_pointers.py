"""Build the suffix array of a byte block using bucket-pointer refinement.

Based on Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
Suffixes are first bucketed by their leading q bytes, and each stores a pointer to its bucket. A
bucket whose suffixes share a d-byte prefix is refined by sorting on the pointers at offset d. The
updated pointers become the next iteration's sort keys, so the sorted depth doubles each time.
Suffixes in singleton buckets are already in their final position and are skipped.
"""

import numpy as np

from lapsewise.llm.arrays import run_start_mask

# Two pointers and a position fit into one 64-bit sort key.
_BITS = 21
MAX_BLOCK_BYTES = (1 << _BITS) - 1

_GRAM_BYTES = 4


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted on the first ``depth`` bytes and each position's bucket pointer.

    Suffixes with the same ``depth``-byte prefix share a bucket and are ordered by position within
    it. A pointer is the 1-based index of the bucket's first entry in the suffix array.
    """
    size = len(data)
    if size > MAX_BLOCK_BYTES:
        raise ValueError(f"A block may hold at most {MAX_BLOCK_BYTES} bytes")
    sorted_depth = min(_GRAM_BYTES, depth)
    symbols = np.concatenate(
        [data.astype(np.int64) + 1, np.zeros(_GRAM_BYTES, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for offset in range(sorted_depth):
        keys = keys << 9 | symbols[offset : offset + size]

    suffix_array = np.arange(size)
    pointers = np.zeros(size + depth, np.int64)
    ranks = suffixes = np.arange(size)
    while True:
        packed = np.sort(keys << _BITS | suffixes)
        suffixes = packed & MAX_BLOCK_BYTES
        is_bucket_start = run_start_mask(packed >> _BITS)
        suffix_array[ranks] = suffixes
        pointers[suffixes] = np.maximum.accumulate(ranks * is_bucket_start) + 1
        unresolved = np.flatnonzero(~(is_bucket_start & np.roll(is_bucket_start, -1)))
        if sorted_depth == depth or not len(unresolved):
            return suffix_array, pointers[:size]
        ranks = ranks[unresolved]
        suffixes = suffixes[unresolved]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] << _BITS | pointers[suffixes + offset]
        sorted_depth += offset


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start positions of ``length``-byte substrings that also occur earlier.

    ``offsets`` gives the text boundaries within the block. Substrings never cross a boundary.
    """
    suffix_array, pointers = sort_suffixes(data, length)
    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    valid_starts = suffix_array[suffix_array + length <= text_ends[suffix_array]]
    return np.sort(valid_starts[~run_start_mask(pointers[valid_starts])])
