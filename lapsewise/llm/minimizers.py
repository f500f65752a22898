"""Compute a content-based key for each sliding window of a text.

The key is the window's minimizer: the minimum hash of its q-grams. Identical windows have equal
keys and adjacent windows often share one, so each such run can be shuffled as a single substring.
"""

from typing import NamedTuple

import numpy as np

from lapsewise.llm.arrays import chain_hashes, run_start_mask, rolling_reduce

_WINDOWS_PER_CHUNK = 1 << 14
# Runs in periodic text are split so that none exceeds twice this many windows.
_RUN_GRID = 128
_BYTE_HASHES = np.random.default_rng(0).integers(1 << 64, size=256, dtype=np.uint64)


class Runs(NamedTuple):
    """Runs of consecutive windows sharing a key, with the row index and byte range of each run.

    A ``periodic`` run contains its minimizer more than once, so it may have duplicate windows.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    periodic: np.ndarray

    def where(self, mask: np.ndarray) -> "Runs":
        """Return the runs selected by ``mask``."""
        return Runs(*(values[mask] for values in self))


def minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, gram_size: int
) -> Runs:
    """Return runs covering each ``window_size``-byte window of each text exactly once.

    ``offsets`` holds the boundaries of the texts in ``data``.
    """
    padded = np.pad(data, (0, window_size))
    chunk_starts = range(0, len(data) + 1, _WINDOWS_PER_CHUNK)
    chunk_runs = [
        _chunk_minimizer_runs(start, padded, offsets, window_size, gram_size)
        for start in chunk_starts
    ]
    return Runs(*map(np.concatenate, zip(*chunk_runs)))


def _chunk_minimizer_runs(
    chunk_start: int,
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    gram_size: int,
) -> Runs:
    chunk = data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window_size - 1]
    gram_hashes = rolling_reduce(
        _BYTE_HASHES.take(chunk), gram_size, chain_hashes
    ).view(np.int64)
    keys = rolling_reduce(gram_hashes, window_size - gram_size + 1, np.minimum)
    num_windows = len(keys)

    is_run_start = run_start_mask(keys)
    grid = np.arange(_RUN_GRID, num_windows, _RUN_GRID)
    is_run_start[grid[keys[grid] == keys[grid - _RUN_GRID]]] = True
    text_boundaries = (
        offsets[
            slice(
                *np.searchsorted(
                    offsets, [chunk_start, chunk_start + num_windows + window_size]
                )
            )
        ]
        - chunk_start
    )
    split_points = np.concatenate([text_boundaries, text_boundaries - window_size + 1])
    is_run_start[split_points[(split_points >= 0) & (split_points < num_windows)]] = (
        True
    )

    local_starts = np.flatnonzero(is_run_start)
    repeat_positions = np.flatnonzero(
        (gram_hashes[: num_windows - 1] == keys[:-1]) & ~is_run_start[1:]
    )
    periodic = np.zeros(len(local_starts), bool)
    periodic[np.searchsorted(local_starts, repeat_positions, "right") - 1] = True

    starts = chunk_start + local_starts
    ends = chunk_start + np.append(local_starts[1:], num_windows) + window_size - 1
    rows = np.searchsorted(offsets[:-1], starts, "right") - 1
    return Runs(rows, starts, ends, keys[local_starts], periodic).where(
        ends <= offsets[rows + 1]
    )
