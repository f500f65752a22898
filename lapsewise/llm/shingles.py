"""Compute the word shingle set of a text as sorted 64-bit hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lapsewise.llm.arrays import (
    chain_hashes,
    run_start_mask,
    iter_slices,
    rolling_reduce,
    split_words,
)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingle hashes, after ASCII lowercasing.

    A text with fewer words yields one shingle of all its words. A text without words has none.
    """
    for chunk in iter_slices(texts):
        words = split_words(pc.ascii_lower(chunk))
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        shingles = rolling_reduce(hashes, width, chain_hashes).view(np.int64)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < width:
                yield rolling_reduce(hashes[start:end], end - start, chain_hashes).view(
                    np.int64
                )
            else:
                doc_shingles = np.sort(shingles[start : end - width + 1])
                yield doc_shingles[run_start_mask(doc_shingles)]
