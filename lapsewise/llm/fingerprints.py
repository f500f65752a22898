"""Text fingerprints for estimating compression-based similarity.

A Lempel-Ziv compressor splits a text into phrases, each the shortest one not yet seen. Similar
texts produce similar dictionaries. A fingerprint is a bottom-k sketch of the phrase hashes, used
to estimate the Jaccard similarity of two dictionaries (Raff and Nicholas, "An Alternative to NCD
for Large Sequences, Lempel-Ziv Jaccard Distance", KDD 2017).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.arrays import run_start_mask, hash_uint64
from lapsewise.llm.frames import null_to_empty

# Limits the standard error of the similarity estimate to 0.045.
SIGNATURE_SIZE = 128


def phrase_bounds(data: bytes) -> list[int]:
    """Return the byte offsets of the LZ78 phrase boundaries, starting with 0."""
    trie: dict[int, dict] = {}
    node, bounds = trie, [0]
    for end, byte in enumerate(data, 1):
        if byte in node:
            node = node[byte]
        else:
            node[byte] = {}
            node = trie
            bounds.append(end)
    return bounds


def phrase_fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest 32-bit phrase hashes of the full UTF-8 text, in ascending order.

    Texts with fewer phrases produce fewer hashes. Null or empty text produces an empty array.
    """

    @F.arrow_udf("array<int>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        signatures = [_compute_signature(text.as_py(), size) for text in texts]
        return pa.array(signatures, pa.list_(pa.int32()))

    return fingerprint(null_to_empty(text).cast("binary"))


def add_fingerprints(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text`` of any length, without a shuffle.

    Identical texts have identical fingerprints, and null is treated as empty. Every row is
    fingerprinted, including duplicates. An existing ``fingerprint`` column is replaced and other
    columns pass through. Empty input produces empty output.
    """
    return docs.withColumn("fingerprint", phrase_fingerprint("text", size))


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    The smallest hashes of the union are a random sample of both texts' phrases, and each
    fingerprint shows which of them its text contains. Two empty texts have a similarity of 1.
    """
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    overlap = F.size(F.array_intersect(F.array_intersect(left, right), sample))
    return F.coalesce(F.try_divide(overlap, F.size(sample)), F.lit(1.0))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string with eight hexadecimal digits per hash."""
    hex_hashes = F.transform(
        fingerprint, lambda value: F.lpad(F.hex(value + (1 << 31)), 8, "0")
    )
    return F.array_join(hex_hashes, "")


def _compute_signature(data: bytes, size: int) -> np.ndarray:
    """Return the bottom-k sketch, hashing each phrase as the sum of its (position, byte) hashes."""
    bounds = np.array(phrase_bounds(data), np.int64)
    starts = bounds[:-1]
    phrase_bytes = np.frombuffer(data, np.uint8)[: bounds[-1]]
    positions = np.arange(1, len(phrase_bytes) + 1) - np.repeat(starts, np.diff(bounds))
    hash_sums = np.add.reduceat(
        hash_uint64((positions << 8 | phrase_bytes).view(np.uint64)), starts
    )
    hashes = np.sort((hash_sums >> np.uint64(32)).astype(np.int32))
    return hashes[np.flatnonzero(run_start_mask(hashes))[:size]]
