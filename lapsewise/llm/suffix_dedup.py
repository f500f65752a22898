"""Exact substring deduplication: remove later occurrences of long byte strings by suffix sorting.

Only the order within each bucket of the corpus suffix array matters, so the array is built in
independent blocks:

1. Suffixes are partitioned into blocks by a q-gram of their prefix. Using the minimizer (the q-gram
   with the lowest hash) lets adjacent suffixes be shuffled together as one text segment.
2. A q-gram unique to one segment cannot be part of a repeat, so that segment is not shuffled.
   Neither is a duplicate of an earlier segment in the same batch: it is a repeat in its entirety.
3. A skewed q-gram, with more text than fits in a block, has its segments deduplicated and then
   repartitioned from step 1 by longer q-grams. No task gets every copy of a frequent passage.
4. Each block is sorted by bucket-pointer refinement. All but the earliest suffix of a final bucket
   are repeats. Hashes are only used for partitioning; matching compares the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.arrays import to_byte_buffer, run_start_mask
from lapsewise.llm.bucket_pointers import find_repeat_starts
from lapsewise.llm.frames import (
    null_to_empty,
    text_variant,
    unwrap_columns,
    workspace,
    wrap_columns,
    wrapped_column,
)
from lapsewise.llm.minimizers import minimizer_runs
from lapsewise.sources.scratch import materialize

MIN_BYTES_RANGE = range(2, 1025)
BLOCK_BYTES = 1 << 17

_DOC_KEY = ["doc", "variant"]
_POSITION_KEY = [*_DOC_KEY, "start"]
_SEGMENT_SCHEMA = (
    "key long, doc long, variant long, start long, size long, bytes binary"
)
_SPAN_SCHEMA = "doc long, variant long, start long, end long"


def annotate_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, max_bucket_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``removed``, the repeated spans of each ``text``, and ``remainder``, the other bytes.

    A byte of the UTF-8 text is removed if it lies in a ``min_bytes`` substring that also occurs
    earlier: under a smaller ``doc_id``, or at a lower offset in the same text. Substrings may
    overlap, never cross documents and are matched against the original input. ``removed`` holds the
    merged spans as byte offsets ``start`` and ``end`` (exclusive). ``max_bucket_bytes`` bounds task
    memory and does not affect the result.

    Null text is treated as empty, and long text is not truncated. Null ids sort last. Rows with the
    same id and text count as one document and get the same result; different texts with the same id
    are ordered by hash. Existing columns with an output name are overwritten and others pass
    through. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf("removed array<struct<start: long, end: long>>, remainder binary")
    def apply_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed, fragments = zip(*map(_split_text_by_spans, texts, spans))
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        columns = pa.array(removed, pa.list_(span_type)), pa.array(
            map(b"".join, fragments), pa.binary()
        )
        return pa.StructArray.from_arrays(columns, ["removed", "remainder"])

    annotated = _with_spans(docs, min_bytes, max_bucket_bytes)
    annotated = annotated.withColumn(
        "cut", apply_spans(wrapped_column("text"), "spans")
    )
    return unwrap_columns(
        annotated, removed=F.col("cut.removed"), remainder=F.col("cut.remainder")
    )


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by ``annotate_repeated_spans`` from each document's ``text``.

    Partial characters at span boundaries are also removed, so the text stays valid UTF-8.
    Documents whose entire text is removed are dropped; those without repeats are unchanged.
    """

    @F.arrow_udf("string")
    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        decode = partial(bytes.decode, errors="ignore")
        remainders = [
            "".join(map(decode, fragments))
            for _, fragments in map(_split_text_by_spans, texts, spans)
        ]
        return pa.array(remainders, pa.string())

    text = wrapped_column("text")
    is_unchanged = F.col("spans").isNull()
    # Mark the UDF nondeterministic so the filter reuses the column instead of re-evaluating it.
    remainder = strip_spans.asNondeterministic()(F.when(~is_unchanged, text), "spans")
    annotated = _with_spans(docs, min_bytes, BLOCK_BYTES).withColumn("left", remainder)
    retained_docs = annotated.where(is_unchanged | (F.col("left") != ""))
    return unwrap_columns(
        retained_docs, text=F.when(is_unchanged, text).otherwise(F.col("left"))
    )


def _with_spans(docs: DataFrame, min_bytes: int, max_bucket_bytes: int) -> DataFrame:
    """Wrap the documents and add their repeated ``spans``, which may overlap; null if none."""
    if min_bytes not in MIN_BYTES_RANGE:
        raise ValueError(f"min_bytes must lie in {MIN_BYTES_RANGE}")
    if max_bucket_bytes > BLOCK_BYTES:
        raise ValueError(f"A bucket may hold at most {BLOCK_BYTES} bytes")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max))
    wrapped = wrap_columns(docs, doc=doc_id, variant=text_variant())
    text_bytes = null_to_empty(wrapped_column("text")).cast("binary")
    texts = wrapped.select(
        *_DOC_KEY, F.lit(0).cast("long").alias("start"), text_bytes.alias("bytes")
    )
    with workspace(docs.sparkSession, "repeats") as materialize_result:
        spans = _find_repeated_spans(texts, min_bytes, max_bucket_bytes).groupBy(
            *_DOC_KEY
        )
        spans = materialize_result(
            spans.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        )
    return wrapped.join(spans, _DOC_KEY, "left")


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, max_bucket_bytes: int
) -> DataFrame:
    first_gram_size, *larger_gram_sizes = sorted(
        {-(-min_bytes * 5 // 16), min_bytes * 5 // 6, min_bytes}
    )
    segments, duplicate_spans = _split_segments(texts, min_bytes, first_gram_size)
    unskewed_dfs, span_dfs = [], [duplicate_spans]
    for gram_size in [*larger_gram_sizes, None]:
        bucket_sizes = segments.groupBy("key").agg(F.sum("size").alias("size"))
        skewed_keys = materialize(
            bucket_sizes.where(F.col("size") > max_bucket_bytes).select("key"), "keys"
        )
        if skewed_keys.count() == 0:
            break
        unskewed_dfs.append(segments.join(skewed_keys, "key", "left_anti"))
        segments, duplicate_spans = _deduplicate_segments(
            segments.join(skewed_keys, "key", "left_semi")
        )
        span_dfs.append(duplicate_spans)
        # Once the q-gram is the whole substring, a key's distinct segments differ only in length.
        if gram_size:
            segments, duplicate_spans = _split_segments(segments, min_bytes, gram_size)
            span_dfs.append(duplicate_spans)
    partitioned = reduce(DataFrame.unionByName, unskewed_dfs, segments).repartition(
        "key"
    )
    sorted_segments = partitioned.sortWithinPartitions("key", *_POSITION_KEY)
    matched_spans = sorted_segments.mapInArrow(
        lambda batches: _find_partition_repeats(batches, min_bytes), _SPAN_SCHEMA
    )
    return reduce(DataFrame.unionByName, span_dfs, matched_spans)


def _find_singleton_keys(texts: DataFrame, min_bytes: int, gram_size: int) -> DataFrame:
    """Return the minimizer keys that occur only once across all texts, grouped by ``stretch``."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = minimizer_runs(*to_byte_buffer(batch["bytes"]), min_bytes, gram_size)
            stretch_ids = batch["stretch"].take(runs.rows)
            counts = runs.periodic.astype(np.int8) + 1
            yield pa.record_batch(
                {"key": runs.keys, "stretch": stretch_ids, "uses": counts}
            )

    by_key = texts.mapInArrow(
        extract_keys, "key long, stretch long, uses byte"
    ).groupBy("key")
    key_counts = by_key.agg(
        F.min("stretch").alias("stretch"), F.sum("uses").alias("uses")
    )
    singletons = (
        key_counts.where("uses = 1")
        .groupBy("stretch")
        .agg(F.collect_list("key").alias("lone"))
    )
    return materialize(singletons, "lone-keys")


def _split_segments(
    texts: DataFrame, min_bytes: int, gram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split texts into segments by minimizer key, dropping those that cannot contain a repeat.

    Returns the distinct segments of each batch and the spans of their later duplicates.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([(name, "ascending") for name in _POSITION_KEY])
            data, offsets = to_byte_buffer(batch["bytes"])
            runs = minimizer_runs(data, offsets, min_bytes, gram_size)
            runs = runs.where(~np.asarray(pc.is_in(runs.keys, batch["lone"].flatten())))
            raw, bounds = data.tobytes(), zip(runs.starts.tolist(), runs.ends.tolist())
            contents = pa.array([raw[start:end] for start, end in bounds], pa.binary())
            positions = batch.select(_POSITION_KEY).take(runs.rows)
            yield pa.record_batch(
                {
                    "key": runs.keys,
                    **{name: positions[name] for name in _DOC_KEY},
                    "start": positions["start"].to_numpy()
                    + runs.starts
                    - offsets[runs.rows],
                    "size": runs.ends - runs.starts,
                    "bytes": pc.if_else(
                        _is_first_occurrence(contents.dictionary_encode()),
                        contents,
                        None,
                    ),
                }
            )

    # Singleton keys are globally unique, so a collision on this join key hash is harmless.
    texts = texts.select(
        F.xxhash64(*_POSITION_KEY).alias("stretch"), *_POSITION_KEY, "bytes"
    )
    distinct_texts = texts.repartition("stretch").dropDuplicates(
        ["stretch", *_POSITION_KEY]
    )
    with_singletons = distinct_texts.join(
        _find_singleton_keys(texts, min_bytes, gram_size), "stretch", "left"
    )
    segments = materialize(
        with_singletons.mapInArrow(split_batches, _SEGMENT_SCHEMA), "segments"
    )
    is_duplicate = F.col("bytes").isNull()
    return segments.where(~is_duplicate), _segments_to_spans(
        segments.where(is_duplicate)
    )


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the earliest occurrence of each segment and the spans of its later duplicates."""
    dedup_key = ["key", "size", "bytes"]
    position = F.struct(*_POSITION_KEY)
    earliest = segments.groupBy(*dedup_key).agg(F.min(position).alias("earliest"))
    earliest = materialize(earliest, "segments")
    duplicates = segments.join(earliest, dedup_key).where(position > F.col("earliest"))
    return earliest.select(*dedup_key, "earliest.*"), _segments_to_spans(duplicates)


def _segments_to_spans(segments: DataFrame) -> DataFrame:
    return segments.select(
        *_POSITION_KEY, (F.col("start") + F.col("size")).alias("end")
    )


def _is_first_occurrence(encoded: pa.DictionaryArray) -> np.ndarray:
    """Return a mask of first occurrences, whose dictionary index exceeds all preceding ones."""
    return run_start_mask(np.maximum.accumulate(encoded.indices.to_numpy()))


def _find_partition_repeats(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in a partition whose segments are sorted by key and position."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        bucket_starts = np.flatnonzero(run_start_mask(buffer["key"].to_numpy()))
        block_starts = bucket_starts[
            run_start_mask(
                to_byte_buffer(buffer["bytes"])[1][bucket_starts] // BLOCK_BYTES
            )
        ]
        for start, end in pairwise(block_starts):
            yield _find_block_repeats(buffer[start:end], min_bytes)
        buffer = buffer[block_starts[-1] :]
    if buffer is not None:
        yield _find_block_repeats(buffer, min_bytes)


def _find_block_repeats(block: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Find repeats by suffix-sorting a block's distinct segments; duplicates repeat in full."""
    encoded = block["bytes"].dictionary_encode()
    is_first = _is_first_occurrence(encoded)
    data, offsets = to_byte_buffer(encoded.dictionary)

    repeat_starts = find_repeat_starts(data, offsets, min_bytes)
    is_run_start = run_start_mask(repeat_starts - np.arange(len(repeat_starts)))
    first_starts = repeat_starts[is_run_start]
    last_starts = repeat_starts[np.roll(is_run_start, -1)]
    segment_ids = np.searchsorted(offsets, first_starts, "right") - 1

    duplicate_rows = np.flatnonzero(~is_first)
    rows = np.concatenate([np.flatnonzero(is_first)[segment_ids], duplicate_rows])
    starts = np.concatenate(
        [first_starts - offsets[segment_ids], np.zeros_like(duplicate_rows)]
    )
    ends = np.concatenate(
        [
            last_starts - offsets[segment_ids] + min_bytes,
            block["size"].to_numpy()[duplicate_rows],
        ]
    )
    positions = block.select(_POSITION_KEY).take(rows)
    base_offsets = positions["start"].to_numpy()
    spans = {"start": base_offsets + starts, "end": base_offsets + ends}
    return pa.record_batch({**{name: positions[name] for name in _DOC_KEY}, **spans})


def _split_text_by_spans(
    text: pa.Scalar, spans: pa.Scalar
) -> tuple[list[tuple[int, int]], list[bytes]]:
    """Merge overlapping or adjacent spans and return them with the byte fragments outside them."""
    data = text.as_buffer().to_pybytes() if text.is_valid else b""
    if not spans.is_valid:
        return [], [data]
    starts, ends = (np.sort(field.to_numpy()) for field in spans.values.flatten())
    is_new_span = np.concatenate([[True], starts[1:] > ends[:-1]])
    starts, ends = starts[is_new_span].tolist(), ends[np.roll(is_new_span, -1)].tolist()
    fragments = [
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    ]
    return list(zip(starts, ends)), fragments
