"""Tests for suffix sorting and substring deduplication against a brute-force reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewise.llm.bucket_pointers import sort_suffixes
from lapsewise.llm.minimizers import minimizer_runs
from lapsewise.llm.queries import repeated_spans
from lapsewise.llm.suffix_dedup import (
    BLOCK_BYTES,
    annotate_repeated_spans,
    remove_repeated_spans,
)
from tests.llm.support import (
    SAMPLE,
    documents,
    generate_text,
    read_sample_rows,
    make_corpus_df,
    add_conflicting_columns,
)
from tests.support import as_dicts, assert_same_rows, get_data_dir


def compute_reference_removals(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list[tuple], bytes]]:
    seen, removals = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if data[i : i + min_bytes] in seen:
                duplicate_mask[i : i + min_bytes] = b"x" * min_bytes
            seen.add(data[i : i + min_bytes])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        removals.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return removals


@settings(deadline=None)
@given(st.text("ab\0", max_size=80).map(str.encode) | st.binary(), st.integers(1, 100))
def test_bucket_pointer_refinement_sorts_suffixes(data, depth):
    suffix_array, pointers = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[i : i + depth] for i in range(len(data))]
    assert suffix_array.tolist() == sorted(range(len(data)), key=prefixes.__getitem__)
    assert pointers.tolist() == [
        sorted(prefixes).index(prefix) + 1 for prefix in prefixes
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=40).map(str.encode), min_size=1), st.integers(1, 6)
)
def test_minimizer_runs_cover_each_window_once_with_content_based_key(
    texts, ngram_size
):
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    runs = minimizer_runs(np.frombuffer(data, np.uint8), offsets, 6, ngram_size)
    key_by_window, covered_positions = {}, []
    for row, start, end, key, is_periodic in zip(*runs):
        windows = [data[i : i + 6] for i in range(start, end - 5)]
        assert all(key_by_window.setdefault(window, key) == key for window in windows)
        assert is_periodic or len(set(windows)) == len(windows)
        covered_positions += [(row, i - offsets[row]) for i in range(start, end - 5)]
    assert covered_positions == [
        (row, i) for row, text in enumerate(texts) for i in range(len(text) - 5)
    ]


def test_sample_corpus_repeated_spans_match_reference(spark):
    docs = sorted(read_sample_rows("documents"), key=lambda doc: doc["doc_id"])
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(doc["text"].encode()),
            "n_removed": sum(end - start for start, end in spans),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(remainder).hexdigest(),
        }
        for doc, (spans, remainder) in zip(
            docs, compute_reference_removals([doc["text"] for doc in docs], 100)
        )
    ]
    assert_same_rows(repeated_spans(spark, get_data_dir(SAMPLE)), expected)


@pytest.mark.parametrize(
    "length, bucket_bytes", [(2, BLOCK_BYTES), (40, BLOCK_BYTES), (40, 200)]
)
def test_shared_passage_removal_matches_reference_at_any_bucket_size(
    spark, length, bucket_bytes
):
    rng = random.Random(4)
    shared_text = generate_text(0, 30)
    texts = [
        "a" * 41,
        "é𝄞" * 9000,
        None,
        "",
        "a" * 3000,
        generate_text(1, 9000),
        generate_text(1, 9000),
    ]
    for seed in range(2, 150):
        passage = shared_text[rng.randrange(60) : -rng.randrange(1, 60)]
        texts.append(
            generate_text(seed, rng.randrange(9))
            + passage
            + generate_text(-seed, rng.randrange(9))
        )
    docs_df = add_conflicting_columns(
        documents(spark, texts), "doc", "spans", "removed"
    ).repartition(3)
    annotated_rows = as_dicts(
        annotate_repeated_spans(docs_df, length, bucket_bytes).orderBy("doc_id")
    )
    actual = [
        ([tuple(span.values()) for span in row["removed"]], row["remainder"])
        for row in annotated_rows
    ]
    assert actual == compute_reference_removals(texts, length)
    assert annotated_rows[0]["spans"] == "spans"


def test_span_removal_keeps_valid_utf8_and_drops_emptied_documents(spark):
    rows = [
        (None, "x0123456789"),
        (1, "0123456789é"),
        (1, "0123456789é"),
        (2, "<0123456789è>"),
    ]
    rows += [(3, "0123456789"), (4, None), (5, "")]
    expected = [
        (None, "x"),
        (1, "0123456789é"),
        (1, "0123456789é"),
        (2, "<>"),
        (4, None),
        (5, ""),
    ]
    deduped_df = remove_repeated_spans(
        make_corpus_df(spark, "documents", rows), min_bytes=10
    )
    assert_same_rows(deduped_df, make_corpus_df(spark, "documents", expected))


def test_empty_input_returns_no_spans(spark):
    assert annotate_repeated_spans(documents(spark, [])).collect() == []
