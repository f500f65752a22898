"""Tests for Lempel-Ziv phrase parsing and Jaccard similarity estimated from fingerprints."""

from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapsewise.llm.fingerprints import (
    SIGNATURE_SIZE,
    add_fingerprints,
    fingerprint_to_hex,
    estimate_jaccard,
    phrase_bounds,
    phrase_fingerprint,
)
from tests.llm.support import (
    documents,
    generate_text,
    make_corpus_df,
    add_conflicting_columns,
)
from tests.support import as_dicts, make_df


def compute_reference_phrases(data: bytes) -> set[bytes]:
    seen, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in seen:
            seen.add(data[start:end])
            start = end
    return seen


@given(st.binary() | st.text("a\0").map(str.encode))
def test_each_phrase_is_shortest_unseen_prefix(data):
    phrases = [data[start:end] for start, end in pairwise(phrase_bounds(data))]
    assert sorted(phrases) == sorted(compute_reference_phrases(data))


def test_jaccard_estimate_approximates_exact_similarity(spark):
    base_text = generate_text(1, 2000)
    other_texts = [
        base_text,
        base_text[:9000] + generate_text(2, 500),
        base_text[:4000],
        generate_text(3, 2000),
        "0123456789" * 99,
    ]
    pairs = [(base_text, other) for other in other_texts] + [
        ("abcab", "abd"),
        ("", "a"),
        ("", None),
    ]
    pairs_df = make_df(
        spark, ({"a": a, "b": b} for a, b in pairs), {"a": "string", "b": "string"}
    )
    estimates = pairs_df.select(
        estimate_jaccard(phrase_fingerprint("a"), phrase_fingerprint("b"))
    ).collect()
    for pair, (estimate,) in zip(pairs, estimates):
        a, b = (compute_reference_phrases((text or "").encode()) for text in pair)
        exact_jaccard = len(a & b) / len(a | b) if a | b else 1
        assert estimate == pytest.approx(
            exact_jaccard, abs=0.12 if len(a | b) > SIGNATURE_SIZE else 1e-9
        )


def test_fingerprints_use_full_text_and_handle_edge_cases(spark):
    long_text = "a" * 500_000
    rows = [(1, "é𝄞"), (1, "é𝄞"), (2, None), (None, "")]
    rows += [(3, long_text), (4, long_text + generate_text(1, 999))]
    fingerprinted_df = add_fingerprints(
        add_conflicting_columns(make_corpus_df(spark, "documents", rows), "fingerprint")
    )
    hex_values = [
        row["hex"]
        for row in as_dicts(
            fingerprinted_df.select(fingerprint_to_hex("fingerprint").alias("hex"))
        )
    ]
    assert hex_values[0] == hex_values[1] and len(hex_values[0]) == 6 * 8
    assert hex_values[2] == hex_values[3] == ""
    assert hex_values[4] != hex_values[5] and len(hex_values[5]) == SIGNATURE_SIZE * 8
    assert add_fingerprints(documents(spark, [])).collect() == []
