"""Tests for quality rule statistics, the isolation forest and its calibration."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewise.llm.isolation_forest import fit_isolation_forest
from lapsewise.llm.quality import (
    fit_quality_model,
    score_quality,
    drop_low_quality_documents,
)
from lapsewise.llm.queries import quality_verdicts
from lapsewise.llm.tables import read_corpus
from lapsewise.llm.text_statistics import compute_text_statistics
from tests.llm.support import (
    SAMPLE,
    documents,
    generate_text,
    read_sample_rows,
    make_corpus_df,
    add_conflicting_columns,
    split_words,
)
from tests.support import as_dicts, get_data_dir, index_by_key


def compute_reference_statistics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@settings(deadline=None)
@given(st.lists(st.none() | st.text("a𝄞# \n\r\xa0\x1c", max_size=40), min_size=1))
def test_text_statistics_match_reference(texts):
    stats = compute_text_statistics(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        expected = compute_reference_statistics(text)
        assert {name: stats[name][i] for name in expected} == expected


def test_outliers_have_highest_anomaly_scores():
    points = np.random.default_rng(0).normal(size=(2000, 3))
    forest = fit_isolation_forest(points, np.ones(3), trees=100, subsample=256, seed=0)
    scores = forest.score(np.array([[0, 0, 0], [2, 2, 0], [9, 9, 9]]))
    assert scores[0] < 0.45 < scores[1] < 0.65 < scores[2]


def test_sample_corpus_statistics_and_rule_failures_match_reference(spark):
    results_by_id = index_by_key(
        quality_verdicts(spark, get_data_dir(SAMPLE)), "doc_id"
    )
    for doc in read_sample_rows("documents"):
        expected = compute_reference_statistics(doc["text"])
        row = results_by_id[doc["doc_id"]]
        fails_rules = (
            expected["n_words"] < 50
            or 2 * expected["n_repeat_words"] > expected["n_words"]
        )
        assert expected.items() <= row.items()
        assert row["base_failed"] == fails_rules and not (fails_rules and row["kept"])


def test_model_separates_low_and_high_quality_holdout_documents(spark):
    docs_df, labels_df = (
        read_corpus(spark, get_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    docs_df = docs_df.join(labels_df, "doc_id").repartition(8)
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    holdout_df = scored_df.where("doc_id % 2 = 1 AND NOT base_failed").select(
        "quality", "kept"
    )
    confusion_matrix = Counter(map(tuple, holdout_df.collect()))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


def test_edge_case_rows_use_only_base_rules_without_negative_examples(spark):
    half_repeated_text = " ".join(
        f"w{i}" for i in [*range(13), *range(100, 126), *range(13)]
    )
    rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (None, generate_text(2, 200_000)),
        (2, half_repeated_text),
    ]
    rows += [(3, generate_text(3, 49)), (4, "spam " * 99), (5, ""), (6, None)]
    docs_df = add_conflicting_columns(
        make_corpus_df(spark, "documents", rows), "kept", "judged", "counts", "quality"
    )
    model = fit_quality_model(
        docs_df, make_corpus_df(spark, "labels", [(1, 1), (1, 1), (2, None), (None, 0)])
    )
    assert [row["kept"] for row in as_dicts(score_quality(docs_df, model))] == [
        True
    ] * 4 + [False] * 4
    assert as_dicts(drop_low_quality_documents(docs_df, model)) == as_dicts(docs_df)[:4]


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, [])
    assert (
        score_quality(
            docs_df, fit_quality_model(docs_df, make_corpus_df(spark, "labels", []))
        ).collect()
        == []
    )
