"""Tests for per-source mixing targets and dependent rounding."""

from collections import Counter, defaultdict

import pytest

from lapsewise.llm.mixing import MixtureConfig, mix_sources, plan_mix
from lapsewise.llm.queries import source_mix
from tests.llm.support import (
    SAMPLE,
    read_sample_rows,
    make_corpus_df,
    add_conflicting_columns,
    split_words,
)
from tests.support import as_dicts, assert_same_rows, get_data_dir, index_by_key


def compute_reference_targets(
    source_sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped_targets = {}
    while True:
        remaining_budget = budget * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * source_sizes[s]
            for s, target in targets.items()
            if target > max_epochs * source_sizes[s]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def assert_meets_targets(plan: list[dict], targets: dict) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    for source, rows in rows_by_source.items():
        target = targets[source]
        source_size = sum(row["size"] for row in rows)
        rounding_error = abs(sum(row["taken"] for row in rows) - target)
        assert rounding_error <= max(row["size"] for row in rows) / 2 + 0.1
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                source_size,
                pytest.approx(target),
            )
            assert abs(row["taken"] - row["size"] * target / source_size) < max(
                row["size"], 1
            )


def test_sample_corpus_mix_meets_source_targets(spark):
    docs = read_sample_rows("documents")
    source_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += len(split_words(doc["text"]))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(source_sizes))
    }
    plan = index_by_key(source_mix(spark, get_data_dir(SAMPLE)), "doc_id")
    assert [plan[doc["doc_id"]]["size"] for doc in docs] == [
        len(split_words(d["text"])) for d in docs
    ]
    assert_meets_targets(
        list(plan.values()), compute_reference_targets(source_sizes, weights, 1.5, 2)
    )


def test_rounding_is_unbiased_and_deterministic_with_skewed_sources(
    spark, like_a_cluster
):
    rows = [(i, "w " * (3 if i % 2 else 40), None, "hot") for i in range(6000)]
    rows += [(-i, "w " * 10, None, None) for i in range(1, 200)]
    docs_df = make_corpus_df(spark, "documents", rows)
    config = MixtureConfig({"hot": 1, None: 1}, 0.35, 2)
    plan = as_dicts(plan_mix(docs_df, config))
    targets = compute_reference_targets(
        {"hot": 129_000, None: 1990}, config.weights, 0.35, 2
    )
    assert_meets_targets(plan, targets)
    for size in (3, 40):
        n_copies = sum(row["copies"] for row in plan if row["size"] == size)
        assert n_copies / 3000 == pytest.approx(targets["hot"] / 129_000, abs=0.03)
    assert_same_rows(plan_mix(docs_df.repartition(5), config), plan)


def test_mixing_handles_edge_cases_and_preserves_columns(spark):
    long_text = "w " * 300_000
    rows = [(1, "a b", "x", "s"), (1, "a b", "x", "s"), (None, long_text, None, "s")]
    rows += [(2, None, None, "s"), (3, "", None, "s"), (4, "c", None, "unlisted")]
    docs_df = add_conflicting_columns(
        make_corpus_df(spark, "documents", rows), "key", "copies", "copy", "size"
    )
    mixed_df = mix_sources(docs_df, MixtureConfig({"s": 1}, budget=5, max_epochs=2))
    assert mixed_df.columns == docs_df.columns
    row_counts = Counter(
        (row["doc_id"], row["text"], row["copies"]) for row in as_dicts(mixed_df)
    )
    assert row_counts == {(1, "a b", "copies"): 4, (None, long_text, "copies"): 2}


def test_empty_input_returns_empty_plan(spark):
    assert (
        plan_mix(make_corpus_df(spark, "documents", []), MixtureConfig([1])).count()
        == 0
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig([1, -1])
