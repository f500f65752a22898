"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from lapsewise.llm.components import connected_components
from lapsewise.llm.jaccard_join import (
    SimilarityConfig,
    choose_size_boundary,
    drop_near_duplicates,
    find_similarity_clusters,
    find_similar_pairs,
)
from lapsewise.llm.queries import jaccard_classes
from tests.llm.support import (
    SAMPLE,
    documents,
    generate_text,
    read_sample_rows,
    make_corpus_df,
    add_conflicting_columns,
)
from tests.support import as_dicts, assert_same_rows, get_data_dir, make_df


def find_connected_components(nodes, edges) -> dict[int, int]:
    neighbours, roots = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def build_shingle_sets(
    texts: dict[int, str | None], width: int
) -> dict[int, frozenset]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = frozenset(
            b" ".join(words[i : i + width]) for i in starts
        )
    return shingle_sets


def all_links(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2)
        if shingles_a
        and (100 + threshold_pct) * len(shingles_a & shingles_b)
        >= threshold_pct * (len(shingles_a) + len(shingles_b))
    ]


def compute_reference_components(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> list[dict]:
    shingle_sets = build_shingle_sets(texts, width)
    roots = find_connected_components(
        shingle_sets, all_links(shingle_sets, threshold_pct)
    )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": roots[doc_id],
        }
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(
    seed: int, n_groups: int, n_variants: int, word_counts: range
) -> list[str]:
    """Generate groups of texts by randomly replacing, inserting or deleting words in earlier texts."""
    rng, texts = random.Random(seed), []
    for _ in range(n_groups):
        group = [[f"w{rng.randrange(40)}" for _ in range(rng.choice(word_counts))]]
        for _ in range(n_variants):
            variant = list(rng.choice(group))
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randrange(2)] = [
                    f"w{rng.randrange(99)}"
                ] * rng.randrange(2)
            group.append(variant)
        texts += map(" ".join, group)
    return rng.sample(texts, len(texts))


def test_sample_corpus_clusters_match_reference(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in read_sample_rows("documents")}
    assert_same_rows(
        jaccard_classes(spark, get_data_dir(SAMPLE)),
        compute_reference_components(texts, 4, 85),
    )


@pytest.mark.parametrize(
    "boundary, width, percent", [(0, 1, 75), (14, 2, 80), (999, 2, 60)]
)
def test_clusters_match_reference_at_any_size_boundary(spark, boundary, width, percent):
    texts = generate_near_duplicates(boundary, 120, 4, range(1, 30))
    config = SimilarityConfig(width, percent / 100)
    clusters_df = find_similarity_clusters(documents(spark, texts), config, boundary)
    assert_same_rows(
        clusters_df,
        compute_reference_components(dict(enumerate(texts)), width, percent),
    )


@pytest.mark.parametrize(
    "boundary, width, percent", [(0, 1, 75), (14, 2, 80), (999, 2, 60)]
)
def test_finds_all_similar_pairs_between_distinct_shingle_sets(
    spark, boundary, width, percent
):
    texts = generate_near_duplicates(boundary, 40, 14, range(1, 30))
    shingle_sets = build_shingle_sets(dict(enumerate(texts)), width)
    min_doc_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    expected = [
        {
            "left": a,
            "right": b,
            "jaccard": len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        }
        for a, b in all_links(shingle_sets, percent)
        if min_doc_ids[shingle_sets[a]] == a and min_doc_ids[shingle_sets[b]] in (a, b)
    ]
    pairs_df = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(width, percent / 100), boundary
    )
    assert_same_rows(pairs_df, expected)


def test_find_similar_pairs_handles_edge_cases(spark):
    text = generate_text(1, 99)
    rows = [
        (1, text),
        (1, text),
        (1, f"{text} x"),
        (2, f"{text} x y"),
        (3, text),
        (None, text),
    ]
    rows += [(None, f"{text} z"), (4, None), (5, None), (6, " "), (7, "")]
    docs_df = add_conflicting_columns(
        make_corpus_df(spark, "documents", rows), "left", "jaccard", "variant"
    )
    assert sorted(find_similar_pairs(docs_df).collect()) == [
        (1, 2, 96 / 97),
        (1, 3, 1.0),
    ]
    assert find_similar_pairs(documents(spark, [])).count() == 0


def test_large_near_duplicate_group_is_clustered_exactly(spark, like_a_cluster):
    texts = generate_near_duplicates(1, 1, 700, range(70, 71))
    clusters_df = find_similarity_clusters(documents(spark, texts))
    assert_same_rows(
        clusters_df, compute_reference_components(dict(enumerate(texts)), 5, 80)
    )


def test_deduplication_keeps_one_row_per_cluster_with_edge_cases(spark):
    long_text = generate_text(1, 100_000)
    retained_rows = [
        (1, long_text),
        (3, "É a"),
        (4, "é a"),
        (6, None),
        (7, None),
        (8, " "),
        (9, ""),
    ]
    retained_rows += [(None, "é a"), (None, "é a")]
    duplicate_rows = [(2, long_text + " more"), (5, "é\tA\n"), (3, "É a")]
    docs_df = add_conflicting_columns(
        make_corpus_df(spark, "documents", retained_rows + duplicate_rows),
        "variant",
        "place",
        "component_id",
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), as_dicts(docs_df)[: len(retained_rows)]
    )


def test_duplicate_doc_id_merges_clusters_of_all_its_texts(spark):
    text_a = generate_text(1, 99)
    text_b = generate_text(2, 99)
    rows = [
        (1, text_a),
        (1, text_b),
        (2, f"{text_a} x"),
        (3, f"{text_b} y"),
        (None, text_a),
    ]
    clusters = (
        find_similarity_clusters(make_corpus_df(spark, "documents", rows))
        .orderBy("doc_id")
        .collect()
    )
    assert clusters == [
        (None, 95, None),
        (1, 95, 1),
        (1, 95, 1),
        (2, 96, 1),
        (3, 96, 1),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert find_similarity_clusters(documents(spark, [])).count() == 0


def test_size_boundary_selects_subsets_for_long_posting_lists_and_short_prefixes(spark):
    def make_prefix_row(set_size: int, prefix_length: int, frequency: int) -> dict:
        shingles = [
            {"frequency": frequency, "shingle": set_size + i}
            for i in range(prefix_length)
        ]
        return {"size": set_size, "prefix": shingles}

    schema = {"size": "long", "prefix": "array<struct<frequency: long, shingle: long>>"}
    rows = [
        make_prefix_row(10, 4, 900),
        make_prefix_row(40, 9, 900),
        make_prefix_row(100, 22, 2),
        make_prefix_row(5000, 1002, 900),
    ]
    assert choose_size_boundary(make_df(spark, rows, schema)) == 64


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(2)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(100, 200)),
        (300, 300),
    ]
    edges_df = make_df(
        spark, ({"a": a, "b": b} for a, b in edges), {"a": "long", "b": "long"}
    )
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(edges_df, edges_per_task=40).collect()
    assert sorted(map(tuple, actual)) == sorted(
        item for item in roots.items() if item[0] != item[1]
    )
