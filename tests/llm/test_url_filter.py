"""Tests for URL parsing, filter rules and the URL classifier, using synthetic URLs."""

import random

import pytest

from lapsewise.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_classifier,
    classify_urls,
)
from tests.llm.support import generate_text, make_corpus_df, add_conflicting_columns
from tests.support import as_dicts, make_df

LABELLED_URL_SCHEMA = {"url": "string", "blocked": "boolean"}
RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "ab.test", "/"),
    UrlRule(ALLOW, "test", "/abc"),
]


def generate_labelled_urls(seed: int, count: int) -> list[dict]:
    rng = random.Random(seed)
    topics = {
        True: ["casino", "pills", "bets"],
        False: ["news", "garden", "library", "school"],
    }
    rows = []
    for name in generate_text(seed, count).split():
        blocked = rng.random() < 0.2
        url = f"https://{name}-{rng.choice(topics[blocked])}.test/{rng.randrange(9999)}"
        rows.append({"url": url, "blocked": blocked})
    return rows


@pytest.fixture(scope="module")
def classifier(spark):
    incomplete_rows = [
        {"url": None, "blocked": False},
        {"url": "http://unlabelled.test/"},
    ]
    return fit_url_classifier(
        make_df(
            spark, generate_labelled_urls(1, 400) + incomplete_rows, LABELLED_URL_SCHEMA
        )
    )


def test_classifies_unseen_hosts(spark, classifier):
    results = as_dicts(
        classify_urls(
            make_df(spark, generate_labelled_urls(2, 300), LABELLED_URL_SCHEMA),
            classifier,
        )
    )
    assert sum((row["verdict"] == BLOCK) == row["blocked"] for row in results) >= 294


def test_longest_matching_rule_overrides_classifier(spark, classifier):
    long_path = "/" + "é𝄞x" * 50_000
    expected = {
        "HTTP://WWW.Example.ORG/es/1?a=/b#c": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://casino-pills.org/": ("casino-pills.org", "/", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://ab.test/abc": ("ab.test", "/abc", "ab.test/"),
        "a://É.test/x://y": ("É.test", "/x://y", None),
        f"http://news.test{long_path}": ("news.test", long_path, None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    results = as_dicts(
        classify_urls(
            make_corpus_df(spark, "pages", enumerate(expected)), classifier, RULES
        )
    )
    assert {
        row["url"]: (row["host"], row["path"], row["rule"]) for row in results
    } == expected
    verdict_by_rule = {rule.name: rule.verdict for rule in RULES}
    for row in results:
        model_verdict = BLOCK if row["block_probability"] > 0.5 else ALLOW
        assert row["verdict"] == verdict_by_rule.get(row["rule"], model_verdict)


def test_preserves_duplicate_rows_and_extra_columns(spark, classifier):
    pages_df = make_corpus_df(spark, "pages", [(None, "http://a.org/")] * 2)
    pages_df = add_conflicting_columns(
        pages_df, "host", "features", "probability", "label"
    )
    first, second = as_dicts(classify_urls(pages_df, classifier, RULES))
    assert first == second
    assert (first["host"], first["features"], first["a.`b"]) == (
        "a.org",
        "features",
        "a.`b",
    )
    assert classify_urls(make_corpus_df(spark, "pages", []), classifier).count() == 0


@pytest.mark.parametrize(
    "labels, verdict", [([], ALLOW), ([False], ALLOW), ([True, None], BLOCK)]
)
def test_empty_or_single_class_training_data_gives_constant_verdict(
    spark, labels, verdict
):
    train_df = make_df(
        spark,
        ({"url": "http://a.test/", "blocked": label} for label in labels),
        LABELLED_URL_SCHEMA,
    )
    result_df = classify_urls(
        make_corpus_df(spark, "pages", [(1, "x://y")]), fit_url_classifier(train_df)
    )
    assert result_df.first()["verdict"] == verdict
