"""Tests for license matching. The copyright holders are fictional."""

import random
import re
from itertools import pairwise, permutations

import pytest

from lapsewise.llm import license_texts
from lapsewise.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES, LicenseTemplate
from lapsewise.llm.licenses import scan_licenses
from lapsewise.llm.queries import license_scan
from tests.llm.support import (
    SAMPLE,
    documents,
    generate_text,
    read_sample_rows,
    make_corpus_df,
    add_conflicting_columns,
)
from tests.support import as_dicts, get_data_dir, index_by_key

LICENSE_STATEMENTS = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Released under the MIT License.": "MIT",
}


def test_detects_license_statements_in_sample_corpus(spark):
    results_by_id = index_by_key(license_scan(spark, get_data_dir(SAMPLE)), "doc_id")
    for doc in read_sample_rows("documents"):
        declared_licenses = {
            LICENSE_STATEMENTS[line]
            for line in doc["text"].split("\n")
            if line in LICENSE_STATEMENTS
        }
        assert declared_licenses <= set(results_by_id[doc["doc_id"]]["licenses"])
        if not any(word in doc["text"].lower() for word in ("under", "rights")):
            assert results_by_id[doc["doc_id"]]["licenses"] == []
    assert {row["license"] for row in results_by_id.values()} == {
        None,
        *LICENSE_STATEMENTS.values(),
    }


def test_each_template_matches_its_own_text(spark):
    results = as_dicts(scan_licenses(documents(spark, (text for _, text in TEMPLATES))))
    assert [(row["license"], row["dice"]) for row in results] == [
        (t.license, 1) for t in TEMPLATES
    ]


def test_detects_licenses_despite_formatting_and_wording_changes(spark):
    commented_notice = "\r\n".join(
        f" * {line}" for line in license_texts.APACHE_NOTICE.split("\n")
    )
    expected = {
        f"Copyright (c) 2031 Ada Sample\n{license_texts.MIT.upper()}": ["MIT"],
        f"/*\r\n{commented_notice}\r\n */\r\n\r\n{generate_text(1, 500)}": [
            "Apache-2.0"
        ],
        license_texts.ISC.replace("THE AUTHOR", "SAMPLE LTD"): ["ISC"],
        f"{generate_text(2, 100_000)}\nThis font is distributed under the MIT licence": [
            "MIT"
        ],
        "Copyright © 2031 Sample Ltd. All rights reserved.": [ALL_RIGHTS_RESERVED],
        "// SPDX-License-Identifier: GPL-2.0\nLicensed under CC BY 4.0": [
            "CC-BY-4.0",
            "GPL-2.0",
        ],
        "They asked whether the MIT License would suit a project like theirs.": [],
        "license": [],
        "": [],
        None: [],
    }
    results = as_dicts(scan_licenses(documents(spark, expected)))
    assert [row["licenses"] for row in results] == list(expected.values())


def build_bsd_license_text(license_id: str) -> str:
    """Return the license text in its usual published format, with one paragraph per clause."""
    template_text = next(text for spdx_id, text in TEMPLATES if spdx_id == license_id)
    return re.sub(r"\s+(?=\d\. |THIS SOFTWARE IS)", "\n\n", template_text)


def test_detects_multi_paragraph_license_in_long_document(spark):
    bsd2 = build_bsd_license_text("BSD-2-Clause")
    bsd3 = build_bsd_license_text("BSD-3-Clause")
    prefix = generate_text(1, 2000)
    suffix = generate_text(2, 2000)
    bsd3_with_breaks = bsd3.replace(
        "\n\nTHIS", "\n\n" + "page break\n" * 400 + "\nTHIS"
    )
    expected = {
        f"{bsd2}\n\n{suffix}": ["BSD-2-Clause"],
        f"{prefix}\n\n{bsd3}\n\n{suffix}": ["BSD-3-Clause"],
        f"{prefix} {bsd3.replace('COPYRIGHT HOLDER', 'SAMPLE GROUP')} {suffix}": [
            "BSD-3-Clause"
        ],
        f"Copyright 2031 Ada Sample {' '.join(bsd2.split())} {suffix}": [
            "BSD-2-Clause"
        ],
        f"{prefix}\n\n{bsd3_with_breaks}\n\n{suffix}": ["BSD-3-Clause"],
        f"{prefix}\n\n{bsd3}\n\n{bsd2}\n\n{suffix}": ["BSD-2-Clause", "BSD-3-Clause"],
    }
    results = as_dicts(scan_licenses(documents(spark, expected)))
    assert [row["licenses"] for row in results] == list(expected.values())


def test_detects_inline_license_statements(spark):
    expected = {
        "Released under the MIT License. See LICENSE for details.": ["MIT"],
        "All rights reserved. No part may be reproduced.": [ALL_RIGHTS_RESERVED],
        "The code here is released under the MIT License and kept up by volunteers": [
            "MIT"
        ],
        "Copyright 2031 Ada Sample, distributed under the ISC License": ["ISC"],
        "Enjoy it! Under the MIT License. Patches are welcome.": ["MIT"],
        "It is old. Licensed under the Apache License, Version 1.1. Ask us for more.": [],
    }
    results = as_dicts(scan_licenses(documents(spark, expected)))
    assert [row["licenses"] for row in results] == list(expected.values())


def test_adjacent_statements_produce_no_false_positives(spark):
    statements = [template for template in TEMPLATES if len(template.text) < 100]
    pairs = list(permutations(statements, 2))
    results = as_dicts(
        scan_licenses(documents(spark, (f"{a.text} {b.text}" for a, b in pairs)))
    )
    assert [row["licenses"] for row in results] == [
        sorted({a.license, b.license}) for a, b in pairs
    ]


def test_pruned_search_matches_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(2, 25))) for _ in range(400)]
    templates = [LicenseTemplate(f"T{i:02}", text) for i, text in enumerate(texts[:12])]

    def compute_dice(words: list[str], template_text: str) -> float:
        bigrams = set(pairwise(words))
        template_bigrams = set(pairwise(template_text.split()))
        return (
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
        )

    def find_best_match(text: str) -> tuple:
        passages = [words := text.split()]
        for _, template_text in templates:
            window_size = len(template_text.split())
            windows = (
                words[i : i + window_size] for i in range(len(words) - window_size + 1)
            )
            passages += [
                window
                for window in windows
                if compute_dice(window, template_text) >= 0.6
            ]
        negated_dice, license_id = min(
            (-compute_dice(passage, t.text), t.license)
            for passage in passages
            for t in templates
        )
        return (
            (license_id, pytest.approx(-negated_dice))
            if -negated_dice >= 0.6
            else (None, None)
        )

    results = as_dicts(scan_licenses(documents(spark, texts), templates, min_dice=0.6))
    assert [(row["license"], row["dice"]) for row in results] == list(
        map(find_best_match, texts)
    )


def test_preserves_duplicate_rows_and_extra_columns(spark):
    templates = [LicenseTemplate("X", "free for all")]
    docs_df = make_corpus_df(spark, "documents", [(None, "Free for all!")] * 2)
    first, second = as_dicts(
        scan_licenses(add_conflicting_columns(docs_df, "license", "matches"), templates)
    )
    assert first == second
    assert (first["license"], first["matches"]) == ("X", "matches")
    assert scan_licenses(documents(spark, []), templates).count() == 0
