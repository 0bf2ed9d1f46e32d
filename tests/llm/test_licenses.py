import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tiercast.llm.license_rules import HINT, NAME, PLAIN_NAMES, QUOTE, RULES, Rule
from tiercast.llm.licenses import LicenseScanner, scan_licenses
from tiercast.llm.queries import license_report

SCANNER = LicenseScanner()
LICENSE_CASES = {
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "under the terms of the GNU General Public License as published by\n"
    " * the Free Software Foundation; either version 2"
    " of the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License, version 3": ["agpl-3.0"],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2.0",
        "llvm-exception",
    ],
    "see http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc/4.0/": ["cc-by-nc"],
    "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa"],
    "Dual: MIT License or the BSD 3-Clause License.": ["bsd-3-clause", "mit"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": [
        "mit"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Mozilla Public License, v. 2.0": ["mpl-2.0"],
    "Copyright (c) 2021. Alle Rechte vorbehalten.": [
        "all-rights-reserved",
        "copyright",
    ],
    "This file is not licensed under the MIT License.": [],
    "Our terms are GPL-compatible, and the photo is not in the public domain.": [],
    "Er kam mit dem Apache helicopter and a fishing license; submit licenses here.": [],
}


@pytest.mark.parametrize(("text", "labels"), LICENSE_CASES.items())
def test_scanner_returns_most_specific_license(text, labels):
    (result,) = SCANNER(pa.array([f"Some words. {text}\nMore."])).to_pylist()
    assert result["licenses"] == labels and (result["license_score"] > 0) == bool(
        labels
    )


def test_overlaps_are_resolved_by_priority_and_containment():
    rules = [
        Rule("inner", NAME, "b", "b c"),
        Rule("outer", NAME, "a", "a b c"),
        Rule("weak", HINT, "c", "c d e f g"),
        Rule("free", HINT, "g", "g h"),
        Rule("strong", QUOTE, "x", "x a"),
    ]
    results = LicenseScanner(rules)(
        pa.array(["a b c d e f g h", "x a b c"])
    ).to_pylist()
    assert [row["licenses"] for row in results] == [
        ["free", "outer"],
        ["inner", "strong"],
    ]
    assert [
        (hit["start"], hit["end"], hit["suppressed"])
        for hit in results[1]["detections"]
    ] == [(0, 2, False), (1, 4, True), (2, 4, False)]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@pytest.mark.parametrize("first", range(0, len(RULES), 20))
@given(data=st.data())
def test_keyword_filter_has_no_false_negatives(first, data):
    for rule_index, rule in list(enumerate(RULES))[first : first + 20]:
        example = data.draw(
            st.from_regex(rule.pattern.replace(r"\S+", "word"), fullmatch=True)
        )
        (result,) = SCANNER(pa.array([example])).to_pylist()
        assert rule_index in [hit["rule"] for hit in result["detections"]], rule


def test_rule_patterns_are_unique_and_exceed_minimum_count():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250


def test_scan_preserves_input_columns_for_edge_cases(odd_docs, no_docs):
    rows = scan_licenses(odd_docs).collect()
    assert (
        Counter(row[:5] for row in rows) == Counter(corpus.EDGE_CASE_ROWS)
        and scan_licenses(no_docs).count() == 0
    )
    assert all(
        row.n_words == len(corpus.plain_words(row.text)) and row.fields == "mine"
        for row in rows
    )
    assert [row.licenses for row in rows if row.licenses] == [
        ["cc-by-nc", "gpl-3.0", "mit"]
    ]


def test_report_counts_every_literal_license_name(spark, corpus_dir, sample_root):
    for sf_dir in (corpus_dir, str(sample_root / "sf0.01")):
        texts = dict(
            spark.read.parquet(f"{sf_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect()
        )
        for row in license_report(spark, sf_dir).collect():
            normalized_text = f" {' '.join(corpus.plain_words(texts[row.doc_id]))} "
            matches = [
                (normalized_text.count(" ", 0, match.start()), rule.label)
                for rule in PLAIN_NAMES
                for match in re.finditer(f"(?= {rule.pattern} )", normalized_text)
            ]
            starts = [start for start, _ in matches]
            labels = sorted({label for _, label in matches})
            assert row[2:6] == (
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                ",".join(labels),
            )
            assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
