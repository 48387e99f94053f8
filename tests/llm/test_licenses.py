"""Test license rules on well-known notices, overlap resolution, and base phrase matching against brute force."""

import re
from random import Random

import pytest

from riskloom.llm.license_rules import (
    LICENSE_CONTEXT_PATTERN,
    WORD_GAP_PATTERN,
    RULES,
    Rule,
)
from riskloom.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, documents, count_rows_by

NOTICES = {
    "Licensed under the Apache License, Version 2.0 (the 'License').": ["apache-2.0"],
    "SPDX-License-Identifier: MIT": ["mit"],
    "Dual: BSD-3-Clause OR GPLv2 or later": ["bsd-3-clause", "gpl-2.0-or-later"],
    "the GNU Lesser General Public License, version 2.1": ["gpl", "lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 3 of the License,\n"
    " * or (at your option) any later version.": ["gpl", "gpl-3.0-or-later"],
    "CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa-4.0"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Creative Commons Attribution-NonCommercial 4.0 International": ["cc-by-nc-4.0"],
    "© 2020 Someone. Tous droits réservés.": ["copyright", "reserved"],
    "Er kam mit dem Apache-Hubschrauber; a license to submit.": [],
    "We run the Apache 2 web server.": [],
    "They won in the EPL 2-0.": [],
    "Released under the EPL 2.0. License: Apache-2.0": ["apache-2.0", "epl-2.0"],
    "It is MPL v2 licensed.": ["mpl-2.0"],
}


@pytest.fixture(scope="module")
def scanned_notices(spark):
    return {
        row.text: row
        for row in scan_licenses(documents(spark, enumerate(NOTICES))).collect()
    }


@pytest.mark.parametrize("notice", NOTICES)
def test_notices_get_their_most_specific_labels(scanned_notices, notice):
    row = scanned_notices[notice]
    assert row.labels == NOTICES[notice] and (0 < row.score <= 1) == bool(row.labels)


def test_every_rule_pattern_compiles_and_contains_its_keyword():
    assert len(RULES) > 300 and len(set(RULES)) == len(RULES)
    assert all(
        re.compile(rule.pattern).groups == 0 and rule.keyword in rule.pattern
        for rule in RULES
    )


def generate_matching_text(pattern: str, rng: Random) -> str:
    """Generate text that matches a rule's regex, choosing alternatives and optional parts at random."""

    def expand_group(match: re.Match) -> str:
        group_type, alternatives, optional = match.groups()
        return (
            ""
            if group_type == "!" or (optional and rng.random() < 0.5)
            else rng.choice(alternatives.split("|"))
        )

    text = (
        pattern.replace(LICENSE_CONTEXT_PATTERN, "license ")
        .replace(WORD_GAP_PATTERN, " some words")
        .replace("[0-9]{2}", "24")
    )
    text = re.sub(r"\[(\w+)]", lambda match: rng.choice(match[1]), text)
    text = re.sub(r"([\w ])\?", lambda match: rng.choice([match[1], ""]), text)
    while (
        expanded := re.sub(r"\(\?([:!])([^()]*)\)(\??)", expand_group, text)
    ) != text:
        text = expanded
    return rng.choice(text.split("|"))


def test_every_rule_matches_generated_examples_after_keyword_prefilter(spark):
    rng = Random(1)
    examples = sorted(
        {
            (rule_no, generate_matching_text(rule.pattern, rng))
            for rule_no, rule in enumerate(RULES)
            for _ in range(8)
        }
    )
    unsuppressed_rules = [rule._replace(is_base=True) for rule in RULES]
    scanned_df = scan_licenses(documents(spark, examples), unsuppressed_rules)
    assert [
        row.text
        for row in scanned_df.filter(
            "NOT array_contains(detections.rule_no, doc_id)"
        ).collect()
    ] == []


def test_overlaps_resolve_by_containment_then_priority_then_order(spark):
    rules = [
        Rule("inner", "b", "b", 99),
        Rule("outer", "a", "a b c", 10),
        Rule("weak", "d", "d e", 10),
        Rule("strong", "e", "e f", 20),
        Rule("first", "g", "g h", 30),
        Rule("second", "h", "g h", 30),
        Rule("base", "g", "g", 1, is_base=True),
        Rule("gated", "absent", "a", 100),
    ]
    (row,) = scan_licenses(
        documents(spark, {1: "A-b-c, d e f; g h b"}), rules
    ).collect()
    expected = [
        (0, 2, "outer"),
        (4, 5, "strong"),
        (6, 6, "base"),
        (6, 7, "first"),
        (8, 8, "inner"),
    ]
    assert [
        detection[:3] for detection in row.detections
    ] == expected and row.score == 0.99


def test_base_phrase_positions_match_brute_force(spark):
    rng = Random(3)
    words = [
        "cc",
        "CC BY",
        "by",
        "all RIGHTS",
        "reserved",
        "general_public",
        "license",
        "éall",
        "rİghts",
        "<by>",
    ]
    texts = {
        n: "".join(rng.choice(words) + rng.choice(" \n-_ ") for _ in range(40))
        for n in range(40)
    }
    texts[40] = "All rights reserved. CC BY-SA 4.0 " * 3000
    for doc_id, row in collect_by_id(scan_licenses(documents(spark, texts))).items():
        base_matches = [
            (detection.first_word, detection.label)
            for detection in row.detections
            if detection.is_base
        ]
        assert (row.n_words, base_matches) == brute_force.find_base_phrases(
            texts[doc_id]
        )


def test_handles_edge_case_rows(odd_docs, no_docs, capsys):
    scanned_df = scan_licenses(odd_docs)
    unmatched_df = scanned_df.filter("score = 0 AND size(labels) = 0")
    assert count_rows_by(unmatched_df, "doc_id", "text", "fields") == count_rows_by(
        odd_docs, "doc_id", "text", "fields"
    )
    assert [collect_by_id(scanned_df)[n].n_words for n in (1, 9)] == [0, 60_001]
    scanned_df.explain()
    assert "Python" not in capsys.readouterr().out and scan_licenses(no_docs).isEmpty()
