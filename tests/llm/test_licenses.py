"""Test license scanning against a brute-force comparison of all text units and templates."""

import re
from itertools import pairwise

import pytest

from clickloom.llm.license_templates import TEMPLATES
from clickloom.llm.licenses import scan_licenses, tokenize_template
from tests.llm.corpus import replace_random_words, generate_text
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


def find_best_match(text, threshold):
    text_units = {
        text,
        *text.split("\n\n"),
        *text.split("\n"),
        *re.split(r"\n|(?<=[.!?])\s", text),
    }
    scores = []
    for unit_bigrams in (set(pairwise(tokenize_template(unit))) for unit in text_units):
        for i, (name, template_text) in enumerate(TEMPLATES):
            template_bigrams = set(pairwise(tokenize_template(template_text)))
            scores.append(
                (
                    2
                    * len(unit_bigrams & template_bigrams)
                    / (len(unit_bigrams) + len(template_bigrams)),
                    -i,
                    name,
                )
            )
    dice, _, name = max(scores)
    return (name, dice) if dice >= threshold else (None, None)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_pruned_scan_matches_brute_force(documents, threshold):
    texts = [
        f"{generate_text(i, 20)}.\n\n{replace_random_words(template_text, i, num_edits)}\n\n{generate_text(num_edits, 9)}"
        for i, (_, template_text) in enumerate(TEMPLATES[::3])
        for num_edits in (0, 1, len(template_text.split()) // 8)
    ]
    licenses_df = scan_licenses(documents(enumerate(texts)), threshold=threshold)
    expected = [
        (doc_id, *find_best_match(text, threshold)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        collect_sorted_rows(licenses_df, "doc_id", "license", "dice"), expected
    )


def test_detects_notices_and_handles_edge_cases(documents):
    rows = [
        (1, "RELEASED under the MIT Licence!\nAll rights reserved."),
        (
            2,
            f"{generate_text(2, 100_000)}. Licensed under CC BY-NC 4.0. https://example.org/a/b",
        ),
        *[(3, "Licensed under the Apache License, Version 2.0.")] * 2,
        (3, "nothing"),
        (4, None),
        (5, ""),
        (6, "reserved"),
        (7, "She was licensed to drive under the old rules."),
        (8, "ALL https://example.org/x RIGHTS—RESERVED"),
        (9, "Licenced under the MIT licence"),
        (None, "All rights reserved"),
    ]
    licenses_df = scan_licenses(documents(rows))
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert collect_sorted_rows(licenses_df) == [
        (None, all_rights_reserved, 1.0, [all_rights_reserved]),
        (1, "MIT", 1.0, [all_rights_reserved, "MIT"]),
        (2, "CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0"]),
        (3, "Apache-2.0", 1.0, ["Apache-2.0"]),
        *((doc_id, None, None, []) for doc_id in (4, 5, 6, 7)),
        (8, all_rights_reserved, 1.0, [all_rights_reserved]),
        (9, "MIT", 1.0, ["MIT"]),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(licenses_df)
    )


def test_breaks_ties_by_template_order(documents):
    templates = [("second", "one two three"), ("first", "One, two, three.")]
    licenses_df = scan_licenses(documents([(1, "one two three")]), templates)
    assert collect_sorted_rows(licenses_df, "licenses") == [(["second"],)]


def test_handles_empty_input_or_template_list(documents):
    assert scan_licenses(documents([])).isEmpty()
    assert collect_sorted_rows(scan_licenses(documents([(1, "text")]), [])) == [
        (1, None, None, [])
    ]
