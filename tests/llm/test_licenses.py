from __future__ import annotations

import itertools
import math
import random

import pytest

from sitecast.llm.license_templates import LICENSE_NOTICES, LICENSE_TITLES, Template
from sitecast.llm.licenses import scan_licenses
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    generate_text,
    add_conflicting_columns,
    words,
)

# Synthetic license notice for these tests.
NOTICE = Template(
    "kind",
    "one two three four five six seven eight nine ten eleven twelve",
    ("five six", "eleven"),
)


def places(scanned_df) -> list[list[tuple]]:
    return [
        [(match.word, match.label) for match in row.licenses]
        for row in scanned_df.collect()
    ]


def test_detects_every_notice_from_its_template_text(spark):
    rng = random.Random(11)
    texts = [
        f"{generate_text(rng, 30)}{notice.text.upper()}. {generate_text(rng, 30)}"
        for notice in LICENSE_NOTICES
    ]
    for notice, row in zip(
        LICENSE_NOTICES,
        scan_licenses(make_numbered_documents(spark, texts), LICENSE_NOTICES).collect(),
    ):
        assert [(match.label, match.score) for match in row.licenses] == [
            (notice.label, 1.0)
        ]


def test_tolerates_edits_except_in_key_phrases(spark):
    edits = [("two", "2"), ("eight", "eight and a"), ("one two ", ""), ("eight ", "")]
    edits += [
        ("five six", "five or six"),
        ("eleven", "11"),
        ("eight", "eight a b c d e"),
        ("one two three four", ""),
    ]
    texts = [NOTICE.text.replace(*edit) for edit in edits] + [
        " ".join(reversed(NOTICE.text.split()))
    ]
    scanned_df = scan_licenses(make_numbered_documents(spark, texts), [NOTICE])
    assert places(scanned_df) == [
        [(4, "kind")],
        [(4, "kind")],
        [(2, "kind")],
        [(4, "kind")],
        [],
        [],
        [],
        [],
        [],
    ]
    assert 0.85 < scanned_df.first().licenses[0].score < 0.95


def brute_force_matches(texts: list[list[str]], slack: int) -> set[tuple]:
    """Return (doc ID, word offset, score) for every matching alignment of the notice, allowing shifts of up to `slack` words."""
    notice, matches = NOTICE.text.split(), set()
    weights = [
        1 + math.log((1 + len(texts)) / (1 + sum(word in text for text in texts)))
        for word in notice
    ]
    for doc_id, text in enumerate(texts):
        for start in range(-len(notice), len(text)):

            def find_positions(offset: int, length: int = 1) -> list[int]:
                candidates = (
                    start + offset + shift
                    for shift in sorted(range(-slack, slack + 1), key=abs)
                )
                return [
                    pos
                    for pos in candidates
                    if pos >= 0
                    and text[pos : pos + length] == notice[offset : offset + length]
                ]

            score = sum(
                weight
                for offset, weight in enumerate(weights)
                if find_positions(offset)
            ) / sum(weights)
            if score >= 0.75 and find_positions(4, 2) and find_positions(10):
                matches.add((doc_id, find_positions(4, 2)[0], round(score, 9)))
    return matches


@pytest.mark.parametrize("slack", [0, 2])
def test_fuzzy_matches_and_scores_agree_with_brute_force(spark, slack):
    rng = random.Random(14)
    notice = NOTICE.text.split()

    def apply_random_edit(word: str) -> list[str]:
        return rng.choices(
            [[word], [], ["other"], [word, rng.choice(notice[:3])]], [30, 1, 3, 1]
        )[0]

    texts = [
        [
            token
            for word in notice * rng.randint(0, 2)
            for token in apply_random_edit(word)
        ]
        for _ in range(300)
    ]
    scanned_rows = scan_licenses(
        make_numbered_documents(spark, list(map(" ".join, texts))),
        [NOTICE],
        slack=slack,
    ).collect()
    actual = {
        (row.doc_id, match.word, round(match.score, 9))
        for row in scanned_rows
        for match in row.licenses
    }
    assert len({score for *_, score in actual}) > 10 and actual <= brute_force_matches(
        texts, slack
    )
    # The index aligns a template on one of its rare words, which may itself be shifted by half the slack.
    assert {match[:2] for match in brute_force_matches(texts, slack // 2)} <= {
        match[:2] for match in actual
    }


def test_weights_rare_words_higher_than_common_words(spark):
    texts = [
        NOTICE.text.replace("two", ""),
        NOTICE.text.replace("three", ""),
        *["two"] * 50,
    ]
    without_common, without_rare = scan_licenses(
        make_numbered_documents(spark, texts), [NOTICE]
    ).take(2)
    assert without_common.licenses[0].score > without_rare.licenses[0].score


def test_finds_all_occurrences_of_exact_phrases(spark):
    rng = random.Random(12)
    phrases = [["a", "a"], ["a", "b", "a"], ["c"]]
    texts = [rng.choices("aabc", k=rng.randint(0, 30)) for _ in range(200)]
    templates = {
        Template(" ".join(phrase), " ".join(phrase)): phrase for phrase in phrases
    }
    scanned_df = scan_licenses(
        make_numbered_documents(spark, list(map(" ".join, texts))), list(templates)
    )
    for text, actual in zip(texts, places(scanned_df), strict=True):
        candidates = itertools.product(range(len(text)), templates.items())
        assert actual == [
            (pos, template.label)
            for pos, (template, phrase) in candidates
            if text[pos:][: len(phrase)] == phrase
        ]


def test_detects_licenses_from_spdx_tags(spark):
    tags = ["GPL-2.0-only", "LGPL-2.1+", "BSD-3-Clause", "GPL-9.9"]
    scanned_df = scan_licenses(
        make_numbered_documents(
            spark, [f"// SPDX-License-Identifier: {tag}\nint x;" for tag in tags]
        )
    )
    assert places(scanned_df) == [
        [(0, "gpl-2.0")],
        [(0, "lgpl-2.1")],
        [(0, "bsd-3-clause")],
        [],
    ]


def test_matches_all_spdx_expression_identifiers_only_after_tag(spark):
    cases = {
        "MIT OR GPL-3.0": ["mit", "gpl-3.0"],
        "((GPL-2.0-or-later WITH Linux-syscall-note) AND ISC)": [
            "gpl-2.0",
            "linux-syscall-note",
            "isc",
        ],
        "Zlib\nWritten at Harvard and MIT or ISC": ["zlib"],
        "ISC": ["isc"],
    }
    texts = [
        *(f"SPDX-License-Identifier: {expression}" for expression in cases),
        "or MIT",
        "CC BY and MIT",
    ]
    labels = [
        [label for _, label in matches]
        for matches in places(
            scan_licenses(make_numbered_documents(spark, texts).coalesce(1))
        )
    ]
    assert labels == [*cases.values(), [], ["cc-by"]]


def test_detects_license_files_by_title(spark):
    texts = [
        "\n      ".join(title.text.upper().split()) + "\n\n Preamble"
        for title in LICENSE_TITLES
    ]
    for title, matches in zip(
        LICENSE_TITLES,
        places(scan_licenses(make_numbered_documents(spark, texts))),
        strict=True,
    ):
        assert {label for _, label in matches} - {"gpl", "apache"} == {title.label}


def test_supports_hundreds_of_full_text_templates(spark):
    # The license texts are synthetic.
    rng = random.Random(13)
    license_tokens = [
        [f"licence{n}", *words(rng, 5000 if n == 7 else 40)] for n in range(300)
    ]
    templates = [
        Template(tokens[0], " ".join(tokens), (tokens[0],)) for tokens in license_tokens
    ]
    edited = [
        "changed" if pos % 50 == 49 else word
        for pos, word in enumerate(license_tokens[7])
    ]
    texts = [
        edited,
        license_tokens[7][:2000],
        ["licence7"] * 3000,
        license_tokens[299] + license_tokens[0],
    ]
    scanned_df = scan_licenses(
        make_numbered_documents(spark, list(map(" ".join, texts))), templates
    )
    assert places(scanned_df) == [
        [(0, "licence7")],
        [],
        [],
        [(0, "licence299"), (41, "licence0")],
    ]


def test_handles_edge_case_rows(spark):
    long_text = "la " * 300_000 + "MIT License"
    texts = [
        None,
        "",
        "the MIT",
        "license",
        "mit licenseé",
        "MİT license",
        "cc_by",
        "cc_by",
        long_text,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]).coalesce(1),
        "licenses",
        "word",
    )
    scanned_df = scan_licenses(docs_df)
    assert [row.n_words for row in scanned_df.collect()] == [
        0,
        0,
        2,
        1,
        2,
        2,
        2,
        2,
        300_002,
    ]
    assert places(scanned_df) == [[]] * 6 + [[(0, "cc-by")]] * 2 + [[(300_000, "mit")]]


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="stray"):
        scan_licenses(
            make_numbered_documents(spark, []),
            [Template("stray", "one two", ("two one",))],
        )
