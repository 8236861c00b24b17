"""Tests for patience alignment and license scanning: verbatim, edited and repeated notices, and false positives."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from fundlake.llm.license_templates import TEMPLATES, Template
from fundlake.llm.licenses import scan_licenses
from fundlake.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import documents, sort_records, generate_text, with_edge_case_rows


def render_template(template):
    return template.text.replace("[", "").replace("]", "")


def run_license_scan(spark, texts, **options):
    return sorted(
        scan_licenses(documents(spark, enumerate(texts)), **options).collect()
    )


@given(st.permutations(range(7)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence) and tuple(subsequence) in combinations(
        values, len(subsequence)
    )
    assert all(
        list(longer) != sorted(longer)
        for longer in combinations(values, len(subsequence) + 1)
    )


@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_matches_equal_words_in_order(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(left, left)) == len(left)


def test_aligns_common_words_between_anchors():
    pairs = align("the cat the dog".split(), "the end the cat and the dog".split())
    assert pairs[1:] == [(1, 3), (2, 5), (3, 6)] and len(pairs) == 4


def test_detects_every_template_embedded_in_text(spark):
    texts = [
        f"é {generate_text(20, seed)}\n{render_template(template)}\n{generate_text(20, -seed)}"
        for seed, template in enumerate(TEMPLATES)
    ]
    for row, text, template in zip(
        run_license_scan(spark, texts), texts, TEMPLATES, strict=True
    ):
        (notice,) = row.notices
        assert (row.license, row.category, row.coverage) == (
            template.license,
            template.category,
            1.0,
        )
        assert text[notice.start : notice.end] == render_template(template).rstrip(".")


def test_edited_conflicting_and_false_positive_notices(spark):
    mit_text = max(
        (
            render_template(template)
            for template in TEMPLATES
            if template.license == "MIT"
        ),
        key=len,
    )
    expected = {
        mit_text.replace("any person", "anybody at Acme Ltd")
        .replace("merge, ", "")
        .upper(): ("MIT", 1),
        "Released under the MIT License.": ("MIT", 1),
        "Licensed under CC BY-NC 4.0. " * 3: ("CC-BY-NC-4.0", 3),
        "All rights reserved. Licensed under the MIT License.": ("MIT", 2),
        "Licensed under the MIT License. Parts are licensed under the GPLv3.": (
            "GPL-3.0",
            2,
        ),
        "Licensed under the ISC License. Also licensed under the MIT License.": (
            "ISC",
            2,
        ),
        "Licensed under the GNU General Public License, version 9.": (None, 0),
        " ".join(reversed(mit_text.split())): (None, 0),
        f" {generate_text(9, 1)} ".join("Licensed under the MIT License".split()): (
            None,
            0,
        ),
        "All rights": (None, 0),
        "reserved seats": (None, 0),
    }
    assert [
        (row.license, len(row.notices)) for row in run_license_scan(spark, expected)
    ] == list(expected.values())


def test_real_world_notices_and_spdx_tags(spark):
    cc_notice = "This work is licensed under a Creative Commons Attribution-NonCommercial-{} 4.0 International License."
    spdx_tag = "// SPDX-License-Identifier: {}\nint main;"
    expected = {
        cc_notice.format("ShareAlike"): "CC-BY-NC-SA-4.0",
        cc_notice.format("NoDerivatives"): "CC-BY-NC-ND-4.0",
        "Photo: CC BY-SA 3.0": "CC-BY-SA-3.0",
        "(CC BY-NC 3.0)": "CC-BY-NC-3.0",
        "License: MIT": "MIT",
        '{"license": "Apache-2.0"}': "Apache-2.0",
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": "GPL-3.0",
        "“All rights reserved”": "LicenseRef-Proprietary",
        "All\u00a0rights reserved": "LicenseRef-Proprietary",
        spdx_tag.format("MIT AND GPL-3.0"): "GPL-3.0",
        spdx_tag.format("MIT-0"): "MIT-0",
        spdx_tag.format("GPL-2.0-or-later WITH Linux-syscall-note OR MIT"): "MIT",
        spdx_tag.format("(MIT OR CC-BY-NC-4.0) AND LGPL-2.1+"): "LGPL-2.1",
        spdx_tag.format("MIT AND EPL-2.0"): "EPL-2.0",
        "She studied under the MIT professor; license fees rose.": None,
        "They lost the license. MIT appealed. Driving license: suspended": None,
    }
    assert [row.license for row in run_license_scan(spark, expected)] == list(
        expected.values()
    )


def reference_license_scan(words, templates):
    """Align every template at every word position and return the matched licenses in text order."""
    matches = []
    for template in templates:
        parts = [
            re.findall("[a-z0-9]+", part)
            for part in re.split(r"[\[\]]", template.text.lower())
        ]
        template_words, part_ends = sum(parts, []), [
            sum(map(len, parts[: i + 1])) for i in range(len(parts))
        ]
        for start in (i for i, word in enumerate(words) if word in template_words):
            alignment = dict(
                align(
                    template_words,
                    words[start : start - (-3 * len(template_words) // 2)],
                )
            )
            required_phrases = (
                [alignment.get(position) for position in range(*part_ends[i : i + 2])]
                for i in range(0, len(part_ends) - 1, 2)
            )
            span = alignment[max(alignment)] - alignment[min(alignment)]
            coverage = len(alignment) / (
                len(template_words) + max(span - max(alignment) + min(alignment), 0)
            )
            if coverage >= 0.75 and all(
                None not in positions
                and positions[-1] - positions[0] == len(positions) - 1
                for positions in required_phrases
            ):
                matches.append(
                    (
                        -len(alignment),
                        -coverage,
                        span,
                        start + alignment[min(alignment)],
                        template.license,
                    )
                )
    covered_positions, selected = set(), []
    for *_, span, match_start, license_id in sorted(
        matches, key=lambda match: match[:3]
    ):
        if covered_positions.isdisjoint(range(match_start, match_start + span + 1)):
            covered_positions.update(range(match_start, match_start + span + 1))
            selected.append((match_start, license_id))
    return [license_id for _, license_id in sorted(selected)]


def test_scan_matches_brute_force_reference(spark):
    rng = random.Random(1)

    def make_noisy_notice():
        words = re.findall(
            "[a-z0-9]+", rng.choice(TEMPLATES[:25] + TEMPLATES[-30:]).text.lower()
        )
        return [
            token
            for word in words
            for token in rng.choices([[word], [], ["x"], [word, "the"]], [20, 1, 1, 1])[
                0
            ]
        ]

    texts = [
        make_noisy_notice() + ["x"] * rng.choice([0, 200]) + make_noisy_notice()
        for _ in range(30)
    ]
    actual = [
        [notice.license for notice in row.notices]
        for row in run_license_scan(spark, map(" ".join, texts))
    ]
    assert (
        actual == [reference_license_scan(words, TEMPLATES) for words in texts]
        and 20 < len(sum(actual, [])) < 60
    )


def test_custom_template(spark):
    custom_templates = [Template("House", "permissive", "one two three four five")]
    actual = run_license_scan(
        spark,
        ["one two x four five", "one two three"],
        templates=custom_templates,
        min_coverage=0.8,
    )
    assert [(row.license, row.coverage) for row in actual] == [
        ("House", 0.8),
        (None, 0.0),
    ]


def test_edge_case_rows_and_empty_input(spark):
    records = with_edge_case_rows([f"{generate_text(30_000, 1)} All rights reserved"])
    actual = (
        scan_licenses(documents(spark, records)).select("doc_id", "category").collect()
    )
    assert sort_records(actual) == sort_records(
        (doc_id, "proprietary" if doc_id == 0 else None) for doc_id, _ in records
    )
    assert run_license_scan(spark, []) == []
