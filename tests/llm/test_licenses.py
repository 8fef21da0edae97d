"""Test license scanning on a synthetic file tree, and its cosine similarities against a pure-Python reference."""

import math
import random
import re
from collections import Counter

import pytest

from hashmark.llm.license_texts import APACHE_HEADER, ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from hashmark.llm.licenses import UNRECOGNISED, scan_licenses
from hashmark.session import create_small_dataframe
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns


def files(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, path string, text string")
    ).coalesce(2)


def test_detects_notices_license_files_and_inherited_licenses(spark):
    filler = generate_text(random.Random(1), 30_000)
    header_comment = "".join(f"# {line}\n" for line in APACHE_HEADER.splitlines())
    cases = [
        (1, "a/LICENSE", f"Copyright 2020 Nobody\n\n{LICENSE_TEXTS['MIT']}", "MIT", 1),
        (2, "a/main.py", "print(1)", "MIT", 1),
        (3, "/a/./deep//er/x.py", None, "MIT", 1),
        (
            4,
            "a/lib/Copying.txt",
            f"All rights reserved.\n{LICENSE_TEXTS['BSD-3-Clause']}",
            "BSD-3-Clause",
            4,
        ),
        (5, "a/lib/sub/y.py", "", "BSD-3-Clause", 4),
        (6, "a/lib/z.py", f"{header_comment}{filler}", "Apache-2.0", 6),
        (7, "a/library/w.py", "# a comment\n" * 20_000, "MIT", 1),
        (8, "a/vendor/LICENCE", "Ask us first.", UNRECOGNISED, 8),
        (9, "a/vendor/v.py", "pass", UNRECOGNISED, 8),
        (
            10,
            "b/notes.txt",
            f"{filler}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            10,
        ),
        (
            11,
            "b/other.txt",
            "The licence of the bar was revoked under the new law.",
            None,
            None,
        ),
        (12, None, "All rights reserved.", ALL_RIGHTS_RESERVED, 12),
        (13, None, None, None, None),
        (14, "c/LICENSE-MIT", "SPDX-License-Identifier: MIT", "MIT", 14),
        (15, "c/LICENSE-ISC", "SPDX-License-Identifier: ISC", "ISC", 15),
        (16, "c/dual.py", "pass", "ISC", 15),
    ]
    rows = [case[:3] for case in cases]
    actual = collect_by_id(
        scan_licenses(
            files(spark, [*rows, *rows[:2], (None, "LICENSE", LICENSE_TEXTS["MIT"])])
        )
    )
    assert {
        doc_id: (row.license, row.license_doc_id) for doc_id, row in actual.items()
    } == {case[0]: case[3:] for case in cases}
    assert [actual[doc_id].inherited for doc_id in (1, 2, 11)] == [False, True, None]


def test_finds_all_matches_above_cosine_threshold(spark):
    rng = random.Random(2)
    terms = [letter * 2 for letter in "abcdefghijkl"]

    def generate_line():
        return " ".join(rng.choices(terms, range(1, 13), k=rng.randrange(2, 7)))

    templates = [(f"L{n}", generate_line()) for n in range(3)]
    texts = [f"{generate_line()}\n{generate_line()}" for _ in range(300)]
    doc_frequencies = Counter(term for text in texts for term in set(text.split()))

    def compute_normalized_tfidf(text):
        counts = Counter(text.split()).items()
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(301 / (1 + doc_frequencies[term])))
            for term, n in counts
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    actual = collect_by_id(
        scan_licenses(
            files(spark, [(doc_id, "x", text) for doc_id, text in enumerate(texts)]),
            templates,
            0.7,
        )
    )
    for doc_id, text in enumerate(texts):
        pairs = [
            (compute_normalized_tfidf(part), compute_normalized_tfidf(template))
            for part in [text, *text.split("\n")]
            for _, template in templates
        ]
        max_similarity = max(
            sum(left[term] * right[term] for term in terms) for left, right in pairs
        )
        assert actual[doc_id].similarity == (
            pytest.approx(max_similarity) if max_similarity >= 0.7 else None
        )
    assert 20 < sum(row.license is not None for row in actual.values()) < 280


def test_root_license_applies_to_all_files(spark, capsys):
    scanned_df = scan_licenses(
        files(
            spark,
            [(1, "LICENSE.md", "Released under the MIT License."), (2, "x/y", "z")],
        )
    )
    assert [row.license for row in scanned_df.collect()] == ["MIT", "MIT"]
    scanned_df.explain()
    assert not re.search("Python|Arrow|Pandas|Cartesian", capsys.readouterr().out)


def test_empty_input(spark):
    assert scan_licenses(files(spark, [])).collect() == []
