import random
import re
from collections import Counter

import pytest
import regex

from hearthroll.llm.license_rules import Priority, Rule, default_rules
from hearthroll.llm.licenses import scan_licenses
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
    split_on_whitespace_and_punctuation,
    make_random_text,
)

NOTICES = {
    "Released under the MIT License.": ("mit",),
    "Licensed under the Apache Licence, Version 2.0": ("apache-2",),
    "CC BY-NC-SA 4.0": ("cc-by-nc-sa",),
    "https://creativecommons.org/licenses/by/4.0/": ("cc-by",),
    "the GNU Lesser General Public License, version 2.1": ("lgpl-2.1",),
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version.": ("gpl-2-or-later",),
    "// SPDX-License-Identifier: GPL-3.0-or-later": ("gpl-3-or-later",),
    "Dual: GPLv3 or the new BSD license": ("bsd-3-clause", "gpl-3"),
    "Copyright (c) 2020 Someone. All rights reserved.": (
        "all-rights-reserved",
        "copyright",
    ),
    "This is not licensed under the GPL. It uses the ISC license.": ("isc",),
    "It is compatible with the Apache License 2.0": (),
    "She studied at MIT and has a driving license": (),
    "Arsenal lead the EPL 2 points clear": (),
    "Install Apache 2 on Ubuntu": (),
    "License: MPL 2.0 or Apache-2.0": ("apache-2", "mpl-2"),
    "An EPL 2.0 open source licence": ("epl-2",),
    "SPDX-License-Identifier: GPL-2.0-only OR MIT": ("gpl-2", "mit"),
    "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) AND (ISC OR Zlib)": (
        "gpl-2-or-later",
        "isc",
        "zlib",
    ),
    "Code: GPLv3+, library: LGPL-2.1+": ("gpl-3-or-later", "lgpl-2.1-or-later"),
    "This isn't licensed under the MIT license, and wasn’t released under the GPL": (),
    "under the MİT license, émit license": (),
}


def reference_license_detections(text: str | None, rules: list[Rule]) -> tuple:
    """Return all detections, skipping the keyword prefilter and checking suppression pairwise."""
    text = re.sub(
        r"(?i)(gpl[- ]?v?\d(?:\.\d)?)\+(?![0-9a-z]|[^\x00-\x7f])", r"\1plus", text or ""
    )
    normalized = (
        " "
        + b"".join(
            word + b" " for word in split_on_whitespace_and_punctuation(text)
        ).decode()
    )
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in regex.finditer(rule.regex, normalized, regex.ASCII)
    ]

    def suppresses(outer: tuple, inner: tuple) -> bool:
        priority_diff = rules[outer[2]].priority - rules[inner[2]].priority
        is_contained = outer[0] <= inner[0] and inner[1] <= outer[1]
        return (
            is_contained
            and priority_diff >= 0
            and (priority_diff > 0 or outer[:2] != inner[:2] or outer[2] < inner[2])
        )

    return tuple(
        (
            *detection,
            rules[detection[2]].label,
            any(suppresses(other, detection) for other in detections),
        )
        for detection in sorted(detections)
    )


def test_reports_most_specific_license(spark):
    result_df = scan_licenses(make_documents_df(spark, list(enumerate(NOTICES))))
    expected = [
        (doc_id, labels, bool(labels)) for doc_id, labels in enumerate(NOTICES.values())
    ]
    assert collect_multiset(result_df, "doc_id", "labels", "score > 0") == Counter(
        expected
    )


def test_detections_match_brute_force_scan(spark):
    rng, rules = random.Random(4), default_rules()
    fragments = [*NOTICES, make_random_text(1, 7), "\n", "—", "!!"]
    rows = make_edge_case_documents() + [
        (i, " ".join(rng.choices(fragments, k=i))) for i in range(30)
    ]
    expected = [
        (
            doc_id,
            len(split_on_whitespace_and_punctuation(text)),
            reference_license_detections(text, rules),
        )
        for doc_id, text in rows
    ]
    assert collect_multiset(
        scan_licenses(make_documents_df(spark, rows)), "doc_id", "n_words", "detections"
    ) == Counter(expected)


def test_all_rules_compile_and_scan_scales_to_many_matches(spark):
    rules = default_rules()
    keywords = " x ".join(keyword for rule in rules for keyword in rule.keywords)
    result_df = scan_licenses(
        make_documents_df(spark, [(1, keywords), (2, "CC BY-NC " * 20_000)])
    )
    assert len(rules) > 300
    counts = dict(result_df.selectExpr("doc_id", "size(detections)").collect())
    assert counts == {1: len(reference_license_detections(keywords, rules)), 2: 40_000}


def test_empty_input_returns_no_rows_and_rule_requires_keyword(spark):
    assert (
        scan_licenses(
            make_documents_df(spark, []),
            [Rule("own", Priority.NAME, "our <own> terms")],
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        Rule("own", Priority.NAME, "our <own>s terms")
