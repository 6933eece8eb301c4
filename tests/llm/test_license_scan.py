from __future__ import annotations

import re

from recordflow.llm import license_scan as scan

# Made-up notices among odd characters, in odd places and repeated.
TEXTS = [
    None,
    "",
    "no notice here",
    "GNU General Public License, version 2 or later",
    "Licensed under the Apache License, Version 2.0. CC-BY cc by CC  by",
    "mit license MIT_License mitlicense mit\nlicense",
    "GNU Lesser General Public License v2.1 only",
    "ümit license é cc by-nc 4.0 " * 30,
    "die Firma mit Sitz",
    "Creative Commons Attribution-ShareAlike 4.0 International",
    "\x00cc\x7fby K cc by",
]


def by_hand(text):
    w = re.findall(scan.WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for p, label in scan.BASE.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    places = [i for i, _ in at]
    return len(w), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))


def test_base_phrases_equal_a_search_by_hand(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in scan.license_report(spark, str(tmp_path)).collect()}
    for i, t in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == by_hand(t), t
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_the_most_specific_rule_wins(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: [n.label for n in r.licenses.found] for r in scan.scan_licenses(docs).collect()}
    assert found[3] == ["gpl-2.0-or-later"] and found[6] == ["lgpl-2.1-only"]
    assert found[9] == ["cc-by-sa-4.0"] and set(found[7]) == {"cc-by-nc-4.0"}
    assert found[2] == found[8] == found[0] == []
    assert len(scan.rules()) > 200


def test_short_names_and_identifiers(spark):
    expected = {  # made-up notices
        "GPLv3": ["gpl-3.0"],
        "under GNU GPLv2 or later": ["gpl-2.0-or-later"],
        "LGPL-2.1": ["lgpl-2.1"],
        "(Apache-2.0)": ["apache-2.0"],
        "Apache 2.0": ["apache-2.0"],
        "MPL-2.0": ["mpl-2.0"],
        "BSD-3-Clause": ["bsd-3-clause"],
        "released under the AGPL": ["agpl"],
        "SPDX-License-Identifier: Apache-2.0": ["apache-2.0", "spdx"],
        "SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0-only", "spdx"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "SPDX-License-Identifier: PHP-3.01": ["php-3.01"],
        "a simple example 2, an apache helicopter, PHP 3.0 and Apache 2.4": [],
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r.text: sorted(n.label for n in r.licenses.found) for r in scan.scan_licenses(docs).collect()}
    assert found == expected


def test_long_text_full_of_notices(spark):
    text = "Apache License 2.0 or GNU General Public License, version 2 or later; " * 3_000
    row = scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().licenses
    assert row.n_words == 13 * 3_000 and len(row.base) == 6_000
    assert [(f.label, f.first, f.last) for f in row.found[-2:]] == [
        ("apache-2.0", row.n_words - 13, row.n_words - 9),
        ("gpl-2.0-or-later", row.n_words - 8, row.n_words),
    ]
    assert len(row.found) == 6_000
