import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import concat, lit

from chaintape.llm import licenses
from chaintape.llm.license_notices import NOTICES
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.license_texts import EXCERPTS, NEAR_MISSES
from tests.llm.samples import documents, prose


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def best_containment(text: str, template: str) -> float:
    shingles, template_shingles = (
        list(pairwise(split_words(part))) for part in (text, template)
    )
    windows = (
        shingles[i : i + len(template_shingles) * 5 // 4] for i in range(len(shingles))
    )
    return max(
        len(set(template_shingles).intersection(window)) for window in windows
    ) / len(set(template_shingles))


def test_detects_each_notice_at_every_offset_without_matching_related_licenses(spark):
    cases = [
        (*notice, offset) for notice in NOTICES for offset in range(licenses.STRIDE + 1)
    ]
    texts = [
        f"{prose(1, n)}\n{template.upper()} {prose(2, n % 2 * 9)}"
        for _, template, n in cases
    ]
    expected = [
        (doc_id, name, 1.0, offset, offset + len(split_words(template)))
        for doc_id, (name, template, offset) in enumerate(cases)
    ]
    assert to_sorted_rows(licenses.scan_licenses(documents(spark, texts))) == expected


def test_headers_and_license_texts_match_only_their_own_license(spark):
    texts = [*(text for _, text in EXCERPTS), *NEAR_MISSES]
    docs = documents(spark, [f"{prose(1)}\n{text}\n{prose(2)}" for text in texts])
    expected = [(doc_id, name) for doc_id, (name, _) in enumerate(EXCERPTS)]
    assert to_sorted_rows(licenses.scan_licenses(docs), "doc_id", "license") == expected


def test_detects_single_and_consecutive_spdx_tags(spark):
    names = [
        "MIT",
        "Unlicense",
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "MPL-2.0",
    ]
    names += ["CC0-1.0", "CC-BY-4.0", "CC-BY-NC-SA-4.0", "GPL-2.0", "LGPL-2.1"]
    tags = {name: name for name in names}
    tags |= {
        "GPL-3.0-or-later": "GPL-3.0",
        "AGPL-3.0-only": "AGPL-3.0",
        "LGPL-3.0+": "LGPL-3.0",
    }
    cases = [*product(tags), *product(tags, tags)]
    texts = [
        "".join(f"// SPDX-License-Identifier: {tag}\n" for tag in case)
        for case in cases
    ]
    expected = [
        (doc_id, tags[tag]) for doc_id, case in enumerate(cases) for tag in case
    ]
    matches_df = licenses.scan_licenses(documents(spark, texts))
    assert_same_rows(matches_df.select("doc_id", "license"), expected)


def test_fuzzy_matches_agree_with_brute_force_sliding_window(spark):
    # Use a synthetic license with random word substitutions, deletions and insertions.
    rng = random.Random(1)
    template = " ".join(f"term{n}" for n in range(31))
    texts = []
    for n in range(200):
        words = template.split()
        for i in sorted(rng.sample(range(31), n % 7), reverse=True):
            words[i : i + 1] = rng.choice([[], ["other"], [words[i], "more"]])
        texts.append(" ".join([prose(n, n % 13), *words, prose(n, 20)]))
    scores = [(n, best_containment(text, template)) for n, text in enumerate(texts)]
    expected = [(n, score) for n, score in scores if score >= 0.8]
    matches_df = licenses.scan_licenses(documents(spark, texts), [("Own", template)])
    assert 50 < len(expected) < 180
    assert_same_rows(matches_df.select("doc_id", "containment"), expected)


def test_detects_adjacent_and_repeated_notices_but_ignores_scattered_words(spark):
    adjacent = "Released under the MIT License. Licensed under the Apache License, Version 2.0. "
    scattered = f"All rights {prose(1)} rights reserved"
    docs = documents(spark, [adjacent + "All rights reserved. " * 2, scattered])
    assert to_sorted_rows(
        licenses.scan_licenses(docs), "doc_id", "start_word", "license"
    ) == [
        (0, 0, "MIT"),
        (0, 5, "Apache-2.0"),
        (0, 13, "LicenseRef-All-Rights-Reserved"),
        (0, 16, "LicenseRef-All-Rights-Reserved"),
    ]


def test_edge_case_rows_are_fully_scanned_without_python_udfs(odd_docs, capsys):
    text_with_notice = concat("text", lit(" All rights reserved"))
    matches_df = licenses.scan_licenses(
        odd_docs.unionByName(odd_docs.withColumn("text", text_with_notice))
    )
    non_null_df = odd_docs.dropna(subset="text").distinct()
    assert_same_rows(matches_df.select("doc_id"), non_null_df.select("doc_id"))
    matches_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_band_count_meets_miss_rate_and_invalid_templates_raise(odd_docs):
    bands = licenses.compute_num_bands(shortest=2, threshold=0.8, miss_rate=1e-6)
    assert (
        (1 - 2 / licenses.WINDOW) ** bands
        <= 1e-6
        < (1 - 2 / licenses.WINDOW) ** (bands - 1)
    )
    for templates in ([], [("Own", "Word")], [("Own", "two words " * 60_000)]):
        with pytest.raises(ValueError):
            licenses.scan_licenses(odd_docs, templates)
