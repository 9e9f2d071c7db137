"""Tests for license detection, using brute-force substring search as the reference."""

import re

import pytest

from lanewise.llm import queries
from lanewise.llm.license_templates import TEMPLATES
from lanewise.llm.licenses import MAX_TEMPLATE_CHARS, ScanConfig, scan_licenses
from tests.llm.corpora import (
    documents,
    random_words,
    get_physical_plan,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table_rows, to_tuples


def normalize_words(text):
    return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "


def test_detects_all_templates_at_any_window_offset(spark):
    cases = [
        (name, text, offset)
        for name, text in TEMPLATES
        for offset in range(ScanConfig().stride + 1)
    ]
    texts = [
        f"{random_text(offset, 1)} {text.upper()}. {random_text(offset % 3, 2)}"
        for _, text, offset in cases
    ]
    for row in scan_licenses(documents(spark, enumerate(texts))).collect():
        name, text, offset = cases[row.doc_id]
        last_word = offset + len(normalize_words(text).split()) - 1
        (match,) = row.matches
        assert (
            match.license,
            match.first_word,
            match.last_word,
            match.containment,
        ) == (name, offset, last_word, 1)


@pytest.mark.parametrize(
    "scan", [ScanConfig(), ScanConfig(band_rows=2, window=4, stride=2)]
)
def test_match_requires_min_shingle_containment_within_local_span(spark, scan):
    words = random_words(22, "terms")
    texts = [
        " ".join(words[:18]),
        " ".join(words[:17]),
        " ".join([*words[:10], "two", "more", *words[10:]]),
        f"{' '.join(words[:12])} {random_text(200, 1)} {' '.join(words[10:])}",
    ]
    result = scan_licenses(
        documents(spark, enumerate(texts)), [("Own", " ".join(words))], scan
    )
    assert_same_rows(
        result.select("doc_id", "matches.containment"),
        [(0, [0.8]), (1, []), (2, [0.9]), (3, [])],
    )


def test_scan_handles_edge_cases(spark):
    multi_license_text = "GNU General Public License, version 3. All rights reserved. GNU General Public License version 2"
    cases = [
        (1, None, []),
        (2, "", []),
        (3, "rights reserved", []),
        (None, "All rights\nreserved", ["All-Rights-Reserved"]),
        (None, "no notice in this text", []),
        (4, multi_license_text, ["All-Rights-Reserved", "GPL-2.0", "GPL-3.0"]),
        (4, multi_license_text, ["All-Rights-Reserved", "GPL-2.0", "GPL-3.0"]),
        (4, "CC BY 4.0 " * 500, ["CC-BY-4.0"]),
        (5, f"{random_text(200_000, 1)} Released under the MIT License.", ["MIT"]),
    ]
    result = scan_licenses(
        with_clashing_columns(documents(spark, cases)).withColumnRenamed(
            "key", "licenses"
        )
    )
    assert_same_rows(
        result.drop("matches"), [(doc_id, names) for doc_id, _, names in cases]
    )
    assert to_tuples(scan_licenses(documents(spark, []))) == []


def test_band_count_bounds_miss_probability_and_oversized_templates_are_rejected(spark):
    assert ScanConfig().bands == 88 and 0.9**88 < ScanConfig().miss_chance < 0.9**87
    with pytest.raises(ValueError, match="more than one scan"):
        scan_licenses(documents(spark, []), [("Long", "a " * MAX_TEMPLATE_CHARS)])


def test_query_matches_substring_search_without_python_udfs(spark, small_dir):
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        normalized_text = normalize_words(row["text"])
        names = {
            name for name, text in TEMPLATES if normalize_words(text) in normalized_text
        }
        expected.append(
            (row["doc_id"], sorted(names - ({"GPL"} if "GPL-3.0" in names else set())))
        )
    result = queries.document_licenses(spark, small_dir).drop("matches")
    assert_same_rows(result.collect(), expected)

    # Within a single whole-stage codegen stage, windows share the document's words array instead of copying it.
    codegen_stage_ids = re.findall(
        r"\*\((\d+)\) Generate .*\[key#\d+, words#", get_physical_plan(result)
    )
    assert (
        len(codegen_stage_ids) == 3
        and len(set(codegen_stage_ids)) == 1
        and "Python" not in get_physical_plan(result)
    )
