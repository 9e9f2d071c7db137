"""Tests for exact deduplication."""

import hashlib

import pytest
from pyspark.sql.functions import length

from lanewise.llm import exact_dedup, queries
from lanewise.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from lanewise.plain_sql import load_statement
from tests.llm.corpora import (
    documents,
    get_physical_plan,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, to_tuples

LONG_TEXT = "word " * 1_000_000
# Input (doc_id, text) followed by the expected keep_id, group_size and kept.
CASES = [
    (1, "Same Text", 3, 4, False),
    (2, "same text", 3, 4, False),
    (3, "SAME TEXT", 3, 4, True),
    (None, "same Text", 3, 4, False),
    (4, "same  text", 4, 1, True),
    (5, "Élan VITAL", 6, 2, False),
    (6, "Élan vital", 6, 2, True),
    (7, "élan vital", 7, 1, True),
    (8, None, 9, 2, False),
    (9, "", 9, 2, True),
    (10, "twice", 10, 2, True),
    (10, "twice", 10, 2, True),
    (10, "the same id", 10, 1, True),
    (None, "no id", None, 1, True),
    (11, LONG_TEXT + "a", 12, 2, False),
    (12, LONG_TEXT + "A", 12, 2, True),
    (13, LONG_TEXT + "b", 13, 1, True),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return with_clashing_columns(documents(spark, CASES))


@pytest.mark.parametrize("salts", [1, 5, None])
def test_keeps_max_id_per_duplicate_group(odd_docs, salts):
    assert_same_rows(
        find_exact_duplicates(odd_docs, salts).drop("text_sha256"),
        [(case[0], *case[2:]) for case in CASES],
    )


def test_hash_collisions_do_not_merge_distinct_texts(odd_docs, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda content: (length(content) % 2).cast("string")
    )
    assert_same_rows(
        find_exact_duplicates(odd_docs, 2).drop("text_sha256"),
        [(case[0], *case[2:]) for case in CASES],
    )


def test_digest_is_sha256_of_ascii_lowercased_text(spark):
    (row,) = find_exact_duplicates(documents(spark, [(1, "ÉA b")])).collect()
    assert row.text_sha256 == hashlib.sha256("Éa b".encode()).hexdigest()


def test_deduplication_keeps_one_unmodified_row_per_group(spark, odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduplicated_df,
        with_clashing_columns(
            documents(spark, {case[:2] for case in CASES if case[-1]})
        ),
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        to_tuples(find_exact_duplicates(empty_df))
        == to_tuples(drop_exact_duplicates(empty_df))
        == []
    )


def test_query_matches_reference_sql_with_one_scan_and_no_python_udfs(spark, small_dir):
    result = queries.exact_duplicates(spark, small_dir)
    assert_same_rows(
        result.collect(), run_sql(small_dir, load_statement("exact_duplicates"))
    )
    plan = get_physical_plan(result)
    assert (
        plan.count("FileScan") == 1
        and "partial_collect_list" in plan
        and "Python" not in plan
    )
