"""Tests for near-deduplication, using brute-force pairwise comparison as the reference."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm import near_dedup, queries
from lanewise.llm.components import connected_components
from lanewise.llm.documents import bloom_filter_by_keys
from lanewise.llm.minhash import OnePermutationHasher, SimilarityConfig, shingle_sets
from lanewise.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    documents,
    replace_random_words,
    random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, counting_rows, read_table_rows, to_tuples

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_dedup(rows):
    shingles = {doc_id: reference_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        intersection_size = len(shingles[a] & shingles[b])
        if intersection_size and 100 * intersection_size >= 75 * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def test_hashed_shingles_preserve_intersection_sizes():
    texts = [
        "",
        " \t\n",
        "a",
        "A b",
        "a  B",
        "a b c d e",
        "a b c d e a b c d e",
        "É x",
        "é x",
        "a\xa0b",
        "a\0",
        "a",
    ]
    texts += [
        "abcdefgh12345678 b",
        "12345678abcdefgh b",
        "x" * 5000,
        "x" * 5001,
        random_text(50, 1),
        random_text(60, 1),
    ]
    hashed = [
        set(hashes) for hashes in shingle_sets(pa.array(["skipped", *texts])[1:], 5)
    ]
    reference = [reference_shingles(text) for text in texts]
    assert [[len(a & b) for b in hashed] for a in hashed] == [
        [len(a & b) for b in reference] for a in reference
    ]


@pytest.mark.parametrize("union", [8, 80, 4000])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(union):
    hasher = OnePermutationHasher(240)
    rng = np.random.default_rng(0)
    estimates = []
    for hashes in rng.integers(0, 1 << 64, (300, union), np.uint64):
        left = np.sort(hashes[: -union // 8])
        right = np.sort(hashes[union // 8 :])
        estimates.append(np.mean(hasher.signature(left) == hasher.signature(right)))
    assert (
        np.mean(estimates) == pytest.approx(0.75, abs=0.01) and np.std(estimates) < 0.05
    )


def test_connected_components_handles_long_chain_and_large_star(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    edges = (
        [(node, node + 1) for node in range(600)]
        + [(-1, node) for node in range(1000, 1600)]
        + [(5000, 5000)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint").repartition(8)
    )
    groups = {}
    for row in components_df.collect():
        groups.setdefault(row.component, []).append(row.node)
    assert sorted(map(sorted, groups.values())) == [
        [-1, *range(1000, 1600)],
        list(range(601)),
        [5000],
    ]


@pytest.mark.parametrize(("words", "most_passed"), [(1 << 22, 1300), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr("lanewise.llm.documents.MAX_FILTER_WORDS", words)
    keys_df = spark.range(10_000).toDF("key")
    matched_keys = {
        key
        for (key,) in to_tuples(
            bloom_filter_by_keys(keys_df, keys_df.filter("key % 10 = 0"))
        )
    }
    assert (
        matched_keys >= set(range(0, 10_000, 10)) and len(matched_keys) <= most_passed
    )


@pytest.fixture(scope="module")
def families():
    """Return a large near-duplicate cluster, a chain of overlapping texts, and short texts sharing only boilerplate."""
    base_words = random_words(120, "base")
    chain_words = random_words(400, "drift")
    rng = random.Random(0)
    texts = [
        replace_random_words(base_words, rng.randint(1, 6), seed) for seed in range(300)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{random_text(30, 'footer')} {random_text(rng.randint(3, 14), seed)}"
        for seed in range(150)
    ]
    texts += texts[:40] * 3
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_large_clusters_match_brute_force(spark, families, monkeypatch):
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_BLOCK", 4000)
    assert_same_rows(
        find_near_duplicates(documents(spark, families)), brute_force_dedup(families)
    )


def test_pool_search_matches_brute_force_without_star_edges(
    spark, families, monkeypatch, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_BLOCK", 8000)
    monkeypatch.setattr(
        near_dedup,
        "_star_links",
        lambda *_: spark.createDataFrame([], "a bigint, b bigint"),
    )
    assert_same_rows(
        find_near_duplicates(documents(spark, families)), brute_force_dedup(families)
    )


def test_pool_search_matches_brute_force_with_increasing_batch_sizes(
    spark, families, monkeypatch
):
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_BLOCK", 1000)
    monkeypatch.setattr(near_dedup, "FIRST_SHARE_BLOCKS", 2)
    monkeypatch.setattr(
        near_dedup,
        "_star_links",
        lambda *_: spark.createDataFrame([], "a bigint, b bigint"),
    )
    assert_same_rows(
        find_near_duplicates(documents(spark, families)), brute_force_dedup(families)
    )


def test_shuffle_volume_scales_linearly_when_candidates_match(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_BLOCK", 200)
    monkeypatch.setattr(near_dedup, "FIRST_SHARE_BLOCKS", 8)

    def count_shuffled_rows(pool_size):
        # Every second node starts outside the host component, and each matches a third of the pool.
        candidates_df = spark.range(pool_size).selectExpr(
            "0L AS host",
            "id AS node",
            "id % 2 * id AS component",
            "sequence(id % 3 * 10, id % 3 * 10 + 9) AS shingles",
        )
        with counting_rows(spark) as metrics:
            merged_df, *_ = near_dedup._iter_pool_merges(
                candidates_df, SimilarityConfig()
            )
        assert to_tuples(merged_df.groupBy("component").count().select("count")) == [
            (pool_size // 2 + 1,)
        ]
        return metrics["shuffled"]

    assert count_shuffled_rows(16_000) < 12 * count_shuffled_rows(1600)


def test_handles_edge_cases_and_similarity_threshold_boundary(spark):
    long_words = random_words(300_000, "long")
    # Input (doc_id, text) followed by the expected n_shingles, component_id and kept.
    cases = [
        (1, "a b c d e f g", 3, 1, True),
        (2, "A B c d e f g h", 4, 1, False),
        (None, "a b c d e f\tg", 3, 1, False),
        (3, "p q r s t u", 2, 3, True),
        (4, "p q r s t u v", 3, 4, True),
        (5, "two words", 1, 5, True),
        (5, "two words", 1, 5, True),
        (6, " Two\nwords ", 1, 5, False),
        (6, "the same id", 1, 6, True),
        (7, None, 0, 7, True),
        (8, "", 0, 8, True),
        (9, " \n", 0, 9, True),
        (None, "no id", 1, None, True),
        (10, " ".join(long_words), 299_996, 10, True),
        (11, replace_random_words(long_words, 100, 1), 299_996, 10, False),
    ]
    docs = with_clashing_columns(documents(spark, cases))
    assert_same_rows(
        find_near_duplicates(docs), [(case[0], *case[2:]) for case in cases]
    )
    expected_rows = {case[:2] for case in cases if case[-1]}
    assert_same_rows(
        drop_near_duplicates(docs),
        with_clashing_columns(documents(spark, expected_rows)),
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(find_near_duplicates(documents(spark, []))) == []


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(percent=0)


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    assert_same_rows(queries.near_duplicates(spark, small_dir), brute_force_dedup(rows))
