"""Tests for benchmark decontamination, using dynamic-programming edit distance as the reference."""

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from lanewise.llm import decontamination, queries
from lanewise.llm.decontamination import detect_contamination, drop_contaminated
from lanewise.llm.edit_matching import Pattern, PatternSet, substring_distance
from tests.llm.corpora import documents, random_text, with_clashing_columns
from tests.support import assert_same_rows, read_table_rows, to_tuples

ITEM = random_text(40, "item").replace(" ", "-")[:100]
OTHER_ITEM = random_text(30, "other")


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def corrupt_text(text, num_edits):
    """Replace one character in every nine with ``#``, up to ``num_edits`` times."""
    return "".join(
        "#" if i % 9 == 4 and i // 9 < num_edits else char
        for i, char in enumerate(text)
    )


def make_benchmark_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@trials(deadline=None, max_examples=300, database=None)
@given(st.text("abé", min_size=1, max_size=80), st.text("abé", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@trials(deadline=None, max_examples=400, database=None)
@given(
    st.text("abc", min_size=25, max_size=70),
    st.integers(0, 20),
    st.randoms(use_true_random=True),
)
def test_pattern_set_finds_exactly_the_matches_within_max_edits(
    pattern, max_edits, rng
):
    chars = list(pattern)
    for _ in range(rng.randint(0, 2 * max_edits + 2)):
        pos = rng.randint(0, len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choices("abcd", k=rng.randint(0, 1))
    text = "".join(
        rng.choices("abc", k=rng.randint(0, 9))
        + chars
        + rng.choices("abc", k=rng.randint(0, 9))
    )
    distance = reference_edit_distance(pattern, text)
    assert PatternSet([Pattern(pattern, max_edits)]).distances(text) == (
        {0: distance} if distance <= max_edits else {}
    )


@pytest.mark.parametrize("block_chars", [1, 1 << 20])
def test_handles_edge_cases_and_edit_distance_boundary(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "CHARS_PER_BLOCK", block_chars)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, ITEM),
            (1, ITEM),
            (2, OTHER_ITEM),
            (3, None),
            (4, " "),
            (None, "an item with no id"),
        ],
    )
    # Input (doc_id, text) followed by the expected contaminated, n_items, item_id and distance.
    cases = [
        (1, f"{random_text(50, 1)} {ITEM} {random_text(50, 2)}", True, 1, 1, 0),
        (2, OTHER_ITEM.upper().replace(" ", " \n "), True, 1, 2, 0),
        (3, corrupt_text(ITEM, 10), True, 1, 1, 10),
        (4, corrupt_text(ITEM, 11), False, 0, None, None),
        (4, corrupt_text(ITEM, 11), False, 0, None, None),
        (5, ITEM[:60], False, 0, None, None),
        (5, f"{OTHER_ITEM} {ITEM}", True, 2, 1, 0),
        (6, f"{random_text(300_000, 3)} {ITEM[:40]}{ITEM[43:]}", True, 1, 1, 3),
        (7, None, False, 0, None, None),
        (8, "", False, 0, None, None),
        (None, ITEM, True, 1, 1, 0),
        (None, "clean", False, 0, None, None),
        (9, "an item with no id", True, 1, None, 0),
    ]
    docs = with_clashing_columns(documents(spark, cases))
    assert_same_rows(
        detect_contamination(docs, with_clashing_columns(benchmark_df)),
        [(case[0], *case[2:]) for case in cases],
    )
    clean_cases = [case for case in cases if not case[2]]
    assert_same_rows(
        drop_contaminated(docs, benchmark_df),
        with_clashing_columns(documents(spark, clean_cases)),
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        to_tuples(
            detect_contamination(
                documents(spark, []), make_benchmark_df(spark, [(1, ITEM)])
            )
        )
        == []
    )
    assert to_tuples(
        detect_contamination(
            documents(spark, [(1, ITEM)]), make_benchmark_df(spark, [])
        )
    ) == [(1, False, 0, None, None)]


def test_query_flags_documents_containing_benchmark_items(spark, small_dir):
    items = {
        row["item_id"]: " ".join(row["text"].casefold().split())
        for row in read_table_rows(small_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: " ".join(row["text"].casefold().split())
        for row in read_table_rows(small_dir, "documents")
    }
    result = queries.benchmark_contamination(spark, small_dir).collect()
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    }

    assert (
        len(result) == len(texts)
        and exact_match_ids
        == {row.doc_id for row in result if row.distance == 0}
        != set()
    )
    assert all(
        reference_edit_distance(items[row.item_id], texts[row.doc_id]) == row.distance
        for row in result
        if row.distance
    )
