"""Tests for the ordinal quality classifier."""

import random

import pytest
from pyspark.sql.functions import array

from lanewise.llm import queries
from lanewise.llm.quality import fit_quality, with_quality
from tests.llm.corpora import (
    documents,
    random_words,
    get_physical_plan,
    random_text,
    with_clashing_columns,
)
from tests.support import read_table_rows, to_tuples

CORRUPTION_RATE_BY_GRADE = {1: 0.8, 2: 0.4, 3: 0.15, 5: 0.0}


def make_graded_text(grade, seed):
    """Generate synthetic text in which lower grades have more words uppercased and suffixed with ``!!``."""
    rng = random.Random(seed)
    words = random_words(150, seed)
    return " ".join(
        f"{word.upper()}!!" if rng.random() < CORRUPTION_RATE_BY_GRADE[grade] else word
        for word in words
    )


def make_graded_df(spark, seeds):
    grades = list(CORRUPTION_RATE_BY_GRADE)
    rows = [
        (seed, make_graded_text(grades[seed % 4], seed), grades[seed % 4])
        for seed in seeds
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, grade int")


@pytest.fixture(scope="module")
def model(spark):
    train_df = with_clashing_columns(make_graded_df(spark, range(400)))
    return fit_quality(train_df, train_df, CORRUPTION_RATE_BY_GRADE)


def test_predicts_grades_with_monotonic_tail_probabilities_on_unseen_text(spark, model):
    scored_df = with_quality(
        make_graded_df(spark, range(1000, 1200)), model, least_grade=3
    )
    tail_probabilities = array(
        *(model.tail(model.latent("text"), grade) for grade in (2, 3, 5))
    )
    rows = scored_df.withColumn("tails", tail_probabilities).collect()

    assert list(model.thresholds) == sorted(model.thresholds)
    assert sum(abs(row.expected_grade - row.grade) for row in rows) / len(rows) < 0.15
    assert sum(row.selected == (row.grade >= 3) for row in rows) >= 0.97 * len(rows)
    for row in rows:
        assert (
            row.tails == sorted(row.tails, reverse=True)
            and row.tail_probability == row.tails[1]
        )
        assert row.expected_grade == pytest.approx(
            1 + row.tails[0] + row.tails[1] + 2 * row.tails[2]
        )


def test_scoring_handles_edge_cases(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, random_text(80, 1)),
        (4, random_text(80, 1)),
        (4, random_text(80, 1)),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (5, random_text(300_000, 2))])
    ).withColumnRenamed("key", "selected")
    result = with_quality(docs, model, least_grade=2).collect()

    assert {
        (row.expected_grade, row.tail_probability)
        for row in result
        if row.doc_id in (1, 2, 3)
    } == {(1, 0)}
    assert [row.selected for row in result if row.doc_id not in (1, 2, 3)] == [True] * 4
    assert to_tuples(with_quality(documents(spark, []), model, least_grade=2)) == []


def test_predicts_uniform_distribution_without_valid_ratings(spark):
    docs = documents(spark, [(1, "some words"), (2, "more words")])
    ratings_df = spark.createDataFrame(
        [(1, None), (2, 7), (None, 1)], "doc_id bigint, grade int"
    )
    row = with_quality(
        docs, fit_quality(docs, ratings_df, (0, 1, 2)), least_grade=2
    ).first()
    assert (row.expected_grade, row.tail_probability) == pytest.approx(
        (1, 1 / 3), abs=1e-3
    )


def test_query_predicts_held_out_labels_in_one_pass(spark, large_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(large_dir, "labels")
    }
    result = queries.quality_grades(spark, large_dir)
    pairs = [
        (labels[row.doc_id], row.selected)
        for row in result.collect()
        if row.held_out and row.doc_id in labels
    ]

    assert pairs.count((1, False)) <= 0.01 * pairs.count((1, True))
    assert pairs.count((0, True)) <= 0.05 * pairs.count((0, False))
    assert get_physical_plan(result).count(
        "evaluate("
    ) == 1 and "Exchange" not in get_physical_plan(result)
