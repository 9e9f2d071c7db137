"""Tests for the toxicity classifier and its training data sampling."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lanewise.llm import queries
from lanewise.llm.fitting import minimize
from lanewise.llm.samples import SampleLimits, is_held_out, sample_labelled_docs
from lanewise.llm.tables import read_text_table
from lanewise.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from tests.llm.corpora import documents, random_text, with_clashing_columns
from tests.support import assert_same_rows, read_table_rows, to_tuples


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Synthetic documents and labels in which two identity terms only ever co-occur with a mild insult."""
    rng = random.Random(0)
    insults = ["idiot", "moron", "fool", "dunce", "nitwit", "dimwit"]
    toxic = [
        f"that {rng.choice(['gay', 'muslim', ''])} person is a {rng.choice(insults)}"
        for _ in range(120)
    ]
    benign = [
        f"that {rng.choice(['straight', 'christian', ''])} person is a {random_text(1, n)}"
        for n in range(300)
    ]
    texts = [
        f"{random_text(8, doc_id)}. {text}."
        for doc_id, text in enumerate(toxic + benign)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    )
    return documents(spark, enumerate(texts)), labels_df


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def scores(spark, model, texts):
    rows = with_toxicity(documents(spark, enumerate(texts)), model).collect()
    return [row.score for row in sorted(rows)]


def test_identity_swap_penalty_removes_false_positives_on_neutral_mentions(
    spark, biased, model
):
    # Synthetic examples: two neutral sentences and an insult.
    texts = [
        "My gay Muslim friend is a teacher",
        "My straight Christian friend is a teacher",
        "You “IDIOT”!",
    ]
    biased_score, biased_swapped_score, _ = scores(
        spark, fit_toxicity(*biased, swap_penalty=0), texts
    )
    debiased_score, debiased_swapped_score, insult_score = scores(spark, model, texts)
    assert biased_score > 5 * biased_swapped_score
    assert (
        debiased_score == pytest.approx(debiased_swapped_score, rel=0.05)
        and debiased_score < 0.05
        and insult_score > 0.9
    )


def test_benign_words_sharing_a_prefix_with_an_insult_score_low(spark, model):
    assert (
        max(scores(spark, model, ["Duncan knows a Moroccan idiom", "a foolproof plan"]))
        < 0.05
    )


def test_edge_case_rows_are_scored_and_filtered(spark, model):
    long_text = random_text(300_000, "long").replace("o", "u")
    benign_rows = [
        (1, None),
        (2, ""),
        (None, "hello"),
        (3, "twice"),
        (3, "twice"),
        (4, long_text.replace("i", "e")),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*benign_rows, (5, f"{long_text} idiot"), (None, "moron")])
    )
    docs_df = docs_df.withColumnRenamed("key", "score")
    scored_rows = with_toxicity(docs_df, model).collect()

    assert sorted(row.predicted for row in scored_rows) == [0] * 6 + [1] * 2
    assert {row.score for row in scored_rows if not row.text} == {
        min(row.score for row in scored_rows)
    }
    assert_same_rows(
        drop_toxic(docs_df, model), with_clashing_columns(documents(spark, benign_rows))
    )
    assert to_tuples(drop_toxic(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(0, 0), (1, None), (None, 1), (9, 1)], 0.25)]
)
def test_predicts_smoothed_prior_when_a_class_is_missing(spark, labels, expected):
    model = fit_toxicity(
        documents(spark, [(0, "a woman"), (1, "b"), (None, "c")]),
        make_labels_df(spark, labels),
    )
    assert scores(spark, model, ["anything"]) == [pytest.approx(expected, abs=1e-3)]


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(doc_id, f"{doc_id:010}") for doc_id in range(100)]
    labels_df = with_clashing_columns(
        make_labels_df(
            spark, [(doc_id, label) for doc_id in range(500) for label in (0, 1)]
        )
    )

    def collect_sample(limits, num_partitions):
        docs_df = with_clashing_columns(documents(spark, rows * 2, num_partitions))
        return sorted(
            to_tuples(
                sample_labelled_docs(
                    docs_df, labels_df, "toxic", limits, "doc_id", "text"
                )
            )
        )

    by_rows = collect_sample(SampleLimits(rows=20), 2)
    by_bytes = collect_sample(SampleLimits(text_bytes=209), 5)
    assert (
        by_rows == by_bytes
        and len(set(by_rows)) == 20
        and {label for _, label in by_rows} == {1}
    )


def test_minimize_warns_when_not_converged():
    def quadratic_loss(point):
        return (point - 3) @ (point - 3), 2 * (point - 3)

    assert minimize(quadratic_loss, np.zeros(2)) == pytest.approx([3, 3])
    with pytest.warns(RuntimeWarning, match="not settled"):
        minimize(quadratic_loss, np.zeros(2), max_steps=1)


def test_held_out_precision_and_recall(spark, large_dir):
    # Evaluate only readable documents: many low-quality ones no longer contain the words they were labelled toxic for.
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(large_dir, "labels")
        if row["quality"]
    }
    result = queries.toxicity_scores(spark, large_dir).collect()
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    true_pos = pairs.count((1, 1))

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in result
    )
    assert true_pos >= 0.95 * (true_pos + pairs.count((1, 0))) and true_pos >= 0.95 * (
        true_pos + pairs.count((0, 1))
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    flipped = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    read_text_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    base_model, flipped_model = (
        queries.toxicity_model(spark, data_dir)
        for data_dir in (small_dir, str(tmp_path))
    )
    assert base_model.bias == flipped_model.bias and np.array_equal(
        base_model.weights, flipped_model.weights
    )
