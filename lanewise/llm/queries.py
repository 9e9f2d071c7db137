"""Queries that run each text operator with its production settings over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size, when

from lanewise.llm import (
    bpe,
    decontamination,
    exact_dedup,
    licenses,
    near_dedup,
    quality,
    token_counts,
    toxicity,
)
from lanewise.llm.samples import is_held_out
from lanewise.llm.tables import (
    BENCHMARK,
    BYTE_BPE_FILE,
    DOCUMENTS,
    LABELS,
    PIECES_FILE,
    read_text_table,
    get_tokenizer_path,
)

# Ordinal grades derived from a document's quality and toxicity labels.
JUNK, READABLE_BUT_TOXIC, GOOD = GRADES = (0, 1, 2)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative retained among all documents with identical text."""
    return exact_dedup.find_exact_duplicates(
        read_text_table(spark, data_dir, DOCUMENTS)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_dedup.find_near_duplicates(read_text_table(spark, data_dir, DOCUMENTS))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching benchmark item, if any."""
    docs, benchmark_items = (
        read_text_table(spark, data_dir, name) for name in (DOCUMENTS, BENCHMARK)
    )
    return decontamination.detect_contamination(docs, benchmark_items)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    return bpe.with_round_trip(
        read_text_table(spark, data_dir, DOCUMENTS), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model of the SentencePiece vocabulary."""
    model = token_counts.UnigramModel.from_file(get_tokenizer_path(PIECES_FILE))
    docs_with_counts = token_counts.with_token_counts(
        read_text_table(spark, data_dir, DOCUMENTS), model
    )
    return docs_with_counts.select("doc_id", "lang", "source", "n_tokens")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return licenses.scan_licenses(read_text_table(spark, data_dir, DOCUMENTS))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely above ``JUNK``.

    One third of the labels is held out from training.
    """
    docs, labels = (
        read_text_table(spark, data_dir, name) for name in (DOCUMENTS, LABELS)
    )
    readable_grade = when(col("toxic") == 1, READABLE_BUT_TOXIC).otherwise(GOOD)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, readable_grade)
    model = quality.fit_quality(
        docs, labels.filter(~is_held_out()).withColumn("grade", grade), GRADES
    )
    graded = quality.with_quality(docs, model, least_grade=READABLE_BUT_TOXIC)
    return graded.select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        "selected",
        is_held_out().alias("held_out"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out third of the labels."""
    docs = read_text_table(spark, data_dir, DOCUMENTS)
    scored = toxicity.with_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the labels in ``data_dir``, excluding the held-out third."""
    docs, labels = (
        read_text_table(spark, data_dir, name) for name in (DOCUMENTS, LABELS)
    )
    return toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))
