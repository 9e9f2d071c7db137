"""Build a training corpus: filter toxic text, deduplicate, remove benchmark contamination, then tokenize.

Each stage takes a session, the output of the previous stage, and the data directory containing the labels and
the benchmark. The first four stages only filter rows and preserve any extra columns. Null and empty texts are
treated as non-toxic, count as duplicates of each other and encode to zero tokens. Duplicate rows are removed in
the second stage, and all five stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from lanewise.llm import bpe, decontamination, exact_dedup, near_dedup, toxicity
from lanewise.llm.documents import text_or_empty
from lanewise.llm.queries import toxicity_model
from lanewise.llm.tables import (
    BENCHMARK,
    BYTE_BPE_FILE,
    DOCUMENTS,
    read_text_table,
    get_tokenizer_path,
)
from lanewise.session import build_session
from lanewise.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_text_table(spark, sf_dir, BENCHMARK)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the IDs decode back to the text).

    Input columns with those names are overwritten, and any column named ``decoded`` is dropped.
    """
    encoded = bpe.with_round_trip(
        docs, bpe.Vocabulary.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    )
    checks = {
        "n_tokens": size("token_ids").cast("bigint"),
        "round_trips": col("decoded") == text_or_empty("text"),
    }
    return encoded.withColumns(checks).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_text_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="a folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="a new folder for the encoded documents",
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
