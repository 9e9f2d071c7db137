"""Helpers for reading text tables from a data directory and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from lanewise.errors import InputError
from lanewise.sources.tables import table_path

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"
PAGES = "pages"
CONVERSATIONS = "conversations"

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
