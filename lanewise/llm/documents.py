"""Compact document keys, so per-document results can be shuffled and joined without the document text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lanewise.functions.columns import column, build_struct

# Caps the broadcast Bloom filter at 32 MB of bits, which stays selective up to about 50 million keys.
MAX_FILTER_WORDS = 1 << 22


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column(text_col), lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a join key from the id and a text hash. Unlike the id alone, it handles null and duplicate ids."""
    return build_struct(id=column(id_col), text_hash=xxhash64(text_or_empty(text_col)))


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select each document's ``key`` and ``text``."""
    return docs.select(
        document_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).alias("text"),
    )


def select_keyed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``key`` and nest the input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return docs.select(
        document_key(id_col, text_col).alias("key"), struct("*").alias("row")
    )


def bloom_filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys``, plus a few false positives, without shuffling the rows.

    Uses a blocked Bloom filter that sets three bits in one 64-bit word per key. Prefiltering avoids most of the
    shuffle in a downstream join. Exceeding the filter's capacity only raises the false positive rate.
    """
    key_hash = xxhash64("key")
    word_idx = shiftrightunsigned(key_hash, 18) % min(
        keys.count() // 4 + 1, MAX_FILTER_WORDS
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(key), {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys.groupBy(word_idx.alias("word")).agg(
        bit_or(mask).alias("set_bits")
    )
    probed = rows.withColumn("word", word_idx).join(broadcast(bloom_filter), "word")
    return probed.filter(mask.bitwiseAND(col("set_bits")) == mask).drop(
        "word", "set_bits"
    )


def select_one_row_per_key(
    keys: DataFrame, docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one full row for each document in ``keys``, choosing deterministically among duplicates.

    The deduplication and the join share one shuffle.
    """
    selected_row = max_by("row", xxhash64(col("row").cast("string")))
    deduplicated = (
        select_keyed_rows(docs, id_col, text_col)
        .groupBy("key")
        .agg(selected_row.alias("row"))
    )
    return deduplicated.join(keys.select("key").hint("merge"), "key", "semi").select(
        "row.*"
    )
