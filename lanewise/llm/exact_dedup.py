"""Exact de-duplication by salted combining, in built-in functions only.

Texts are equal when they are identical after lower-casing A-Z, and the largest id of equal texts stays.

1. Each map task merges the copies that it holds (the partial step of the aggregate).
2. A shuffle on digest and salt merges them into *salt groups*. The salt comes from the id, so a text that makes
   up a third of the corpus is spread over as many tasks as there are salts.
3. The winners of the salt groups, one per salt, meet to choose the winner of the whole group.

The full text is part of the key in all three steps; the digest only routes and sorts. Member ids stay in their
salt group and learn the verdict through a join on that group, so a digest collision cannot merge two texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    explode_outer,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from lanewise.functions.columns import with_pushdown_barrier
from lanewise.llm.documents import select_keyed_texts, select_one_row_per_key
from lanewise.session import get_shuffle_partitions

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_exact_duplicates(
    docs: DataFrame,
    salts: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For every row: its id, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the folded text.

    Null and empty texts form one group. ``group_size`` counts rows, repeated ones too, and every repeat of the
    winning row is marked as kept. A null id wins only if the group has no other. ``salts`` defaults to the
    number of shuffle partitions and never changes the result. Other columns are ignored; no rows give no rows.
    """
    return _resolve_duplicates(
        select_keyed_texts(docs, id_col, text_col), salts
    ).select(
        col("key.id").alias(id_col),
        col("winner.id").alias("keep_id"),
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    salts: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Exactly one unchanged row of each group of :func:`exact_copies`."""
    winners = _resolve_duplicates(
        select_keyed_texts(docs, id_col, text_col), salts
    ).filter("kept")
    return select_one_row_per_key(winners, docs, id_col, text_col)


def lowercase_ascii(text: Column) -> Column:
    """The text with A-Z, and nothing else, in lower case. On ASCII the much faster ``lower`` does just that."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _resolve_duplicates(texts: DataFrame, salts: int | None) -> DataFrame:
    salt = pmod(
        xxhash64("key.id"), lit(salts or get_shuffle_partitions(texts.sparkSession))
    )
    # Both uses below need the same single aggregate, so they share one scan and one shuffle.
    salt_groups = (
        texts.select(
            "key", with_pushdown_barrier(lowercase_ascii(col("text"))).alias("content")
        )
        .groupBy(_digest(col("content")).alias("digest"), salt.alias("salt"), "content")
        .agg(collect_list("key").alias("members"))
        .withColumn(
            "salt_group", struct("digest", array_max("members").alias("winner"))
        )
    )
    equal_texts = Window.partitionBy("digest", "content")
    winners = salt_groups.select(
        "salt_group", "digest", "content", size("members").alias("size")
    ).select(
        "salt_group",
        F.max("salt_group.winner").over(equal_texts).alias("winner"),
        F.sum("size").over(equal_texts).alias("group_size"),
    )
    return (
        salt_groups.select("salt_group", "members")
        .join(winners.hint("merge"), "salt_group")
        .select(
            explode_outer("members").alias("key"),
            "winner",
            "group_size",
            "salt_group.digest",
        )
        .withColumn("kept", col("key") == col("winner"))
    )
