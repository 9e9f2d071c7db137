"""Benchmark decontamination: find documents that contain an exact or fuzzy match of a benchmark item.

Documents and items are case-folded and whitespace-normalized before comparison. A document is contaminated if
it has a substring within ``error_percent`` character edits per hundred characters of a complete item. See
:mod:`lanewise.llm.edit_matching` for the matching algorithm.

Document text is never shuffled. Items are sent to the tasks in blocks of at most ``CHARS_PER_BLOCK`` characters,
and the corpus is scanned once per block.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline_outer, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lanewise.llm.batches import Kernel, apply_text_kernel, sanitize_utf8
from lanewise.llm.documents import select_keyed_rows, select_keyed_texts
from lanewise.llm.edit_matching import Pattern, PatternSet
from lanewise.sources.workspace import materialize

CHARS_PER_BLOCK = 1 << 21

PatternBlock = list[tuple[object, Pattern]]


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``contaminated``, ``n_items`` matched, and the closest ``item_id`` with its ``distance``.

    ``items`` must have the columns ``item_id`` and ``text``. Null and blank items never match, duplicate item rows
    count once, and distance ties are broken by the smallest id. Null and empty documents are never flagged, and
    nothing is flagged if there are no items. Other columns are ignored, and empty input gives an empty result.
    Matching runs eagerly.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    matches = _find_matches(texts, items, error_percent).distinct().groupBy("key")
    matches = matches.agg(
        count("*").alias("n_items"),
        F.min(struct("distance", "item_id")).alias("closest"),
    )
    return texts.join(matches, "key", "left").select(
        col("key.id").alias(id_col),
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.distance",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows not flagged by :func:`detect_contamination`, unchanged and including duplicates."""
    matches = _find_matches(
        select_keyed_texts(docs, id_col, text_col), items, error_percent
    )
    return (
        select_keyed_rows(docs, id_col, text_col)
        .join(matches, "key", "anti")
        .select("row.*")
    )


def _normalize_text(text: str) -> str:
    return " ".join(text.casefold().split())


def _find_matches(texts: DataFrame, items: DataFrame, error_percent: int) -> DataFrame:
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    id_type = items.schema["item_id"].dataType
    block_matches = [
        materialize(
            texts.select("key", inline_outer(_match_block(block, id_type))).where(
                "distance IS NOT NULL"
            )
        )
        for block in _iter_pattern_blocks(items, error_percent)
    ]
    empty_df = texts.select(
        "key", lit(None).cast(id_type).alias("item_id"), lit(0).alias("distance")
    ).limit(0)
    return reduce(DataFrame.unionByName, block_matches, empty_df)


def _iter_pattern_blocks(
    items: DataFrame, error_percent: int
) -> Iterator[PatternBlock]:
    block, block_chars = [], 0
    for item_id, raw_text in items.select(
        "item_id", sanitize_utf8("text")
    ).toLocalIterator():
        text = _normalize_text(raw_text)
        if block and block_chars + len(text) > CHARS_PER_BLOCK:
            yield block
            block, block_chars = [], 0
        if text:
            block.append((item_id, Pattern(text, len(text) * error_percent // 100)))
            block_chars += len(text)
    if block:
        yield block


def _match_block(block: PatternBlock, id_type: DataType) -> Column:
    """Return an array column of the block's items found in the ``text`` column, with their edit distances."""
    result_type = f"array<struct<item_id: {id_type.simpleString()}, distance: int>>"
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def make_kernel() -> Kernel:
        patterns = PatternSet([pattern for _, pattern in block])

        def match_items(text: str) -> list[tuple[object, int]]:
            return [
                (block[idx][0], distance)
                for idx, distance in patterns.distances(_normalize_text(text)).items()
            ]

        return lambda texts: pa.array(
            [match_items(text) for text in texts.to_pylist()], arrow_type
        )

    return apply_text_kernel("text", make_kernel, result_type)
