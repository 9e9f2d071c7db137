"""Deterministic, size-limited sampling of labelled rows for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from lanewise.functions.columns import column
from lanewise.llm.documents import text_or_empty
from lanewise.sources.workspace import materialize


@dataclass(frozen=True)
class SampleLimits:
    """The maximum row count and total text size in bytes of a training sample."""

    rows: int = 20_000
    text_bytes: int = 64 << 20


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether the id is in the deterministic one-third evaluation split. Null ids return false."""
    return coalesce(crc32(column(id_col).cast("string")) % 3 == 1, lit(False))


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample documents by id hash, up to ``limits``, and return their full ``text`` and ``label``.

    Null ids and null labels are dropped. If an id has several labels, the maximum is used. Only the sampled labels
    are broadcast, so no text outside the sample is shuffled.
    """
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).alias("label")
    ).dropna()
    valid_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("id"), "id").limit(limits.rows)
    sort_key = struct(xxhash64("id").alias("by_id"), xxhash64("text").alias("by_text"))
    sample = materialize(
        texts.join(broadcast(sampled_labels), "id").withColumn("turn", sort_key)
    )

    sizes = (
        sample.select("turn", octet_length("text").alias("size"))
        .distinct()
        .orderBy("turn")
        .limit(limits.rows)
    )
    # The unpartitioned window is safe because it processes only the text sizes of the row-limited sample.
    cumulative_bytes = F.sum("size").over(Window.orderBy("turn"))
    selected_keys = (
        sizes.withColumn("total", cumulative_bytes)
        .filter(col("total") <= limits.text_bytes)
        .select("turn")
    )
    return materialize(
        sample.join(broadcast(selected_keys), "turn")
        .dropDuplicates(["turn"])
        .select("text", "label")
    )
