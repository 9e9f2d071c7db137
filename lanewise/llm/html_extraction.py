"""Main content extraction from web pages, using a graphical model over the DOM tree.

Each node has a binary label: whether it contains main text. Pairwise parent-child potentials allow a short line in
an article to be classified as content and a long line in the comments as boilerplate; see
:mod:`lanewise.llm.tree_model`. A text block is kept if its marginal probability reaches a threshold. Pages are
processed independently, so extraction requires no shuffle.
"""

import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length, xxhash64

from lanewise.functions.columns import column
from lanewise.llm.batches import (
    lengths_to_offsets,
    get_offsets,
    apply_text_kernel,
    sanitize_utf8,
    struct_array,
)
from lanewise.llm.dom import Node, parse
from lanewise.llm.dom_features import extract_node_features
from lanewise.llm.samples import SampleLimits, sample_labelled_docs
from lanewise.llm.tree_model import Forest, fit_weights, compute_marginals

_NUM_HASH_BUCKETS = 1 << 18
_TREE_TYPE = "array<struct<parent: bigint, depth: bigint, own: array<int>, joint: array<int>, is_content: boolean>>"


@dataclass(frozen=True)
class ContentModel:
    """A content extraction model that holds the weights of the hashed node and edge features."""

    weights: np.ndarray

    def main_text(self, html: Column | str, threshold: float = 0.5) -> Column:
        """Extract all content blocks in document order, one per line, or an empty string if there are none."""

        def kernel(pages: pa.Array) -> pa.Array:
            page_blocks = self.block_marginals(pages.to_pylist())
            return pa.array(
                [
                    "\n".join(text for text, prob in blocks if prob >= threshold)
                    for blocks in page_blocks
                ]
            )

        return apply_text_kernel(html, lambda: kernel, "string")

    def block_marginals(self, pages: list[str]) -> list[list[tuple[str, float]]]:
        """Return a list of (text block, content probability) pairs for each page."""
        trees = [parse(html) for html in pages]
        encoded = _encode_trees(trees)
        content_probs = compute_marginals(
            _build_forest(encoded), self.weights
        ).on.tolist()
        return [
            [
                (node.text, prob)
                for node, prob in zip(nodes, content_probs[start:stop])
                if node.text
            ]
            for nodes, (start, stop) in zip(trees, pairwise(get_offsets(encoded)))
        ]


def fit_content_model(
    pages: DataFrame,
    label_col: str = "main_text",
    ridge: float = 0.3,
    limits: SampleLimits = SampleLimits(rows=5000, text_bytes=64 << 20),
    id_col: str = "page_id",
    html_col: str = "html",
) -> ContentModel:
    """Fit a model on a sample, capped by ``limits``, of pages labelled with their main text, one block per line.

    A text block is labelled as content if it matches one of those lines, as is any element that contains it. Pages
    are parsed on the executors and the weights are fitted with NumPy. Pages with a null id or label are skipped.
    With no training examples, the model keeps all text.
    """
    sample = sample_labelled_docs(pages, pages, label_col, limits, id_col, html_col)
    trees = arrow_udf(_build_labelled_trees, _TREE_TYPE)(
        sanitize_utf8("text"), sanitize_utf8("label")
    )
    examples = (
        sample.select(xxhash64("*").alias("order"), trees.alias("tree"))
        .toArrow()
        .sort_by("order")
    )
    if not examples:
        return ContentModel(np.zeros(_NUM_HASH_BUCKETS))
    encoded = examples["tree"].combine_chunks()
    is_content = encoded.flatten().field("is_content").to_numpy(zero_copy_only=False)
    return ContentModel(
        fit_weights(_build_forest(encoded), is_content, _NUM_HASH_BUCKETS, ridge)
    )


def with_main_text(
    pages: DataFrame,
    model: ContentModel,
    threshold: float = 0.5,
    html_col: str = "html",
) -> DataFrame:
    """Add the extracted main ``text`` and its length, ``n_chars``, replacing existing columns with those names.

    Null or empty HTML gives an empty string. Malformed markup is parsed on a best-effort basis, with no limit on
    length or depth. Rows are processed independently, so duplicates and nulls in other columns have no effect.
    Empty input gives an empty result.
    """
    extracted = pages.withColumn("text", model.main_text(column(html_col), threshold))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _build_labelled_trees(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
    trees = [parse(html) for html in pages.to_pylist()]
    is_content = []
    for nodes, main_text in zip(trees, main_texts.to_pylist()):
        content_lines = {" ".join(line.split()) for line in main_text.split("\n")} - {
            ""
        }
        labels = [node.text in content_lines for node in nodes]
        for idx in range(len(nodes) - 1, 0, -1):
            labels[nodes[idx].parent] |= labels[idx]
        is_content += labels
    return _encode_trees(trees, is_content=pa.array(is_content))


def _encode_trees(trees: list[list[Node]], **extra_fields: pa.Array) -> pa.ListArray:
    """Encode each tree as a list of structs holding each node's parent, depth and hashed feature indices."""
    features_to_code = {}
    codes = [
        features_to_code.setdefault(features, len(features_to_code))
        for nodes in trees
        for features in extract_node_features(nodes)
    ]

    def hash_features(namespace: str, feature_rows: list[list[tuple]]) -> pa.Array:
        buckets = [
            [
                zlib.crc32(f"{namespace}{feature}".encode()) % _NUM_HASH_BUCKETS
                for feature in enumerate(row)
            ]
            for row in feature_rows
        ]
        return pa.array(buckets, pa.list_(pa.int32())).take(codes)

    fields = struct_array(
        parent=pa.array([node.parent for nodes in trees for node in nodes]),
        depth=pa.array([node.depth for nodes in trees for node in nodes]),
        own=hash_features(
            "own", [features.node_features() for features in features_to_code]
        ),
        joint=hash_features(
            "joint", [features.edge_features() for features in features_to_code]
        ),
        **extra_fields,
    )
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets([len(nodes) for nodes in trees]), pa.int32()),
        fields,
    )


def _build_forest(encoded: pa.ListArray) -> Forest:
    offsets = get_offsets(encoded)
    nodes = encoded.flatten()
    parents = nodes.field("parent").to_numpy() + np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    node_features, edge_features = (
        nodes.field(name).flatten().to_numpy().reshape(len(nodes), -1)
        for name in ("own", "joint")
    )
    return Forest(
        parents, nodes.field("depth").to_numpy(), node_features, edge_features
    )
