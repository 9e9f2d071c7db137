"""Distributed connected components using iterative graph contraction."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from lanewise.llm.words import mix64
from lanewise.sources.workspace import materialize

_BATCHES_PER_CHUNK = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` for an edge list with bigint columns ``a`` and ``b``.

    Each component is labeled with one of its node IDs. In each iteration, tasks run union-find on their local edges,
    each node is mapped to its minimum-rank root across all tasks, and the edges are contracted to those roots.
    Ranks are rehashed in every iteration, so even a long chain converges in a logarithmic number of iterations.
    """
    edges_df = materialize(edges_df.select("a", "b"))
    mappings = []
    while not mappings or not edges_df.isEmpty():
        roots_df = edges_df.mapInArrow(
            partial(_find_local_roots, seed=len(mappings)),
            "node bigint, root bigint, rank bigint",
        )
        mappings.append(
            materialize(
                roots_df.groupBy("node").agg(min_by("root", "rank").alias("component"))
            )
        )
        contracted_df = map_nodes_to_components(
            map_nodes_to_components(edges_df, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a != b")
        edges_df = materialize(
            contracted_df.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
    components_df = mappings.pop()
    while mappings:
        components_df = materialize(
            map_nodes_to_components(mappings.pop(), "component", components_df)
        )
    return components_df


def map_nodes_to_components(
    df: DataFrame, node_col: str, components_df: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its component ID, leaving unmatched nodes unchanged."""
    lookup_df = components_df.select(
        col("node").alias(node_col), col("component").alias("new_name")
    )
    return (
        df.join(lookup_df, node_col, "left")
        .withColumn(node_col, coalesce("new_name", node_col))
        .drop("new_name")
    )


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        ranks, first_idx, inverse = np.unique(
            mix64(nodes, seed).view(np.int64), return_index=True, return_inverse=True
        )
        roots = _find_min_reachable_nodes(*np.split(inverse, 2), len(ranks))
        yield pa.record_batch(
            {
                "node": nodes[first_idx],
                "root": nodes[first_idx][roots],
                "rank": ranks[roots],
            }
        )


def _find_min_reachable_nodes(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
