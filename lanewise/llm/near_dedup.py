"""Near-duplicate clustering using MinHash LSH, star-shaped candidate edges and exact Jaccard verification.

1. Documents with identical shingle sets are collapsed into one *node*, which is assigned to one bucket per band.
2. Each bucket's members are compared with a single centre node, so n members need n - 1 comparisons. The verified
   edges form connected components.
3. Two members can be similar to each other but not to the centre, so a bucket that still spans several components
   is unresolved. These buckets are grouped into candidate pools keyed by their largest component, the ``host``.
   Nodes with too many shingles found in no other node cannot meet the threshold and are pruned.
4. Each remaining non-host node is compared with a random shard (the ``share`` column) of its pool, in tiles of
   bounded size, and only edges that merge two components are kept. Merged nodes count as part of the host once
   they connect to it. Shards grow with each pass, and the last one covers the whole pool.

Every similar pair that shares a bucket therefore ends up in the same component, with no cap on candidates. A
non-host node needs roughly as many comparisons as it takes to find its first edge to the host; only nodes with no
such edge are compared with the whole pool. Joins on a skewed bucket, centre or component run between materialized
tables, which lets adaptive query execution (AQE) split the skewed partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    first,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lanewise.llm.batches import get_offsets
from lanewise.llm.components import connected_components, map_nodes_to_components
from lanewise.llm.documents import (
    select_keyed_texts,
    select_one_row_per_key,
    bloom_filter_by_keys,
)
from lanewise.llm.minhash import SimilarityConfig, hash_shingles, compute_sketch
from lanewise.session import get_shuffle_partitions
from lanewise.sources.workspace import materialize

# These settings control block and shard sizes. They affect performance only, never the result.
SHINGLES_PER_BLOCK = 1 << 14
FIRST_SHARE_BLOCKS = 64
SHARD_GROWTH_FACTOR = 8


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept`` flag.

    Null, empty and blank texts have no shingles, match nothing and are kept. A null id represents a component only
    if it has no other id, and all exact copies of the representative row are marked as kept. Other columns are
    ignored. Empty input produces empty output. Runs eagerly and writes intermediate tables to the shared directory.
    """
    return _resolve_duplicates(
        select_keyed_texts(docs, id_col, text_col), config
    ).select(
        col("key.id").alias(id_col),
        col("size").alias("n_shingles"),
        col("leader.id").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return exactly one unmodified row for each component found by :func:`find_near_duplicates`."""
    representatives = _resolve_duplicates(
        select_keyed_texts(docs, id_col, text_col), config
    ).filter("kept")
    return select_one_row_per_key(representatives, docs, id_col, text_col)


def _resolve_duplicates(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = materialize(
        texts.select("key", compute_sketch("text", config).alias("sketch")).select(
            "key", "sketch.*"
        )
    )
    nodes = materialize(
        sketches.filter("size > 0")
        .groupBy("set_digest")
        .agg(
            _min_key().alias("key"),
            first("buckets").alias("buckets"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = _find_bucket_collisions(nodes)
    candidates = materialize(
        nodes.join(members.select("node").distinct(), "node").select("key", "node")
    )
    candidate_texts = (
        bloom_filter_by_keys(texts, candidates)
        .dropDuplicates(["key"])
        .join(candidates, "key")
    )
    shingle_sets = materialize(
        candidate_texts.select("node", hash_shingles("text", config).alias("shingles"))
    )
    star_components = connected_components(_star_links(members, shingle_sets, config))
    pool_candidates = _prune_candidates(
        _build_candidate_pools(members, star_components), shingle_sets, config
    )

    clustered = nodes.join(
        candidates.select("node", col("node").alias("component")), "node", "left"
    )
    clustered = clustered.filter("copies > 1 OR component IS NOT NULL").select(
        "set_digest", "key", coalesce("component", "node").alias("component")
    )
    for component_map in (star_components, *_iter_pool_merges(pool_candidates, config)):
        clustered = map_nodes_to_components(clustered, "component", component_map)
    clustered = materialize(clustered)
    representatives = materialize(
        clustered.groupBy("component").agg(_min_key().alias("leader"))
    )
    return (
        sketches.join(
            clustered.join(representatives, "component").select("set_digest", "leader"),
            "set_digest",
            "left",
        )
        .select("key", "size", coalesce("leader", "key").alias("leader"))
        .withColumn("kept", col("key") == col("leader"))
    )


def _min_key() -> Column:
    return min_by("key", struct(col("key.id").isNull(), "key"))


def _largest_component() -> Column:
    return max_by("component", struct("count", "component"))


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets. The centre is the minimum node id, so bands tend to share a centre."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    centres = entries.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.count("*").alias("members")
    )
    return materialize(
        entries.join(
            materialize(centres.filter("members > 1").drop("members")), "bucket"
        )
    )


def _star_links(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    edges = (
        members.filter("node != centre")
        .select(col("node").alias("a"), col("centre").alias("b"))
        .distinct()
    )
    # Join the centre's shingles last, when a large star's partition is big enough for AQE to detect skew and split it.
    pairs = edges.join(shingle_sets.toDF("a", "ours"), "a").join(
        shingle_sets.toDF("b", "theirs"), "b"
    )
    intersection_size = F.size(array_intersect("ours", "theirs")).cast("bigint")
    total_size = F.size("ours").cast("bigint") + F.size("theirs")
    return pairs.filter(
        exists(
            array(intersection_size),
            lambda count: config.reached_by(count, total_size - count),
        )
    )


def _build_candidate_pools(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the distinct (host, node, component) rows for buckets that span multiple components."""
    assignments = members.select("bucket", "node", col("node").alias("component"))
    assignments = materialize(
        map_nodes_to_components(assignments, "component", components)
    )
    sizes = assignments.groupBy("bucket", "component").count()
    hosts = sizes.groupBy("bucket").agg(
        _largest_component().alias("host"), F.count("*").alias("components")
    )
    unresolved_buckets = materialize(hosts.filter("components > 1").drop("components"))
    return materialize(
        assignments.join(unresolved_buckets, "bucket")
        .select("host", "node", "component")
        .distinct()
    )


def _iter_pool_merges(
    candidates: DataFrame, config: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield the component mapping from each pass until every pool is fully merged or exhaustively searched."""
    blocks_per_shard = FIRST_SHARE_BLOCKS
    while True:
        layouts = _compute_tile_layouts(candidates, blocks_per_shard)
        component_map = connected_components(
            _find_tile_edges(_build_tiles(candidates, layouts), config)
        )
        yield component_map
        pending_pools = layouts.filter("shares > 1")
        if pending_pools.isEmpty():
            return
        candidates = _reassign_to_largest_component(
            map_nodes_to_components(
                candidates.join(pending_pools, "host", "semi"),
                "component",
                component_map,
            )
        )
        blocks_per_shard *= SHARD_GROWTH_FACTOR


def _reassign_to_largest_component(candidates: DataFrame) -> DataFrame:
    """Set each pool's ``host`` to its current largest component, merging pools that end up with the same host."""
    sizes = candidates.groupBy(col("host").alias("node"), "component").count()
    hosts = materialize(
        sizes.groupBy("node").agg(_largest_component().alias("component"))
    )
    return materialize(
        map_nodes_to_components(candidates, "host", hosts).dropDuplicates(
            ["host", "node"]
        )
    )


def _find_tile_edges(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, config)

    # Without this repartition, Spark would keep the partitioning by host and process all of a pool's tiles in one task.
    repartitioned = tiles.repartitionByRange(
        get_shuffle_partitions(tiles.sparkSession), "host", "share", "tile"
    )
    return repartitioned.groupBy("host", "share", "tile").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _prune_candidates(
    pools: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pool members, with their shingles, whose Jaccard upper bound meets the threshold.

    A node's intersection with a match is at most the shingles it shares with any other node, and the match is at
    least as large as the pool's smallest candidate. This prunes large buckets of short texts that share only
    boilerplate.
    """
    pooled_sets = shingle_sets.join(pools, "node", "semi")
    shingle_nodes = (
        pooled_sets.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
    )
    unshared_counts = (
        shingle_nodes.filter("node = last")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    size = F.size("shingles").cast("bigint")
    max_intersection = size - coalesce("unshared", lit(0))
    candidates = pooled_sets.join(unshared_counts, "node", "left").filter(
        config.reached_by(max_intersection, size)
    )
    candidates = materialize(pools.join(candidates, "node"))
    min_sizes = materialize(
        candidates.groupBy("host").agg(F.min(size).alias("smallest"))
    )
    min_union = size + col("smallest") - max_intersection
    return materialize(
        candidates.join(min_sizes, "host").filter(
            config.reached_by(max_intersection, min_union)
        )
    )


def _compute_tile_layouts(candidates: DataFrame, blocks_per_shard: int) -> DataFrame:
    """Compute each multi-component pool's shard count (``shares``) and its non-host and host blocks per shard."""
    is_non_host = col("component") != col("host")
    size = F.size("shingles")
    num_shards = ceil(F.sum(size) / (blocks_per_shard * SHINGLES_PER_BLOCK))

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, size).otherwise(0)) / num_shards / SHINGLES_PER_BLOCK
        )

    layouts = candidates.groupBy("host").agg(
        num_shards.alias("shares"),
        count_blocks(is_non_host).alias("guest_blocks"),
        count_blocks(~is_non_host).alias("host_blocks"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    return materialize(layouts.filter("is_mixed"))


def _build_tiles(candidates: DataFrame, layouts: DataFrame) -> DataFrame:
    """Split each shard into blocks, non-host blocks first, and pair each non-host block with every later block."""
    is_non_host = col("component") != col("host")
    shard = pmod(xxhash64("node", "shares"), "shares")
    non_host_blocks = col("guest_blocks")
    host_blocks = col("host_blocks")
    node_hash = xxhash64("node")
    block = when(is_non_host, pmod(node_hash, non_host_blocks)).otherwise(
        non_host_blocks + pmod(node_hash, host_blocks)
    )
    # A single-block shard is paired with an empty second block.
    num_partners = when(
        is_non_host, greatest(non_host_blocks + host_blocks, lit(2))
    ).otherwise(non_host_blocks)
    return (
        candidates.join(layouts, "host")
        .withColumns({"share": shard, "block": block})
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .filter("block != partner")
        .select(
            "host",
            "share",
            sort_array(array("block", "partner")).alias("tile"),
            "component",
            "shingles",
        )
    )


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each non-host node with every node in the tile and return one edge per component merge."""
    shingle_sets = tile["shingles"].combine_chunks()
    offsets = get_offsets(shingle_sets)
    sizes = np.diff(offsets)
    unique_shingles, codes = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True
    )
    components = tile["component"].to_numpy().copy()
    edges = []
    for centre in np.flatnonzero(components != tile["host"].to_numpy()):
        in_centre = np.zeros(len(unique_shingles), bool)
        in_centre[codes[offsets[centre] : offsets[centre + 1]]] = True
        overlap = np.add.reduceat(in_centre[codes], offsets[:-1], dtype=np.int64)
        src = components[centre]
        matched = np.unique(
            components[
                config.reached_by(overlap, sizes + sizes[centre] - overlap)
                & (components != src)
            ]
        )
        edges += [(src, dst) for dst in matched]
        components[np.isin(components, matched)] = src
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})
