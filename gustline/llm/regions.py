"""Exact similarity matching in LSH forest regions that still span several components after neighbour comparison.

The regions around a component largely overlap across trees, so they are merged into one candidate group
(``family``) and compared once. Each group is split into blocks that fit in a task. Members of the group's own
component are never compared with each other, and members with too many unique shingles to match any other are
pruned first. This keeps comparisons few even for huge groups of duplicates or of texts that only share a passage.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.components import with_component
from gustline.llm.shingles import meets_jaccard_threshold
from gustline.operators.skew import lookup, task_rows
from gustline.workspace import materialize

# Fixed cost added to each member's shingle count, which bounds the number of short texts in a block.
_MEMBER_WEIGHT = 256


def find_remaining_links(
    members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
) -> DataFrame:
    """Return ``node``-``peer`` edges connecting all components that have similar members in the same region."""
    block_weight = max(1, task_rows(members.sparkSession) // 4)
    candidates = materialize(
        _build_candidate_groups(members, components).join(shingle_sets, "node")
    )
    group_sizes = materialize(_compute_group_sizes(candidates))
    is_large = F.col("inside") + F.col("outside") > block_weight
    if not group_sizes.filter(is_large).isEmpty():
        candidates = _prune_unmatchable_members(
            candidates, group_sizes.filter(is_large), threshold_pct
        )
        group_sizes = materialize(_compute_group_sizes(candidates))
    tiles = _assign_tiles(
        lookup(candidates, group_sizes.filter("outside > 0"), ["family"]),
        is_large,
        block_weight,
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold_pct)

    return tiles.groupBy("family", "first", "second").applyInArrow(
        find_links, "node bigint, peer bigint"
    )


def _build_candidate_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes of each multi-component region, keyed by the component of the region's leader."""
    labeled = with_component(members, components)
    regions = labeled.groupBy("region").agg(
        (F.min("component") < F.max("component")).alias("divided"),
        F.max(F.when(F.col("node") == F.col("leader"), F.col("component"))).alias(
            "family"
        ),
    )
    split_regions = materialize(regions.filter("divided").drop("divided"))
    return (
        lookup(labeled, split_regions, ["region"])
        .select("family", "node", "component")
        .distinct()
    )


def _compute_group_sizes(candidates: DataFrame) -> DataFrame:
    """Return each group's weight ``inside`` and ``outside`` its own component, and its ``smallest`` set size."""
    weight = F.size("shingles") + _MEMBER_WEIGHT
    is_inside = F.col("component") == F.col("family")
    return candidates.groupBy("family").agg(
        F.sum(F.when(is_inside, weight).otherwise(0)).alias("inside"),
        F.sum(F.when(is_inside, 0).otherwise(weight)).alias("outside"),
        F.min(F.size("shingles")).alias("smallest"),
    )


def _prune_unmatchable_members(
    candidates: DataFrame, large_groups: DataFrame, threshold_pct: int
) -> DataFrame:
    """Drop members of ``large_groups`` that would miss the threshold even if one set had all their shared shingles."""
    keyed = candidates.withColumn("set_key", F.xxhash64("shingles"))
    members = lookup(keyed, large_groups, ["family"], "semi")
    exploded = members.select(
        "family",
        "set_key",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_counts = exploded.groupBy("family", "shingle").agg(
        F.count("*").alias("uses"),
        F.max("set_key").alias("set_key"),
        F.max("size").cast("bigint").alias("size"),
    )
    unique_counts = lookup(
        shingle_counts.filter("uses = 1").groupBy("family", "set_key", "size").count(),
        large_groups,
        ["family"],
    )
    size = F.col("size")
    min_peer_size = F.greatest("smallest", F.floor(size * threshold_pct / 100))
    unmatchable = unique_counts.filter(
        ~meets_jaccard_threshold(
            size - F.col("count"), size + min_peer_size, threshold_pct
        )
    ).select("family", "set_key")
    return lookup(keyed, materialize(unmatchable), ["family", "set_key"], "anti")


def _assign_tiles(
    candidates: DataFrame, is_large: Column, block_weight: int
) -> DataFrame:
    """Pair each out-of-component block with every block of its group to form tiles. A small group is one tile."""
    outside_blocks = F.ceil(F.col("outside") / block_weight)
    inside_blocks = F.when(is_large, F.ceil(F.col("inside") / block_weight)).otherwise(
        0
    )
    is_inside = is_large & (F.col("component") == F.col("family"))
    hash_bucket = partial(F.pmod, F.xxhash64("node"))
    paired = candidates.select(
        "*",
        F.when(is_inside, outside_blocks + hash_bucket(inside_blocks))
        .otherwise(hash_bucket(outside_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_inside, outside_blocks).otherwise(
                    outside_blocks + inside_blocks
                )
                - 1,
            )
        ).alias("other"),
    )
    tile_keys = F.least("block", "other").alias("first"), F.greatest(
        "block", "other"
    ).alias("second")
    return paired.select("family", *tile_keys, "component", "shingles")


def _link_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Compare each out-of-component set exactly with all others; link each component to its lowest connected ID."""
    shingle_sets = tile["shingles"].combine_chunks()
    components = tile["component"].to_numpy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    codes = (
        shingle_sets.flatten().dictionary_encode().indices.to_numpy().astype(np.intp)
    )
    frequencies = np.bincount(codes)
    shared_counts = np.add.reduceat(frequencies[codes] > 1, offsets, dtype=np.int64)
    labels = components.copy()
    for member in np.flatnonzero(components != tile["family"].to_numpy()):
        total_sizes = sizes + sizes[member]
        if (
            meets_jaccard_threshold(
                np.minimum(shared_counts, shared_counts[member]),
                total_sizes,
                threshold_pct,
            )
            & (labels != labels[member])
        ).any():
            in_member_set = np.zeros(len(frequencies), bool)
            in_member_set[codes[offsets[member] : offsets[member] + sizes[member]]] = (
                True
            )
            matched_labels = labels[
                meets_jaccard_threshold(
                    np.add.reduceat(in_member_set[codes], offsets, dtype=np.int64),
                    total_sizes,
                    threshold_pct,
                )
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return pa.table({"node": components, "peer": labels}).filter(components != labels)
