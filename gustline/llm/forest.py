"""An LSH forest over MinHash signatures.

Each tree sorts the signatures starting from a different offset. Similar texts share long prefixes, so they are
adjacent in some tree. A region is an LSH bucket: all signatures that share a prefix of the minimum depth.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.batches import hash_tuples
from gustline.llm.shingles import minhash_signatures
from gustline.operators.skew import lookup
from gustline.workspace import materialize

# Number of tree levels in a path below its region. Each level uses one byte of a MinHash value.
_PATH_LEVELS = 7


@dataclass(frozen=True)
class LSHForest:
    """Forest parameters: number of ``trees``, region prefix ``depth``, and initial ``neighbours`` compared per text."""

    trees: int = 32
    depth: int = 5
    neighbours: int = 2

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share no region (3e-6 at 0.8 by default)."""
        return (1 - similarity**self.depth) ** self.trees

    def keys(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute the region and the path below it for each shingle set and tree."""
        signatures = minhash_signatures(shingle_sets, self.trees * self.depth)
        offsets = np.arange(self.trees) * self.depth
        levels = [
            signatures[:, (offsets + level) % signatures.shape[1]]
            for level in range(self.depth + _PATH_LEVELS)
        ]
        paths = np.zeros((len(shingle_sets), self.trees), np.int64)
        for level in levels[self.depth :]:
            paths = paths << 8 | level & 0xFF
        return hash_tuples([offsets, *levels[: self.depth]]).view(np.int64), paths


def region_members(node_keys: DataFrame) -> DataFrame:
    """Sort the trees and return one row per ``node`` in each ``region`` that has more than one member.

    ``node_keys`` holds each node's ``regions`` and ``paths``. In the result, ``peer`` is the adjacent node with the
    longest common prefix, and ``depth`` is that prefix's length in levels, starting at the region. ``leader`` is the
    region's member with the highest total depth across all trees: among near-duplicates, the closest to the original.

    Rows are range-partitioned by region, path and node, so a skewed region is spread over as many tasks as needed.
    """
    entries = node_keys.select(
        "node", F.inline(F.arrays_zip("regions", "paths")).alias("region", "path")
    )
    ordered = entries.repartitionByRange("region", "path", "node").sortWithinPartitions(
        "region", "path", "node"
    )
    matches = materialize(
        ordered.mapInArrow(
            _filter_adjacent_entries,
            "node bigint, region bigint, peer bigint, depth bigint",
        )
    )
    leader_score = F.struct(
        F.sum("depth").over(Window.partitionBy("node")).alias("depth"), "node"
    )
    by_region = matches.withColumn("standing", leader_score).groupBy("region")
    stats = by_region.agg(
        F.max("standing").alias("best"), F.count("*").alias("members")
    ).filter("members > 1")
    leaders = stats.select(
        "region",
        F.col("best.node").alias("leader"),
        F.col("best.depth").alias("leader_depth"),
    )
    return materialize(lookup(matches, materialize(leaders), ["region"]))


def candidate_pairs(members: DataFrame, forest: LSHForest) -> DataFrame:
    """Return (``node``, ``peer``) pairs of each node with its longest-prefix neighbours in any tree and its top leader.

    The match depth adapts to region density. A node with one weak match is paired at the minimum depth, while a node
    in a dense region is paired only on long prefixes, so there are a few pairs per node regardless of region size.
    """
    peers_by_depth = F.sort_array(F.collect_list(F.struct("depth", "peer")), asc=False)[
        "peer"
    ]
    neighbours = F.slice(
        F.array_distinct(F.array_compact(peers_by_depth)), 1, forest.neighbours
    )
    leader = F.max(F.struct("leader_depth", "leader"))["leader"]
    candidates = members.groupBy("node").agg(
        F.array_append(neighbours, leader).alias("peers")
    )
    pairs = candidates.select("node", F.explode("peers").alias("peer")).filter(
        "node != peer"
    )
    endpoints = F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias(
        "peer"
    )
    return materialize(pairs.select(*endpoints).distinct())


def _filter_adjacent_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep entries with a neighbour in their region, and batch boundary entries, which may have one in another batch."""
    for batch in filter(len, batches):
        nodes, regions, paths = (
            batch[name].to_numpy() for name in ("node", "region", "path")
        )
        path_diffs = paths[1:] ^ paths[:-1]
        prefix_lengths = sum(
            path_diffs >> (8 * level) == 0 for level in range(_PATH_LEVELS + 1)
        )
        prefix_lengths[regions[1:] != regions[:-1]] = 0
        prev_depths = np.pad(prefix_lengths, (1, 0))
        next_depths = np.pad(prefix_lengths, (0, 1))
        depths = np.maximum(prev_depths, next_depths)
        peers = pa.array(
            np.where(prev_depths >= next_depths, np.roll(nodes, 1), np.roll(nodes, -1)),
            mask=depths == 0,
        )
        keep_mask = depths > 0
        keep_mask[[0, -1]] = True
        yield pa.record_batch(
            {"node": nodes, "region": regions, "peer": peers, "depth": depths}
        ).filter(keep_mask)
