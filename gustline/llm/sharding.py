"""Balanced sharding by consistent hashing with bounded loads, using built-in Spark functions.

Each shard owns many virtual nodes on a hash ring, and a row maps to the first node at or after the hash of its key.
If that shard is full, the row overflows clockwise. All rows in an arc follow the same path, so overflow is resolved
from one count per arc, regardless of table size. A row's rank within its arc then determines its shard and slot.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.columns import exact_column
from gustline.llm.columns import nested_literal, unwrap_row, wrap_row
from gustline.operators.skew import find_hot_keys, null_safe_join, lookup
from gustline.workspace import materialize

# Rows are ranked within cells defined by this many leading hash bits, which keeps window partitions small.
_CELL_BITS = 16
_CELL_KEYS = ["arc", "cell", "part"]
_RUNS_SCHEMA = "array<struct<arc:int,start:bigint,stop:bigint,shard:int,first_slot:bigint,hops:int>>"


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard``, its contiguous zero-based ``slot`` in that shard, and its overflow ``hops``.

    Without ``slack``, shard sizes differ by at most one row. With it, a shard may exceed the mean size by that
    fraction, and fewer rows move when shards or rows are added. Null is treated as a regular key. Rows with the same
    key start at the same position and overflow as shards fill. Existing columns with these three names are replaced.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    points, owners = zip(*_build_hash_ring(num_shards, virtual_nodes))
    positioned = _with_ring_position(df, key, points)
    cells = positioned.groupBy(*_CELL_KEYS).count()
    cell_offset = F.sum("count").over(
        Window.partitionBy("arc").orderBy(F.desc("cell"), "part")
    ) - F.col("count")
    cells = materialize(cells.withColumn("earlier", cell_offset))
    arc_counts = dict(cells.groupBy("arc").sum("count").collect())

    runs = list(
        _allocate_slots(
            arc_counts,
            owners,
            _shard_capacities(sum(arc_counts.values()), num_shards, slack),
        )
    )
    runs_df = df.sparkSession.range(1, numPartitions=1).select(
        F.inline(nested_literal(runs, _RUNS_SCHEMA))
    )
    rank_in_cell = F.row_number().over(
        Window.partitionBy(*_CELL_KEYS).orderBy(F.desc("position"), "content")
    )
    ranked = lookup(
        positioned, cells.drop("count"), _CELL_KEYS, sizes=cells
    ).withColumn("rank", F.col("earlier") + rank_in_cell - 1)
    assigned = ranked.join(F.broadcast(runs_df), "arc").filter(
        "rank >= start AND rank < stop"
    )
    slot = F.col("first_slot") + F.col("rank") - F.col("start")
    return unwrap_row(assigned, shard=F.col("shard"), slot=slot, hops=F.col("hops"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet, partitioned by shard and sorted by slot. ``path`` must not exist."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return (position, shard) pairs in ring order. A shard's positions do not depend on the number of shards."""
    nodes = (
        (shard, node) for shard in range(num_shards) for node in range(virtual_nodes)
    )
    return sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
        for shard, node in nodes
    )


def _with_ring_position(df: DataFrame, key: str, points: Sequence[int]) -> DataFrame:
    """Add each row's ring ``position``, arc and cell. Hot keys are salted with their input partition ID in ``part``."""
    hashable_cols = [
        exact_column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    positioned = wrap_row(
        df,
        position=F.xxhash64(exact_column(key).cast("string")),
        content=F.xxhash64(*hashable_cols),
    )
    hot_keys = find_hot_keys(positioned, ["position"])
    if hot_keys is None:
        positioned = positioned.withColumn("part", F.lit(-1))
    else:
        with_partition_id = positioned.withColumn("part", F.spark_partition_id())
        flagged = null_safe_join(
            with_partition_id,
            hot_keys.withColumn("hot", F.lit(True)),
            ["position"],
            "left",
        )
        positioned = materialize(
            flagged.withColumn(
                "part", F.when(F.col("hot"), F.col("part")).otherwise(-1)
            )
        )
    position = F.col("position")
    return positioned.withColumns(
        {
            "arc": _find_arc_index(position, points),
            "cell": F.shiftright(position, 64 - _CELL_BITS),
        }
    )


def _find_arc_index(position: Column, points: Sequence[int]) -> Column:
    """Binary search for the index of the first point at or after ``position``, wrapping around after the last."""
    ring = nested_literal(list(points), "array<bigint>")
    strides = F.lit([2**bit for bit in reversed(range(len(points).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(ring, index + stride - 1) < position, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance) % len(points)


def _shard_capacities(total_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * total_rows / num_shards)] * num_shards
    return [
        total_rows // num_shards + (shard < total_rows % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_slots(
    arc_counts: Mapping[int, int], owners: Sequence[int], capacities: Sequence[int]
) -> Iterator[dict]:
    """Yield the rank ranges of each arc with their assigned shard and first slot.

    All pending rows advance one virtual node per iteration. A shard that cannot fit all incoming rows accepts the
    same fraction from each arc, so a small change in load only shifts each range boundary slightly.
    """
    pending, loads, hops = dict(sorted(arc_counts.items())), [0] * len(capacities), 0
    while pending:
        arcs_by_shard = defaultdict(list)
        for arc in pending:
            arcs_by_shard[owners[(arc + hops) % len(owners)]].append(arc)
        for shard, arcs in arcs_by_shard.items():
            offsets = list(accumulate((pending[arc] for arc in arcs), initial=0))
            accepted = min(offsets[-1], capacities[shard] - loads[shard])
            for arc, (lower, upper) in zip(
                arcs, pairwise(offset * accepted // offsets[-1] for offset in offsets)
            ):
                if allocated := upper - lower:
                    start = arc_counts[arc] - pending[arc]
                    rank_range = {"arc": arc, "start": start, "stop": start + allocated}
                    yield {
                        **rank_range,
                        "shard": shard,
                        "first_slot": loads[shard],
                        "hops": hops,
                    }
                    loads[shard] += allocated
                    pending[arc] -= allocated
        pending = {arc: count for arc, count in pending.items() if count}
        hops += 1
