"""Compact encoding of partial counts for shuffling.

Nearly every word in a corpus starts a new trigram, so one row per trigram would take several times the space of the
text. Each task therefore pre-aggregates its counts and sends each shard one row of separately compressed byte planes.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from gustline.llm.batches import hash_tuples, downcast_unsigned, run_starts
from gustline.llm.hash_arrays import ShardedHashTable

SHARD_BLOCK_SCHEMA = "shard int, planes array<array<binary>>"
SHARD_BLOCK_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "planes": pa.list_(pa.list_(pa.binary()))}
)
_MAX_BUFFERED_KEYS = 900_000


class Tallies(NamedTuple):
    """Non-negative integer columns: the grouping ``keys`` and the ``counts`` to sum by key."""

    keys: list[np.ndarray]
    counts: list[np.ndarray]

    def summed(self, order: np.ndarray) -> tuple["Tallies", np.ndarray]:
        """Sum counts over runs of equal keys in ``order``; also return the original index of each run's first row."""
        keys = [column[order] for column in self.keys]
        starts = run_starts(*keys)
        counts = [
            np.add.reduceat(column[order], starts, dtype=np.uint64)
            for column in self.counts
        ]
        return (
            Tallies(
                [column[starts] for column in keys],
                [downcast_unsigned(column) for column in counts],
            ),
            order[starts],
        )


def pack(
    partials: Iterable[Tallies], table: ShardedHashTable
) -> Iterator[pa.RecordBatch]:
    """Encode counts as blocks for the shards of ``table``. Sharding by full key avoids skew from frequent words."""
    buffer = []
    for partial in partials:
        buffer.append(partial)
        if sum(len(tallies.keys[0]) for tallies in buffer) >= _MAX_BUFFERED_KEYS:
            yield _encode_shard_blocks(_concat_tallies(buffer), table)
            buffer = []
    if buffer:
        yield _encode_shard_blocks(_concat_tallies(buffer), table)


def unpack(
    blocks: pa.Table, num_key_cols: int, num_count_cols: int
) -> tuple[np.ndarray, Tallies]:
    """Decode and merge one shard's blocks, returning the sorted key hashes and the totals in the same order."""
    partials = [[np.zeros(0, np.uint8)] * (num_key_cols + num_count_cols)]
    for block in blocks["planes"].drop_null():
        deltas, *other_cols = map(_from_byte_planes, block.as_py())
        partials.append([np.cumsum(deltas, dtype=deltas.dtype), *other_cols])
    tallies = _concat_tallies(
        [
            Tallies(columns[:num_key_cols], columns[num_key_cols:])
            for columns in partials
        ]
    )
    hashes = hash_tuples(tallies.keys)
    totals, first_indices = tallies.summed(np.argsort(hashes))
    return hashes[first_indices], totals


def _concat_tallies(partials: list[Tallies]) -> Tallies:
    return Tallies(
        *(
            [np.concatenate(chunks) for chunks in zip(*field)]
            for field in zip(*partials)
        )
    )


def _encode_shard_blocks(tallies: Tallies, table: ShardedHashTable) -> pa.RecordBatch:
    """Encode one block per shard, sorted by its first column (delta-encoded) and then by hash to group equal keys."""
    hashes = hash_tuples(tallies.keys)
    shards = table.shard_of(hashes)
    totals, first_indices = tallies.summed(
        np.argsort(
            _composite_sort_key(shards, _composite_sort_key(tallies.keys[0], hashes))
        )
    )
    shards, (first_col, *other_cols) = (
        shards[first_indices],
        totals.keys + totals.counts,
    )
    starts = run_starts(shards)
    deltas = first_col - np.roll(first_col, 1)
    deltas[starts] = first_col[starts]

    compress = zstandard.ZstdCompressor(level=1).compress
    columns = [
        column.view(np.uint8).reshape(-1, column.itemsize).T
        for column in (deltas, *other_cols)
    ]
    planes = [
        [
            [compress(plane[start:stop].tobytes()) for plane in column]
            for column in columns
        ]
        for start, stop in pairwise([*starts, len(shards)])
    ]
    return pa.record_batch(
        {"shard": shards[starts], "planes": planes}, schema=SHARD_BLOCK_ARROW_SCHEMA
    )


def _composite_sort_key(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Return 64-bit keys that sort by ``primary``, then by as many leading bits of ``secondary`` as fit."""
    bits = int(primary.max(initial=1)).bit_length()
    return primary.astype(np.uint64) << (64 - bits) | secondary >> (bits - 1) >> 1


def _from_byte_planes(planes: list[bytes]) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    stacked = np.column_stack(
        [np.frombuffer(decompress(plane), np.uint8) for plane in planes]
    )
    return stacked.view(f"<u{len(planes)}").ravel()
