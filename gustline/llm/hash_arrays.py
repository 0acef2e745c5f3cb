"""Lookup tables from 64-bit hashes to a few integers, stored as sorted arrays in files that workers memory-map."""

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark import SparkFiles

from gustline.llm.batches import hash_tuples, downcast_unsigned, run_starts

# A shard's bucket index has one entry per 16 to 32 keys.
_RUN_BITS = 5


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table with ``width`` values per key, stored in ``shards`` files under the URI ``folder``.

    Each file is sorted by key. The leading bits of a key are implied by the bucket index ``starts``, and the next
    ``tail_bits`` are stored as a fingerprint. With 32 bits, about 1 in 2**27 lookups of missing keys is a false
    positive. Values are dictionary-encoded because counts repeat.
    """

    folder: str
    shards: int
    width: int
    tail_bits: int = 32
    _opened: dict = field(default_factory=dict, compare=False, repr=False)

    def __getstate__(self) -> dict:
        return {**vars(self), "_opened": {}}

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        num_shards = np.uint64(self.shards)
        return (keys - keys // num_shards * num_shards).astype(
            np.min_scalar_type(self.shards)
        )

    def write(self, shard: int, keys: np.ndarray, values: Sequence[np.ndarray]) -> None:
        """Write a shard's sorted ``keys`` and their values. The write is atomic and idempotent across task retries."""
        bucket_bits = max(1, len(keys).bit_length() - _RUN_BITS)
        buckets, fingerprints = self._split(keys, bucket_bits)
        encoded = pa.array(hash_tuples(values)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        row_by_code = np.zeros(len(encoded.dictionary), np.intp)
        row_by_code[codes] = np.arange(len(keys))
        arrays = {
            "starts": np.searchsorted(buckets, np.arange(2**bucket_bits + 1)).astype(
                np.uint32
            ),
            "tails": fingerprints,
            "codes": downcast_unsigned(codes),
            "values": downcast_unsigned(
                np.concatenate(
                    [column[row_by_code] for column in values], dtype=np.int64
                )
            ),
        }
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        fs, path = self._locate(shard)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(temp_path, path)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the values for ``keys`` as a ``(width, len(keys))`` array, with zeros for missing keys."""
        result = np.zeros((self.width, len(keys)), np.int64)
        shard_ids = self.shard_of(keys)
        sort_order = np.argsort(shard_ids, kind="stable")
        for start, stop in pairwise([*run_starts(shard_ids[sort_order]), len(keys)]):
            positions = sort_order[start:stop]
            offsets, fingerprints, codes, values = self._arrays(
                int(shard_ids[positions[0]])
            )
            hits, slots = _search_buckets(
                offsets,
                fingerprints,
                *self._split(keys[positions], (len(offsets) - 1).bit_length() - 1),
            )
            result[:, positions[hits]] = values.reshape(self.width, -1).take(
                codes[slots], axis=1
            )
        return result

    def tally(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first value of each distinct value tuple in a shard, and the number of keys with that tuple."""
        _, _, codes, values = self._arrays(shard)
        return values.reshape(self.width, -1)[0].astype(np.int64), np.bincount(codes)

    def _split(
        self, keys: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = keys << np.uint64(bucket_bits) >> np.uint64(64 - self.tail_bits)
        return (keys >> np.uint64(64 - bucket_bits)).astype(
            np.intp
        ), fingerprints.astype(f"uint{self.tail_bits}")

    def _locate(self, shard: int) -> tuple[pyarrow.fs.FileSystem, str]:
        return pyarrow.fs.FileSystem.from_uri(f"{self.folder}/shard-{shard:06d}.arrow")

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self._opened:
            with pa.memory_map(resolve_local_path(*self._locate(shard))) as mapped_file:
                batch = pa.ipc.open_file(mapped_file).get_batch(0)
            self._opened[shard] = [column.values.to_numpy() for column in batch.columns]
        return self._opened[shard]


def resolve_local_path(fs: pyarrow.fs.FileSystem, path: str) -> str:
    """Return a local path to the file, downloading it once per executor if it is in remote storage.

    Downloads are cached in the application's ``SparkFiles`` directory, which Spark cleans up. A new executor
    downloads its own copy.
    """
    if isinstance(fs, pyarrow.fs.LocalFileSystem):
        return path
    cache_path = os.path.abspath(
        os.path.join(
            SparkFiles.getRootDirectory(), xxhash.xxh3_128_hexdigest(path.encode())
        )
    )
    if not os.path.exists(cache_path):
        temp_path = f"{cache_path}.{uuid.uuid4().hex}"
        pyarrow.fs.copy_files(path, temp_path, source_filesystem=fs)
        os.replace(temp_path, cache_path)
    return cache_path


def _search_buckets(
    offsets: np.ndarray,
    fingerprints: np.ndarray,
    buckets: np.ndarray,
    queries: np.ndarray,
) -> list[np.ndarray]:
    """Run a vectorized binary search for each query in its bucket. Return the matching query indices and their slots."""
    slots = offsets[buckets].astype(np.intp)
    ends = offsets[buckets + 1].astype(np.intp)
    for bit in reversed(range(int((ends - slots).max()).bit_length())):
        probes = slots + (2**bit - 1)
        slots += (
            (probes < ends) & (fingerprints.take(probes, mode="clip") < queries)
        ).astype(np.intp) << bit
    in_bounds = np.flatnonzero(slots < ends)
    hits = in_bounds[fingerprints[slots[in_bounds]] == queries[in_bounds]]
    return [hits, slots[hits]]
