"""Executor-side helpers for tokenizing and hashing text in Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-row overhead added to the text size, so that long runs of empty strings are also split.
_ROW_BYTES = 64
# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in input order: word i is ``distinct[codes[i]]`` and comes from row ``rows[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured. A task holds four copies of each batch in memory."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "8m")


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` of text each. A single text is never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    total_bytes = end_offsets.max(initial=1)
    boundaries = (
        np.flatnonzero(
            np.diff(
                (end_offsets - 1) * round(total_bytes / target_bytes) // total_bytes
            )
        )
        + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
        if stop > start
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of text to bound a task's memory usage."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch[column], target_bytes)
        )
        pa.default_memory_pool().release_unused()


def hash_tuples(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each row across the integer ``columns``."""
    state = np.uint64(_INCREMENT)
    for column in columns:
        state = state ^ column.astype(np.uint64, copy=False)
        state *= np.uint64(_FIRST_FACTOR)
        state ^= state >> np.uint64(29)
    state *= np.uint64(_SECOND_FACTOR)
    state ^= state >> np.uint64(32)
    return state


def downcast_unsigned(column: np.ndarray) -> np.ndarray:
    """Downcast the column to the smallest unsigned dtype that fits its values."""
    return column.astype(np.min_scalar_type(column.max(initial=0)), copy=False)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *lengths]), pa.int32()), values
    )
