"""Word shingle sets and their MinHash signatures."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gustline.llm.batches import (
    split_batches,
    hash_tuples,
    to_list_array,
    run_starts,
    split_words,
)

BATCH_BYTES = 2 * 2**20
# Number of shingles permuted at once, small enough for the products to stay in the CPU cache.
_STRIDE = 1024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle of all its words. A text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.bincount(words.rows, minlength=len(texts))
    # Zero-pad after each text so that a short text still fills one window.
    padded = np.zeros(len(words.codes) + len(texts) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.rows * width] = words.distinct_hashes()[
        words.codes
    ]
    window_hashes = hash_tuples(
        padded[offset : len(padded) - width + 1 + offset] for offset in range(width)
    ).view(np.int64)
    starts = np.cumsum(lengths + width) - (lengths + width)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    sorted_hashes = (
        np.sort(window_hashes[start : start + count])
        for start, count in zip(starts, counts)
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def shingle_table(texts: DataFrame, width: int) -> DataFrame:
    """Map (``node``, ``text``) rows to (``node``, ``shingles``) rows."""
    return texts.mapInArrow(
        partial(_shingle_batches, width), "node bigint, shingles array<bigint>"
    )


def minhash_signatures(sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Return ``num_hashes`` MinHash values per set. Each odd multiplier permutes the low 32 bits of the hashes."""
    multipliers = (hash_tuples([np.arange(num_hashes)]).astype(np.uint32) | 1)[:, None]
    signatures = np.full((len(sets), num_hashes), 2**32 - 1, np.uint32)
    for row, shingles in zip(signatures, sets):
        for start in range(0, len(shingles), _STRIDE):
            np.minimum(
                row,
                (multipliers * shingles[start : start + _STRIDE].astype(np.uint32)).min(
                    axis=1
                ),
                out=row,
            )
    return signatures


def meets_jaccard_threshold(intersection_size, total_size, threshold_pct: int):
    """Return whether two sets reach ``threshold_pct`` Jaccard similarity. ``total_size`` is the sum of their sizes.

    Accepts arrays or columns of 64-bit integers, so the comparison is exact at the threshold.
    """
    return (100 + threshold_pct) * intersection_size >= threshold_pct * total_size


def _shingle_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BATCH_BYTES):
        sets = shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shingles": to_list_array(np.concatenate(sets), map(len, sets)),
            }
        )
