"""Approximate nearest neighbour search by cosine similarity, using random rotation and binary quantization.

This follows RaBitQ (Gao and Long, SIGMOD 2024). Each unit vector is centred, randomly rotated and quantized to its
sign bits. With two correction scalars those bits give an unbiased estimate of any inner product, and a third scalar
bounds the estimate's error. Only vectors whose upper bound reaches a query's top exact scores are reranked.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.batches import to_list_array
from gustline.workspace import materialize

# Batch sizes: queries per estimation batch, and vector components per batch of exactly scored pairs.
_QUERY_STRIDE, _PAIR_COMPONENTS = 128, 2**20
# Allow for rounding error, since estimates are computed in single precision.
_ROUNDING_TOLERANCE = 1e-5
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class BitIndex:
    """An index of ``size`` binary-quantized vectors.

    ``rows`` has ``vec_id``, ``vector``, the bit-packed ``code``, and its ``scale``, ``offset`` and ``error``.
    """

    rows: DataFrame
    size: int
    centre: np.ndarray
    rotation: np.ndarray


def build_index(embeddings: DataFrame, min_bits: int = 256, seed: int = 0) -> BitIndex:
    """Quantize ``embeddings`` (``vec_id``, ``embedding``) to one bit per dimension, with at least ``min_bits`` bits.

    Rows with a null id are skipped, as are vectors that are null, zero, contain a null or non-finite component, or
    do not have the most common dimension. Duplicate ids resolve to the lexicographically smallest vector.
    """
    vectors = materialize(_select_valid_vectors(embeddings))
    dimension_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, size = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = vectors.filter(F.size("vector") == dimensions)

    sums = (
        vectors.mapInArrow(_sum_unit_vectors, "axis bigint, total double")
        .groupBy("axis")
        .sum("total")
    )
    centre = np.zeros(dimensions)
    for axis, total in sums.collect():
        # Round away differences caused by summation order, so the codes do not depend on partitioning.
        centre[axis] = round(total / size, 4)
    bits = 64 * math.ceil(max(dimensions, min_bits) / 64)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, dimensions))
    ).Q.T

    schema = f"{vectors.schema.toDDL()}, code array<bigint>, scale float, offset float, error float"
    return BitIndex(
        vectors.mapInArrow(partial(_encode, centre, rotation), schema),
        size,
        centre,
        rotation,
    )


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int,
    sigmas: float = 3.0,
    block_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    ``queries`` follows the input rules of ``build_index``, and a query never matches its own id. Ties are broken by
    the smaller ``vec_id``; with fewer than ``k`` candidates, all are returned. A true neighbour is missed only if
    its score is underestimated by more than ``sigmas`` standard errors.

    Both sides are hash-partitioned into blocks of about ``block_bytes``, and each task processes one pair of blocks.
    Neither side has to fit on one machine, and a task emits at most ``k`` rows per query.
    """
    dimensions, bits = index.rotation.shape
    valid_queries = materialize(
        _select_valid_vectors(queries).filter(F.size("vector") == dimensions)
    )
    block_rows = max(1, block_bytes // (8 * dimensions + 4 * bits))
    n_blocks = {
        "index": math.ceil(index.size / block_rows) or 1,
        "query": math.ceil(valid_queries.count() / block_rows) or 1,
    }

    def group_by_tile(rows: DataFrame, side: str, other_side: str):
        bucketed = rows.withColumn(
            side, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks[side])).cast("int")
        )
        replicated = bucketed.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_side] - 1)))
        )
        return replicated.groupBy("index", "query")

    search_tile = partial(_search_tile, index.centre, index.rotation, k, sigmas)
    tiles = group_by_tile(valid_queries, "query", "index").cogroup(
        group_by_tile(index.rows, "index", "query")
    )
    candidates = tiles.applyInArrow(
        lambda left, right: search_tile(left, right), _RESULT_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    dtype = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast(dtype)
    ).toDF("vec_id", "vector")
    is_finite_nonzero = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
        "vector", lambda x: x != 0
    )
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite_nonzero)
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _vectors_and_norms(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their L2 norms. Power-of-two scaling is exact and keeps squares in range."""
    vectors = _to_matrix(column).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors, norms = _vectors_and_norms(column)
    return vectors / norms[:, None]


def _sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        totals = _normalize_vectors(batch["vector"]).sum(axis=0)
        yield pa.record_batch({"axis": np.arange(len(totals)), "total": totals})


def _encode(
    centre: np.ndarray, rotation: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bits = rotation.shape[1]
    for batch in filter(len, batches):
        residuals = _normalize_vectors(batch["vector"]) - centre
        rotated = residuals @ rotation
        squared_norms = (residuals * residuals).sum(axis=1)
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        # The scaled sign vector equals the residual plus an orthogonal error vector with a uniformly random direction.
        error = np.sqrt(np.maximum(bits * scale**2 - squared_norms, 0) / (bits - 1))
        code = np.packbits(rotated > 0).view(np.int64)
        encoded = batch.append_column(
            "code", to_list_array(code, [bits // 64] * len(batch))
        )
        for name, values in {
            "scale": scale,
            "offset": residuals @ centre,
            "error": error,
        }.items():
            encoded = encoded.append_column(name, pa.array(values.astype(np.float32)))
        yield encoded


def _search_tile(
    centre: np.ndarray,
    rotation: np.ndarray,
    k: int,
    sigmas: float,
    queries: pa.Table,
    block: pa.Table,
) -> pa.Table:
    results = [
        pa.table(
            {
                "query_id": np.zeros(0, np.int64),
                "vec_id": np.zeros(0, np.int64),
                "score": np.zeros(0),
            }
        )
    ]
    if not len(block):
        return results[0]
    ids, scale, offset, error = (
        block[name].to_numpy() for name in ("vec_id", "scale", "offset", "error")
    )
    is_positive = np.unpackbits(_to_matrix(block["code"]).view(np.uint8), axis=1).view(
        bool
    )
    scaled_signs = np.where(is_positive, scale[:, None], -scale[:, None])
    stored = _vectors_and_norms(block["vector"])

    for start in range(0, len(queries), _QUERY_STRIDE):
        batch = queries.slice(start, _QUERY_STRIDE)
        unit_vectors = _normalize_vectors(batch["vector"])
        rotated = ((unit_vectors - centre) @ rotation).astype(np.float32)
        estimates = rotated @ scaled_signs.T + offset
        estimates += (unit_vectors @ centre).astype(np.float32)[:, None]
        rerank = partial(
            _rerank,
            batch["vec_id"].to_numpy(),
            _vectors_and_norms(batch["vector"]),
            ids,
            stored,
            k,
        )

        # The k-th best exact score among the top candidates is the pruning threshold for all other upper bounds.
        n_candidates = min(len(ids), 4 * k)
        columns = np.argpartition(estimates, -n_candidates, axis=1)[
            :, -n_candidates:
        ].ravel()
        rows, columns, scores, ranks = rerank(
            np.repeat(np.arange(len(batch)), n_candidates), columns
        )
        thresholds = np.full(len(batch), -np.inf, np.float32)
        thresholds[rows[ranks == k - 1]] = scores[ranks == k - 1] - _ROUNDING_TOLERANCE

        estimates += np.outer(sigmas * np.linalg.norm(rotated, axis=1), error)
        estimates[rows, columns] = np.inf
        rows, columns, scores, _ = rerank(*np.nonzero(estimates >= thresholds[:, None]))
        results.append(
            pa.table(
                {
                    "query_id": batch["vec_id"].take(rows),
                    "vec_id": ids[columns],
                    "score": scores,
                }
            )
        )
    return pa.concat_tables(results)


def _rerank(
    query_ids, asked, ids, stored, k: int, rows: np.ndarray, columns: np.ndarray
) -> list[np.ndarray]:
    """Score pairs exactly and return the row, column, score and 0-based rank of each query's top ``k``.

    ``asked`` and ``stored`` are the ``(vectors, norms)`` of the queries and of the index block, respectively.
    """
    is_not_self = query_ids[rows] != ids[columns]
    rows, columns = rows[is_not_self], columns[is_not_self]
    (queries, query_norms), (vectors, norms) = asked, stored
    scores = np.empty(len(rows))
    stride = max(1, _PAIR_COMPONENTS // vectors.shape[1])
    for start in range(0, len(rows), stride):
        left = rows[start : start + stride]
        right = columns[start : start + stride]
        dot_products = (queries[left] * vectors[right]).sum(axis=1)
        scores[start : start + stride] = dot_products / (
            query_norms[left] * norms[right]
        )
    order = np.lexsort((ids[columns], -scores, rows))
    ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    return [
        values[ranks < k]
        for values in (rows[order], columns[order], scores[order], ranks)
    ]
