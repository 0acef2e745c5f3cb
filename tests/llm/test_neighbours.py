import math

import numpy as np
import pytest

from gustline.llm import neighbours, queries
from tests.llm.support import create_df_with_conflicting_columns
from tests.support import create_df, rows_of, sample_data_path

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(result, ids: np.ndarray, vectors: np.ndarray, query_ids, k: int) -> float:
    """Return recall@k, asserting that the scores are exact cosine similarities in descending order."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = rows_of(result), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1) for query_id in sorted(query_ids) for rank in range(k)
    ]
    for query_id in query_ids:
        cosines = dict(
            zip(
                ids[ids != query_id],
                unit_vectors[ids != query_id] @ unit_vectors[ids == query_id][0],
            )
        )
        neighbour_ids, scores = zip(*(row[2:] for row in rows if row[0] == query_id))
        assert list(scores) == pytest.approx(
            sorted((cosines[vec_id] for vec_id in neighbour_ids), reverse=True),
            abs=1e-14,
        )
        hits += len(set(neighbour_ids) & set(sorted(cosines, key=cosines.get)[-k:]))
    return hits / len(rows)


def test_recall_on_sample_data(spark):
    data_dir = sample_data_path("sf0.1")
    embeddings = queries.read_table(spark, data_dir, "embeddings").toPandas()
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    assert (
        recall(
            queries.nearest_neighbours(spark, data_dir),
            ids,
            vectors,
            ids[ids % 50 == 0],
            5,
        )
        >= 0.98
    )


def test_recall_on_clustered_vectors_across_multiple_blocks(spark):
    rng = np.random.default_rng(9)
    vectors = (
        3
        + rng.normal(size=(20, 48))[rng.integers(20, size=1500)]
        + 0.3 * rng.normal(size=(1500, 48))
    )
    vectors *= rng.lognormal(size=(1500, 1))
    df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result = neighbours.search(
        neighbours.build_index(df), df.where("vec_id % 3 = 0"), 10, block_bytes=600_000
    )
    assert recall(result, np.arange(1500), vectors, range(0, 1500, 3), 10) >= 0.98


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [1e300, 0.0]),
        (3, [1e-300, 0.0]),
        (3, [1e-300, 0.0]),
        (5, [-2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = create_df_with_conflicting_columns(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])],
        VECTORS_SCHEMA,
    )
    result = neighbours.search(
        neighbours.build_index(df), df.where("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert rows_of(result) == [(0, 1, 3, 1.0), (0, 2, 7, 1.0), (0, 3, 5, -1.0)]


def test_search_handles_identical_vectors(spark):
    df = create_df(
        spark, [(vec_id, [0.0, 2.0]) for vec_id in range(200)], VECTORS_SCHEMA
    )
    result = neighbours.search(neighbours.build_index(df), df.where("vec_id = 1"), 3)
    assert rows_of(result.select("rank", "vec_id")) == [(1, 0), (2, 2), (3, 3)]
