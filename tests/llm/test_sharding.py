import bisect

import pytest
import xxhash
from pyspark.sql import functions as F

from gustline.llm.sharding import assign_shards, write_shards
from tests.llm.support import create_df_with_conflicting_columns
from tests.support import physical_plan


def assert_balanced(assignments, num_shards: int) -> None:
    slots_by_shard = assignments.groupby("shard").slot.agg(sorted)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    sizes = slots_by_shard.map(len).reindex(range(num_shards), fill_value=0)
    assert sizes.sum() == len(assignments) and sizes.max() - sizes.min() <= 1


def test_shards_are_balanced_and_adding_a_shard_reassigns_few_rows(spark):
    docs = (
        spark.range(20_003)
        .toDF("doc_id")
        .withColumn("hash", F.xxhash64(F.col("doc_id").cast("string")))
    )
    result = assign_shards(docs, 20)
    assert "Python" not in physical_plan(result)
    before, repartitioned, after = (
        assignments.toPandas().set_index("doc_id").sort_index()
        for assignments in (
            result,
            assign_shards(docs.repartition(3), 20),
            assign_shards(docs, 21),
        )
    )
    assert_balanced(before, 20)
    assert_balanced(after, 21)
    assert before.equals(repartitioned)
    assert (before.shard != after.shard).mean() < 2 / 21

    virtual_nodes = (
        (shard, f"{shard}/{node}".encode())
        for shard in range(20)
        for node in range(256)
    )
    ring_hashes, ring_shards = zip(
        *sorted(
            (xxhash.xxh64_intdigest(name) - 2**63, shard)
            for shard, name in virtual_nodes
        )
    )
    expected_shards = [
        ring_shards[
            (bisect.bisect_left(ring_hashes, row.hash) + row.hops) % len(ring_hashes)
        ]
        for row in before.itertuples()
    ]
    assert expected_shards == before.shard.tolist()
    assert (before.hops > 0).mean() < 0.06


def test_rows_move_only_to_new_shard_with_spare_capacity(spark):
    docs = spark.range(5000).toDF("doc_id")
    before, after = (
        assign_shards(docs, n, slack=0.5).toPandas().set_index("doc_id").sort_index()
        for n in (5, 6)
    )
    assert set(after.shard[before.shard != after.shard]) == {5}


@pytest.mark.parametrize("shards", [7, 400])
def test_shards_are_balanced_with_hot_null_and_duplicate_keys(
    spark, as_if_huge, shards
):
    rows = (
        [(None, None)] * 100
        + [(1, "same")] * 100
        + [(doc_id % 50, "x" * doc_id**3) for doc_id in range(100)]
    )
    docs = create_df_with_conflicting_columns(spark, rows).withColumn(
        "SHARD", F.lit("stale")
    )
    assignments = (
        assign_shards(docs, shards, virtual_nodes=4)
        .toPandas()
        .rename(columns=str.lower)
    )
    assert_balanced(assignments, shards)
    assert sorted(assignments.text.dropna()) == sorted(text for _, text in rows[100:])
    assert list(assignments) == [*map(str.lower, docs.columns), "slot", "hops"] and set(
        assignments.row
    ) == {"extra"}


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        assert [
            row.slot
            for row in spark.read.parquet(f"{tmp_path}/shards/shard={shard}").collect()
        ] == list(range(30))
