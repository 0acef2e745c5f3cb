import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gustline.llm import mixing
from tests.llm.support import (
    DOCS_WITH_SOURCE_SCHEMA,
    create_df_with_conflicting_columns,
)
from tests.support import create_df, physical_plan, rows_of

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sources = ["", "Z", "a", "src10", "src2", "é", "\uffff", "😀", None]
    weights = mixing.cyclic_weights(
        create_df(spark, zip(sources[::-1] * 2), "source string"), (3, 1, 2)
    )
    assert dict(weights.collect()) == dict(zip(sources, (3, 1, 2) * 3))


def test_thresholds_match_full_sort_and_samples_are_nested(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, rng.choice(["big", "big", "big", "small", None]), rng.randrange(50))
        for doc_id in range(20_000)
    ]
    sizes = create_df(spark, rows, SIZES_SCHEMA)
    budgets = [0.1, 0.4, 1.3]
    plan = mixing.plan_mix(
        sizes,
        create_df(spark, [("big", 2.0), ("small", 1.0), (None, 3.0)], WEIGHTS_SCHEMA),
        budgets,
        2,
    )
    previous_copies = 0
    for budget in budgets:
        result = mixing.with_copies(sizes, plan, budget)
        assert "Sort" not in physical_plan(result)
        position = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 1)
        mixed = (
            result.withColumn("position", position)
            .toPandas()
            .sort_values("position", ignore_index=True)
        )
        assert mixed.groupby(
            "source", dropna=False
        ).target.first().sum() == pytest.approx(budget * mixed["size"].sum())
        for _, docs in mixed.groupby("source", dropna=False):
            assert docs.copies.is_monotonic_decreasing and docs.copies.max() <= 2
            target, cumulative_sizes = round(docs.target.iloc[0]), docs["size"].cumsum()
            min_error = min(
                abs(
                    epochs * cumulative_sizes.iloc[-1] + cumulative_sizes - target
                ).min()
                for epochs in (0, 1)
            )
            assert abs((docs["size"] * docs.copies).sum() - target) == min_error
        assert (mixed.copies >= previous_copies).all()
        previous_copies = mixed.copies


def test_redistributes_excess_budget_and_handles_edge_case_rows(spark, as_if_huge):
    rows = (
        [(doc_id, "one two", "c") for doc_id in range(35)]
        + [(50, "w " * 10, "a")]
        + [(51, "w " * 10, None)] * 2
    )
    rows += [(None, None, "a"), (52, "", "empty"), (53, " \n", "c")]
    docs = create_df_with_conflicting_columns(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    weights = create_df(
        spark,
        [("a", 3.0), (None, 1.0), ("c", 1.0), ("empty", 5.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    plan = mixing.plan_mix(mixing.document_sizes(docs), weights, [1.5], max_epochs=2)
    expected_targets = [(None, 20, 40), ("a", 10, 20), ("c", 70, 90), ("empty", 0, 0)]
    assert rows_of(plan.select("source", "source_size", "target")) == expected_targets
    mix = mixing.sample_mix(docs, plan, 1.5)
    assert mix.columns == docs.columns
    words_per_source = Counter(
        row.source for row in mix.collect() for _ in (row.text or "").split()
    )
    assert words_per_source == {None: 40, "a": 20, "c": 90}


def test_oversized_budget_samples_all_weighted_sources_for_max_epochs(spark):
    sizes = create_df(
        spark,
        [(1, "a", 3_000_000_000), (2, "a", None), (3, "unweighted", 7)],
        SIZES_SCHEMA,
    )
    plan = mixing.plan_mix(
        sizes, create_df(spark, [("a", 1.0)], WEIGHTS_SCHEMA), [9.0], max_epochs=3
    )
    assert rows_of(mixing.with_copies(sizes, plan, 9.0).select("doc_id", "copies")) == [
        (1, 3),
        (2, 3),
        (3, 0),
    ]
