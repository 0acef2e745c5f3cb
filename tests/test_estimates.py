"""Test that sketches and samples stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.operators import sampling
from gustline.queries import wind
from gustline.sources.fleet import Fleet
from tests.support import read_numeric_readings, rows_of, sample_data_path


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_data) -> str:
    return odd_data if request.param == "odd" else sample_data_path("sf0.01")


def test_scatter_sample_is_representative_of_each_group(spark, data_dir):
    group_cols = ["turbine_id", "generation_indicator"]
    value_cols = ["signal_ts", "speed", "power"]
    points = read_numeric_readings(data_dir).dropna(
        subset=["turbine_id", "speed", "power"]
    )
    bands = np.array(["Low", "Medium", "High", "Exceptional"])[
        np.digitize(points.power, [200, 600, 1000])
    ]
    groups = points.assign(generation_indicator=bands).groupby(group_cols)
    samples = wind.scatter_sample(spark, data_dir).toPandas().groupby(group_cols)
    assert samples.ngroups == groups.ngroups
    for key, sample in samples:
        group = groups.get_group(key)
        assert len(sample) == min(200, len(group)) and set(sample.group_size) == {
            len(group)
        }
        assert Counter(sample[value_cols].itertuples(index=False)) <= Counter(
            group[value_cols].itertuples(index=False)
        )
        assert (
            max(
                abs(
                    (sample.speed <= threshold).mean()
                    - (group.speed <= threshold).mean()
                )
                for threshold in range(25)
            )
            <= 0.25
        )


def test_sample_is_independent_of_partitioning(spark, odd_data):
    readings = Fleet(spark, odd_data).readings()
    sample = rows_of(sampling.sample_for_scatter_plot(readings, size=20))
    assert sample == rows_of(
        sampling.sample_for_scatter_plot(readings.repartition(5), size=20)
    )
    assert sample != rows_of(
        sampling.sample_for_scatter_plot(readings, size=20, seed=1)
    )


def test_duplicates_are_sampled_at_same_rate_as_unique_rows(spark):
    index_in_group = F.col("id") % 100
    value = F.when(index_in_group < 30, -1).otherwise(index_in_group)
    df = spark.range(50_000).select(
        F.floor(F.col("id") / 100).alias("group"), value.alias("value")
    )
    sample = sampling.sample_per_group(df, ["group"], size=10).toPandas()
    duplicates_per_group = (sample.value == -1).groupby(sample.group).sum()
    hypergeometric_variance = 10 * 0.3 * 0.7 * 90 / 99
    assert duplicates_per_group.mean() == pytest.approx(3, abs=0.2)
    assert duplicates_per_group.var() == pytest.approx(hypergeometric_variance, rel=0.2)
