"""Detect data drift between incoming signals and a model's training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.operators.quantiles import compute_order_statistics
from gustline.operators.readings import unpivot_measures, with_numeric_measures
from gustline.schemas import literal_table
from gustline.signals import MEASURE_NAMES, MEASURES
from gustline.workspace import materialize

_DECILES = range(10, 100, 10)
_BINS = len(_DECILES) + 1


def population_stability(baseline_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each measure between baseline and incoming readings.

    Bins are right-closed, with the exact baseline deciles as edges. Add-one smoothing prevents an empty bin
    from making the index infinite. A PSI below 0.1 is commonly read as stable, above 0.25 as drift.
    """
    deciles_df = materialize(
        compute_order_statistics(
            _unpivot_measures(baseline_df), ["measure_name"], F.col("value"), _DECILES
        )
        .groupBy("measure_name")
        .agg(
            F.array_sort(F.collect_list("value")).alias("edges"),
            F.array_sort(F.collect_list("rows")).alias("stored_up_to"),
            F.max("total_rows").alias("stored_count"),
        )
    )
    cumulative_counts = [
        F.count_if(F.col("value") <= F.col("edges")[index])
        for index in range(len(_DECILES))
    ]
    # Small enough to broadcast: one row of deciles per measure.
    incoming_counts_df = (
        _unpivot_measures(incoming_df)
        .join(F.broadcast(deciles_df), "measure_name", "left")
        .groupBy("measure_name")
        .agg(
            F.count("value").alias("incoming_count"),
            F.array(*cumulative_counts).alias("incoming_up_to"),
        )
    )
    psi_terms = F.zip_with(
        _smoothed_bin_proportions("incoming"),
        _smoothed_bin_proportions("stored"),
        lambda actual, expected: (actual - expected) * F.ln(actual / expected),
    )
    both_non_empty = (F.col("stored_count") > 0) & (F.col("incoming_count") > 0)
    psi = F.when(
        both_non_empty, F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    )
    return (
        literal_table(
            baseline_df.sparkSession,
            [(name,) for name in MEASURE_NAMES],
            {"measure_name": "string"},
        )
        .join(deciles_df, "measure_name", "left")
        .join(incoming_counts_df, "measure_name", "left")
        .fillna(0, ["stored_count", "incoming_count"])
        .select("measure_name", "stored_count", "incoming_count", psi.alias("psi"))
    )


def _unpivot_measures(readings: DataFrame) -> DataFrame:
    return with_numeric_measures(readings).select(unpivot_measures(MEASURES))


def _smoothed_bin_proportions(prefix: str) -> Column:
    cumulative_counts = F.col(f"{prefix}_up_to")
    total = F.col(f"{prefix}_count")
    lower_counts = F.array_prepend(cumulative_counts, F.lit(0).cast("bigint"))
    upper_counts = F.array_append(cumulative_counts, total)
    return F.zip_with(
        lower_counts,
        upper_counts,
        lambda lower, upper: (upper - lower + 1) / (total + _BINS),
    )
