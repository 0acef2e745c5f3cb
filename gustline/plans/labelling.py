"""Batch jobs that write readings with signal labels or renamed columns for downstream consumers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import naming
from gustline.plans.hourly import compute_fleet_summaries
from gustline.plans.reports import Reporter, log_report
from gustline.sources.tables import Table

logger = logging.getLogger(__name__)


def write_labelled_signals(
    spark: SparkSession, source: Table, target: Table, reporter: Reporter = log_report
) -> None:
    """Create ``target`` with one banded, labelled row per reading and measure, and report fleet summaries.

    If the table already exists, the job fails fast and leaves it unchanged.
    """
    readings = source.read(spark)
    labels = naming.create_mapping_table(spark, naming.SIGNAL_LABELS)
    target.create(naming.label_signals(naming.unpivot_banded_signals(readings), labels))
    counts, means = compute_fleet_summaries(readings)
    reporter("Distinct timestamps per day", counts)
    reporter("Hourly means", means)


def write_renamed(
    spark: SparkSession, source: Table, mappings: Table, target: Table
) -> DataFrame:
    """Create ``target`` from ``source`` with the ``rename`` rules applied, and return a report of its columns.

    A rule that would produce a duplicate column name is skipped with a warning.
    """
    df = source.read(spark)
    rules = naming.iter_ordered_rules(
        naming.filter_mapping_set(mappings.read(spark), "rename")
    )
    rename_plan = naming.resolve_names(df.columns, rules)
    for old_name, new_name in rename_plan.refused:
        logger.warning(
            "Refused to rename %r to %r: another column has that name",
            old_name,
            new_name,
        )
    target.create(df.toDF(*rename_plan.final_names))
    return naming.build_rename_report(target.read(spark), rename_plan.source_names)
