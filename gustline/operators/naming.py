"""Name mappings (``sig_name`` to ``sig_mapping_name``), used to rename columns and to label signals."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.bands import band
from gustline.functions.columns import exact_column
from gustline.operators.hourly import measure_totals
from gustline.operators.readings import with_numeric_measures
from gustline.operators.skew import lookup
from gustline.schemas import literal_table
from gustline.signals import MEASURES, POWER, STORED_MEASURES

Rule = tuple[str | None, str | None]

# The display name of each wire field.
SIGNAL_LABELS = tuple((measure.wire, measure.average) for measure in MEASURES)


def create_mapping_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Create a mapping DataFrame from in-memory rules."""
    return literal_table(
        spark, rules, {"sig_name": "string", "sig_mapping_name": "string"}
    )


def filter_mapping_set(mappings: DataFrame, name: str) -> DataFrame:
    """Filter the mapping table to one rule set: ``header``, ``label`` or ``rename``."""
    return mappings.filter(F.col("mapping_set") == name)


def iter_ordered_rules(mapping: DataFrame) -> Iterator[Rule]:
    """Iterate over the rules in ascending ``mapping_id`` order, fetching one partition at a time."""
    return map(
        tuple,
        mapping.orderBy("mapping_id")
        .select("sig_name", "sig_mapping_name")
        .toLocalIterator(),
    )


@dataclass(frozen=True)
class RenameResult:
    """The result of applying rename rules to a list of column names."""

    source_names: list[str]
    final_names: list[str]
    refused: list[Rule]


def resolve_names(columns: Sequence[str], rules: Iterable[Rule]) -> RenameResult:
    """Apply rename rules in order, allowing chained renames.

    A rule is skipped if no column exactly matches its source name or if either name is null or empty. It is rejected
    if the new name collides case-insensitively with another column, which would be ambiguous in Spark.
    """
    names, rejected_rules = list(columns), []
    for old_name, new_name in rules:
        if not old_name or not new_name or old_name not in names:
            continue
        if any(name != old_name and name.lower() == new_name.lower() for name in names):
            rejected_rules.append((old_name, new_name))
        else:
            names[names.index(old_name)] = new_name
    return RenameResult(list(columns), names, rejected_rules)


def rename_columns(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Rename columns in one projection, raising ``ValueError`` if ``resolve_names`` rejects any rule."""
    result = resolve_names(df.columns, rules)
    if result.refused:
        raise ValueError(
            f"These rules would give two columns one name: {result.refused}"
        )
    return df.toDF(*result.final_names)


def build_rename_report(
    renamed_df: DataFrame, source_names: Sequence[str]
) -> DataFrame:
    """Return one row per column with its position, source name, final name and non-null count."""
    column_stats = [
        F.struct(
            F.lit(position).alias("column_position"),
            F.lit(source).alias("source_name"),
            F.lit(final).alias("final_name"),
            F.count(exact_column(final)).alias("filled_rows"),
        )
        for position, (source, final) in enumerate(
            zip(source_names, renamed_df.columns, strict=True), start=1
        )
    ]
    return renamed_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def unpivot_banded_signals(readings: DataFrame) -> DataFrame:
    """Unpivot each reading into four rows, one per measure, with ``sig_name`` (the wire name) and ``signal_value``.

    Each row keeps the reading's other columns and adds ``generation_indicator``, the reading's power band.
    """
    id_cols = [name for name in readings.columns if name.lower() not in STORED_MEASURES]
    pairs = [
        column
        for measure in MEASURES
        for column in (F.lit(measure.wire), F.col(measure.name))
    ]
    return (
        with_numeric_measures(readings)
        .withColumn("generation_indicator", band(F.col(POWER.name)))
        .select(
            *id_cols,
            "generation_indicator",
            F.stack(F.lit(len(MEASURES)), *pairs).alias("sig_name", "signal_value"),
        )
    )


def label_signals(signals: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left join the mapping to add ``signal_name`` after ``sig_name``: one row per matching rule, null if unmatched."""
    labels = mapping.select("sig_name", F.col("sig_mapping_name").alias("signal_name"))
    columns = list(signals.columns)
    columns.insert(columns.index("sig_name") + 1, "signal_name")
    return lookup(
        signals, labels.dropna(subset=["sig_name"]), ["sig_name"], "left"
    ).select(*columns)


def daily_label_summary(readings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count and average the labelled signals per day, signal and label.

    Readings are pre-aggregated by day, so the join processes four rows per day instead of four per reading.
    """
    signal_structs = [
        F.struct(
            F.lit(measure.wire).alias("sig_name"),
            F.col(f"{measure.name}_count").alias("value_count"),
            F.col(f"{measure.name}_sum").alias("value_sum"),
        )
        for measure in MEASURES
    ]
    daily_totals = measure_totals(readings, ["signal_date"])
    signals = daily_totals.select(
        "signal_date", "reading_count", F.inline(F.array(*signal_structs))
    )
    return (
        label_signals(signals, mapping)
        .groupBy("signal_date", "sig_name", "signal_name")
        .agg(
            F.sum("reading_count").alias("signal_rows"),
            F.sum("value_count").alias("value_count"),
            F.try_divide(F.sum("value_sum"), F.sum("value_count")).alias("mean_value"),
        )
    )
