"""Parse whole CSV files from turbine loggers (``file_text``), using each file's own header.

The header is a file's first non-empty line. Every other line that is neither empty nor a repeated header
is a data line. Line numbers are 1-based and count all lines, including headers and empty ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import evaluate_once
from gustline.functions.csv_text import (
    field_at,
    first_filled_line,
    split_fields,
    split_lines,
)
from gustline.functions.numbers import parse_number
from gustline.functions.times import parse_timestamp
from gustline.operators.skew import lookup
from gustline.signals import MEASURE_NAMES, WIRE_FIELDS
from gustline.workspace import materialize

# Up to this many header mapping rules are inlined in the query plan, so files are read in one pass without a join.
MAX_INLINED_RULES = 200

# Columns holding the 1-based position of each wire field in a file; 0 or null if the field is missing.
_POSITIONS = tuple(f"{name}_position" for name in ("time", *MEASURE_NAMES))


def _with_header(files: DataFrame) -> DataFrame:
    """Add the ``header`` line and its parsed column ``names``."""
    with_header_df = files.select(
        "*", evaluate_once(header=first_filled_line(F.col("file_text")))
    )
    return with_header_df.withColumn("names", split_fields(F.col("header")))


def _with_field_positions(files: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add the header and ``_POSITIONS`` columns. Each name is mapped once, by the rule with the lowest ``mapping_id``."""
    with_header_df = _with_header(files)
    rules_df = (
        mapping.dropna(subset=["sig_name"])
        .groupBy(F.col("sig_name").alias("name"))
        .agg(
            F.coalesce(F.min_by("sig_mapping_name", "mapping_id"), F.lit("")).alias(
                "target"
            )
        )
        .filter(F.col("name").isin(*WIRE_FIELDS) | F.col("target").isin(*WIRE_FIELDS))
    )
    collected_rules = rules_df.take(MAX_INLINED_RULES + 1)
    if len(collected_rules) <= MAX_INLINED_RULES:
        name_map = F.create_map(
            *(F.lit(name) for rule in collected_rules for name in rule)
        ).cast("map<string,string>")
        mapped_df = with_header_df.withColumn(
            "names", F.transform("names", lambda name: F.coalesce(name_map[name], name))
        )
        return mapped_df.withColumns(
            {
                position_col: F.array_position("names", field)
                for position_col, field in zip(_POSITIONS, WIRE_FIELDS)
            }
        )

    header_fields_df = (
        with_header_df.select("header", "names")
        .distinct()
        .select("header", F.posexplode("names").alias("index", "name"))
    )
    first_positions = [
        F.min(F.when(F.coalesce("target", "name") == field, F.col("index") + 1)).alias(
            position_col
        )
        for position_col, field in zip(_POSITIONS, WIRE_FIELDS)
    ]
    positions_df = (
        lookup(header_fields_df, rules_df, ["name"], "left")
        .groupBy("header")
        .agg(*first_positions)
    )
    return lookup(with_header_df, materialize(positions_df), ["header"], "left")


def _is_data_line(line: Column) -> Column:
    return (line != "") & (line != F.col("header"))


def _explode_data_lines(with_header_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode files into one row per data line, with its ``fields`` and the file-level ``extra_cols``."""
    passthrough_cols = ["file_id", "turbine_id", *extra_cols]
    return (
        with_header_df.select(
            *passthrough_cols,
            "header",
            F.posexplode(split_lines(F.col("file_text"))).alias("index", "line"),
        )
        .filter(_is_data_line(F.col("line")))
        .select(
            *passthrough_cols,
            (F.col("index") + 1).alias("line_no"),
            split_fields(F.col("line")).alias("fields"),
        )
    )


def logger_readings(files: DataFrame, mapping: DataFrame) -> DataFrame:
    """Parse each data line into a typed reading. Each wire field uses the first column that ``mapping`` resolves to it."""
    lines_df = _explode_data_lines(_with_field_positions(files, mapping), *_POSITIONS)
    raw_values = {
        name: field_at(F.col("fields"), F.col(position_col))
        for name, position_col in zip(("time", *MEASURE_NAMES), _POSITIONS)
    }
    return lines_df.select(
        "file_id", "line_no", "turbine_id", evaluate_once(**raw_values)
    ).select(
        "file_id",
        "line_no",
        "turbine_id",
        parse_timestamp(F.col("time")).alias("signal_ts"),
        *(parse_number(F.col(name)).alias(name) for name in MEASURE_NAMES),
    )


def logger_files_to_messages(files: DataFrame) -> DataFrame:
    """Convert each data line to a JSON message keyed by the file's header names. Supports streaming."""
    distinct_names = F.array_distinct("names")
    positions = F.transform(
        distinct_names, lambda name: F.array_position("names", name)
    )
    with_header_df = _with_header(files).withColumns(
        {"members": distinct_names, "positions": positions}
    )
    lines_df = _explode_data_lines(with_header_df, "members", "positions")
    raw_values = F.transform(
        "positions", lambda position: field_at(F.col("fields"), position)
    )
    non_null_fields = F.map_filter(
        F.map_from_arrays("members", raw_values), lambda _, value: value.isNotNull()
    )
    return lines_df.select(
        "file_id", "line_no", "turbine_id", F.to_json(non_null_fields).alias("payload")
    )


def audit_files(files: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count data lines, lines with the wrong field count and missing wire fields per file, and identify duplicates.

    ``duplicate_of`` points to the earliest file with the same turbine and content. Content is compared by
    SHA-256 hash, so it is read once and never shuffled.
    """
    data_lines = F.filter(split_lines(F.col("file_text")), _is_data_line)
    ragged_lines = F.filter(
        "lines", lambda line: F.size(split_fields(line)) != F.size("names")
    )
    missing_count = sum(
        F.when(F.col(position_col) > 0, 0).otherwise(1) for position_col in _POSITIONS
    )
    audit_df = materialize(
        _with_field_positions(files, mapping)
        .withColumn("lines", F.coalesce(data_lines, F.array()))
        .select(
            "file_id",
            "turbine_id",
            "received_ts",
            F.sha2("file_text", 256).alias("digest"),
            F.size("lines").cast("bigint").alias("data_lines"),
            F.size(ragged_lines).cast("bigint").alias("ragged_lines"),
            missing_count.alias("missing_fields"),
        )
    )
    dedup_keys = ["turbine_id", "digest"]
    originals_df = (
        audit_df.dropna(subset=dedup_keys)
        .groupBy(*dedup_keys)
        .agg(
            F.min(F.struct("received_ts", "file_id"))["file_id"].alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    duplicate_of = F.nullif(F.col("original"), F.col("file_id")).alias("duplicate_of")
    return lookup(audit_df, materialize(originals_df), dedup_keys, "left").select(
        "file_id", "data_lines", "ragged_lines", "missing_fields", duplicate_of
    )
