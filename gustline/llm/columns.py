"""Column expressions shared by the corpus operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def to_valid_utf8(column: Column | str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, so other columns are pruned and cannot collide with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        to_valid_utf8("text").alias("text"),
    )


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return ascii_lower(F.regexp_extract(to_valid_utf8(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(to_valid_utf8(url), _HOST_AND_PATH, 2)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def nested_literal(value: list | dict, schema: str) -> Column:
    """Build a large nested literal. It is sent to the JVM as one JSON string, which the optimizer constant-folds."""
    return F.from_json(
        F.lit(json.dumps(value, separators=(",", ":"))), schema, {"mode": "FAILFAST"}
    )


def wrap_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unwrap_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``columns``. A column with the same name as a field replaces it in place."""
    field_names = rows.schema["row"].dataType.names
    row_columns = [
        columns.get(name.lower(), F.col("row")[name]).alias(name)
        for name in field_names
    ]
    existing = {name.lower() for name in field_names}
    return rows.select(
        *row_columns,
        *(
            column.alias(name)
            for name, column in columns.items()
            if name not in existing
        )
    )
