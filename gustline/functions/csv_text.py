"""Parse CSV stored in a string column. The column count varies by file, so there is no schema for ``from_csv``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_CONTENT}"?)?[^,]*+)'


def split_lines(text: Column) -> Column:
    """Split file contents on LF or CRLF, stripping any byte-order mark and keeping empty lines."""
    return F.split(
        F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text),
        r"\r?\n",
    )


def first_filled_line(text: Column) -> Column:
    """Return the first non-empty line, or null if there is none."""
    line = F.regexp_extract(text, r"\A\uFEFF?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1)
    return F.nullif(line, F.lit(""))


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. An unterminated quoted field extends to the end of the line."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    stripped = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if the field is empty or the position is 0 or out of range."""
    field = F.get(fields, (position - 1).cast("int"))
    return F.when(field != "", field)
