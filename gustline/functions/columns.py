"""Helpers for referencing and evaluating columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def evaluate_once(**columns: Column) -> Column:
    """Project expensive expressions so that each is evaluated once per row.

    The optimizer inlines a projected expression into every filter that references it, so text would be
    reparsed for each predicate. Generator output is not inlined, and a single-row ``inline`` stays inside
    whole-stage code generation. Filters on other columns are still pushed down to the scan.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR. Uses a balanced tree so that thousands of them don't overflow the planner's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])
