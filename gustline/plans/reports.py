"""The side reports of a job, such as its daily counts. They have a row per calendar day or hour at most."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from gustline.sources.tables import Table

logger = logging.getLogger(__name__)

Reporter = Callable[[str, DataFrame], None]


def log_report(title: str, report: DataFrame) -> None:
    """Write a report to the log, a line per row, fetching one partition at a time. Nothing runs if nobody listens."""
    if logger.isEnabledFor(logging.INFO):
        for row in report.orderBy(*report.columns).toLocalIterator():
            logger.info(
                "%s: %s",
                title,
                ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )


def make_table_reporter(folder: str, table_format: str = "parquet") -> Reporter:
    """A reporter that keeps each report as a table in ``folder``, named like ``hourly_means``."""
    return lambda title, report: Table(
        f"{folder}/{title.lower().replace(' ', '_')}", table_format
    ).replace(report)
