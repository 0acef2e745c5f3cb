"""Reader for CSV exports with a header row."""

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read UTF-8 CSV files with a header row, loading all columns as strings and empty fields as null.

    The read fails if headers differ between files, since values would end up in the wrong columns.
    Set ``multiline`` if quoted fields can contain line breaks; Spark then cannot split a file across tasks.
    """
    return spark.read.csv(
        path, header=True, escape='"', multiLine=multiline, enforceSchema=False
    )
