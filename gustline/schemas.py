"""Table schemas defined as dictionaries, so one constant works as both a column list and a read schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ordered mapping of column names to SQL types.
Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python worker."""
    structs = [
        F.struct(
            *(
                F.lit(value).cast(schema[name]).alias(name)
                for name, value in zip(schema, row)
            )
        )
        for row in rows or [[None] * len(schema)]
    ]
    return (
        spark.range(1, numPartitions=1)
        .filter(F.lit(bool(rows)))
        .select(F.inline(F.array(*structs)))
    )
