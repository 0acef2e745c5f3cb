"""Aggregate metrics of prediction error. Rows with a null error are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error)).alias("rmse")


def mae(error: Column) -> Column:
    return F.avg(F.abs(error)).alias("mae")


def bias(error: Column) -> Column:
    return F.avg(error).alias("bias")
