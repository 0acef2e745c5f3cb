"""Built-in queries over a fleet's data directory. Each takes ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the written
data; the input is never modified. To refresh your own tables, run the jobs in ``gustline.plans``
and ``gustline.streaming``, which these queries call.

The ``*_SQL`` constant next to a query is its reference implementation in DuckDB SQL. The tests compare
the two results; the library itself never runs the SQL.
"""
