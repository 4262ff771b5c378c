"""Built-in queries. Each takes a SparkSession and the directory containing the fleet's tables.

Queries that persist data write to a new directory under ``spark.checkpoint.dir`` and return what
they wrote. The ``NAME_SQL`` constant next to a query is a minimal reference implementation in
DuckDB SQL; the tests compare the two results.
"""
