"""Named queries over the project tables.

Each query is a function ``(spark, tables_dir) -> DataFrame`` that reads the parquet
tables it needs from ``tables_dir`` and returns its result lazily. Where SQL can state
the result, a reference query for DuckDB sits beside it as a ``*_SQL`` constant (tables
registered as views under their own names); the tests compare the two.
"""
