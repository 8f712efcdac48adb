"""Jobs and analytical questions, each a function of ``(spark, data_dir)``
that reads ``{data_dir}/{table}.parquet`` and returns a DataFrame.

Modules that can state a question's answer in SQL keep that SQL beside the
code as a top-level ``*_SQL`` constant (DuckDB dialect, tables as views under
their own names); the tests compare both.
"""
