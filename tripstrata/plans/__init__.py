"""Jobs, organized by domain.

Each module provides reusable functions over DataFrames and tables, plus job entry points that take
`(spark, data_dir)` and run them on the datasets in a data directory. Jobs that write tables use a
new, isolated warehouse. Each domain's `sql` module defines equivalent DuckDB reference queries,
which the tests compare the job output against.
"""
