"""Predefined jobs and reports that run on a data directory. Each is a function `(spark, data_dir)`.

Jobs that write data take an `output` directory and save their report there as `report.json`.
If it is omitted, they write to scratch space that lasts for the application's lifetime. Each module
has a matching `_sql` module with DuckDB reference queries, which the tests compare results against.
"""
