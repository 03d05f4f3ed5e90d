"""Spark runtime utilities shared by all jobs: file I/O, scratch space and materialized intermediate results."""
