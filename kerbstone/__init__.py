"""Kerbstone: Spark jobs that turn raw road-accident records into analysis-ready tables."""

__version__ = "0.1.0"
