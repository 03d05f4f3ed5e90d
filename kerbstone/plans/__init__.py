"""Batch jobs for cleaning, balancing, reduction and transformation, and the pipelines built from them.

Jobs are configured with plain rule objects; `kerbstone.accidents` defines those for accident records.
"""
