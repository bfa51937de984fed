"""Batch jobs.

Each module contains DataFrame transformations, which implement the logic, and entry points taking
``(spark, data_dir)``, which run it on a directory of the standard tables. A matching ``*_sql``
module provides equivalent DuckDB queries for the tests.
"""
