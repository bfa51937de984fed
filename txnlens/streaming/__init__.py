"""Structured Streaming jobs.

Functions and methods named ``start`` or ``start_*`` take a streaming DataFrame and return the running query.
Functions that take ``(spark, data_dir)`` replay a stored table through that query and return its output.
"""
