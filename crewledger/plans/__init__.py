"""Batch jobs, grouped by subject area.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept a
``warehouse``; if it is omitted, they use a new subdirectory of the shared checkpoint directory.
"""
