"""Runnable jobs: read source tables, build, write, record the run.

Each public job takes ``(spark, source_dir)`` plus optional parameters and
returns a DataFrame of its result.
"""
