"""Predefined jobs. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables defined in :mod:`mentionmesh.sources.tables`. Jobs that write
tables also take ``work_dir``: pass the same directory to resume, or omit it to start a new run in
the shared scratch directory. Input tables are never modified.

Each ``*_sql`` module reimplements the corresponding module's jobs in DuckDB SQL for cross-checking.
"""
