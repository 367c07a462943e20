"""Business tables and reports.

Each report is a pure transform over DataFrames plus a ``run_*`` entry point with the
signature ``(spark, source_dir)`` that reads the exports it needs from ``source_dir``.
"""
