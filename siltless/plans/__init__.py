"""Batch jobs and reports, one package per domain.

Each package has a ``queries`` module whose functions take ``(spark, data_dir)`` and run one job or
report over a directory of input tables. The other modules operate on DataFrames and a ``Lake``.
"""
