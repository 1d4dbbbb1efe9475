"""Batch jobs, organized by domain.

Each package's modules define DataFrame transformations. Its `jobs` module runs them against a data
directory through entry points that take `(spark, data_dir)`.
"""
