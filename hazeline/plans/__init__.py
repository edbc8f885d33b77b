"""Batch jobs and analyses.

Each module contains DataFrame transformations, then query entry points that take `(spark, data_dir)` and apply
them to a directory of tables, then the reference DuckDB SQL that defines each query's expected result.
"""
