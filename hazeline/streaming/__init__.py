"""Structured Streaming jobs.

Each `start_*` function takes a source, sink, checkpoint and trigger and returns the running query. Functions that
take `(spark, data_dir)` run a query over the tables in a data directory until all available data is processed.
"""
