"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

A query that runs a job creates a working directory under ``spark.checkpoint.dir``, processes the
whole table and returns the job's output. The ``*_sql`` modules define equivalent DuckDB SQL
queries, used as references in the tests.
"""
