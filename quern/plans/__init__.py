"""Predefined jobs, one module per study.

Each job takes a SparkSession and ``source``, the directory of the Parquet tables defined in ``quern.sources.tables``,
and returns its main result. Jobs that also write reports, models or additional tables take an ``output`` directory,
which defaults to a new directory in shared storage. If ``raw`` is set, ``source`` is the path to the study's raw text
files.

Each ``<study>_sql`` module provides DuckDB reference queries for the jobs whose results are exactly specified.
"""
