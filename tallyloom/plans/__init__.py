"""Predefined Spark jobs, grouped by domain.

Each job is a function of ``(spark, data_dir)`` that reads tables from ``data_dir`` and returns a DataFrame. Jobs that
also write results take an ``out_dir``. Each domain's ``sql`` module provides equivalent DuckDB reference queries.
"""
