"""Entry points for every analysis and job, as functions of ``(spark, data_dir)`` that read a data directory's tables.

Inputs are never modified: a query that writes data uses a new directory under ``spark.checkpoint.dir`` and
returns what it wrote. For queries with exact results, ``sql/`` contains the DuckDB reference SQL.
"""
