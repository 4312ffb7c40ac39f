"""Predefined queries that run the jobs and operators on the protein contact tables.

Each query takes a SparkSession and the dataset directory; see :mod:`tabwinnow.queries.dataset`.
Jobs write their output to a new directory under ``spark.checkpoint.dir``, and the query reads it back.
Where a result can be expressed in SQL, the matching ``*_sql`` module has the DuckDB equivalent.
"""
