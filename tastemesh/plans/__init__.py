"""Predefined queries over the tables in a data directory.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write files take
an optional ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. Queries that can be
expressed in plain SQL have an equivalent of the same name in ``sql/``, and the tests compare the two results.
"""
