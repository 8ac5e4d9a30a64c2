"""Predefined queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that publish output
write to a scratch directory; call the jobs in ``liftcast.plans`` and ``liftcast.streaming`` to choose the
output paths. The ``*_sql`` modules define equivalent queries in DuckDB SQL, and the tests compare the results.
"""
