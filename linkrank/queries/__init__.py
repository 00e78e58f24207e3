"""Predefined analyses of a data directory. Each is a function of ``(spark, data_dir)``.

The directory contains the tables defined in :mod:`linkrank.sources.tables`. Analyses write any
output to a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, a
DuckDB query next to the function serves as its specification, and the tests compare the two.
"""
