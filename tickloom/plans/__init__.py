"""Built-in jobs that run on the input tables.

Every job takes ``(spark, inputs)`` plus keyword options and returns a DataFrame. ``inputs`` specifies either the
directory containing the tables or the location of each table. Jobs that write output take ``output_dir``, which
defaults to a new subdirectory of the cluster's shared directory.

Each ``*_sql`` module provides DuckDB reference queries used to test the corresponding job module.
"""
