"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write output also take ``out_dir``, the workspace to write to. It defaults to scratch
space in the cluster's shared directory. Each module has a matching ``*_sql`` module with reference
implementations in DuckDB SQL, and the tests compare the results of the two.
"""
