"""Queries: each binds operators to the input tables as a function (spark, data_dir) -> DataFrame."""
