"""Operators for preparing language-model training data, and the queries that apply them to whole tables.

Nothing else in glint imports this subpackage. Each module holds one operator and, below it, the query
``(spark, data_dir) -> DataFrame`` that runs it over its table.
"""
