"""glint: text and tabular analytics built on Spark DataFrames.

The library turns raw review shards, product catalogues, search hits, fetched
pages, summary logs, cache lookups and monitoring events into prepared tables,
profiles, features, fitted models, explanations and time-window reports.

Layout:

- ``glint.sources``    readers and writers of the raw inputs and job outputs
- ``glint.functions``  column expressions (text cleaning, rating coercion, keys)
- ``glint.operators``  DataFrame-to-DataFrame operators and ``pyspark.ml`` stages
- ``glint.plans``      whole queries: bind operators to the input tables
- ``glint.streaming``  Structured Streaming forms of the monitoring jobs
"""

__version__ = "0.1.0"
