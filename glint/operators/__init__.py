"""DataFrame operators and pyspark.ml stages: preparation, profiling, sampling, features, models, search,
explanations, as-of lookups, cache replay, monitoring, tracts and matrices."""
