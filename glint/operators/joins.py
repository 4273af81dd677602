"""Joins against dimension tables with a measured broadcast decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest measured size of a side that may be broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType, T.DecimalType)


def measured_bytes(df: DataFrame) -> int:
    """Exact payload size of ``df``: string and binary bytes plus 8 bytes per other field.

    One aggregation pass; used to prove that a side is small enough to broadcast.
    """
    parts = [F.lit(16)]
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        elif isinstance(field.dataType, _FIXED_WIDTH):
            parts.append(F.lit(8))
        else:
            parts.append(F.coalesce(F.octet_length(F.to_json(F.struct(F.col(field.name)))), F.lit(0)))
    row = df.select(sum(parts[1:], parts[0]).cast("long").alias("b")).agg(F.sum("b")).first()
    return int(row[0] or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its measured size is within ``max_bytes``.

    Beyond the bound the join stays a shuffle join, where adaptive execution
    splits skewed partitions of a hot key.
    """
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def enrich_left(fact: DataFrame, dim: DataFrame, key: str, overlap=(), max_broadcast_bytes: int =
                DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Left equi-join of a fact table to a dimension; unmatched fact rows stay.

    The fact side's ``overlap`` columns are dropped first so the dimension's
    copies win.  NULL keys match nothing.
    """
    fact = fact.drop(*[c for c in overlap if c in fact.columns])
    return fact.join(broadcast_if_small(dim, max_broadcast_bytes), on=key, how="left")
