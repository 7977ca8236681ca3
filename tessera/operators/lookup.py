"""Dimension lookups: one value per key, joined by broadcast only under a size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension shipped to every task as a broadcast: at most this many rows and
# about this many bytes (strings and binaries counted by their bytes, other values as 8).
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


def _row_bytes(df: DataFrame):
    sizes = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, (T.StringType, T.BinaryType))
             else F.lit(8)
             for f in df.schema.fields]
    return sum(sizes[1:], sizes[0]) if sizes else F.lit(0)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    The check is one aggregation, combined in the tasks that read ``df``.  Larger
    inputs are returned unmarked and the planner shuffles both sides instead.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    n, size = row["n"], row["b"] or 0
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df


def dedupe_lookup(dim: DataFrame, key: str = "code", value: str = "description",
                  strip_quotes: bool = True) -> DataFrame:
    """One value per key: the greatest by code point, then (optionally) without double quotes.

    Choosing by value, not by read order, makes the result independent of file
    order and partitioning; keys stay unique so that joins never multiply rows.
    """
    out = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(value).alias(value))
    if strip_quotes:
        out = out.withColumn(value, F.translate(F.col(value), '"', ""))
    return out


def attach_names(df: DataFrame, lookup: DataFrame, pairs: list[tuple[str, str]],
                 key: str = "code", value: str = "description") -> DataFrame:
    """Left-join ``lookup`` once per (id column, name column) pair; unknown ids get null."""
    small = bounded_broadcast(lookup.select(key, value))
    out = df
    for id_col, name_col in pairs:
        side = small.select(F.col(key).alias(f"__{name_col}_key"), F.col(value).alias(name_col))
        out = out.join(side, out[id_col] == side[f"__{name_col}_key"], "left").drop(f"__{name_col}_key")
    return out


def join_known(df: DataFrame, lookup: DataFrame, id_col: str, key: str = "code",
               value: str = "description") -> DataFrame:
    """Inner-join the lookup on ``id_col``: rows with ids absent from the lookup drop out."""
    small = bounded_broadcast(lookup.select(F.col(key).alias("__key"), F.col(value)))
    return df.join(small, df[id_col] == small["__key"], "inner").drop("__key")
