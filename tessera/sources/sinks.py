"""Report writers.  Every writer refuses to write into an existing folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet and return the table read back.

    Later steps read the written table instead of recomputing the plan, and a lost
    executor costs a re-read of files rather than a recomputation from the sources.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_lines(df: DataFrame, line: str | Column, path: str) -> None:
    """Write one text line per row, in any order."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("errorifexists").text(path)


def write_key_value_text(df: DataFrame, key: str | Column, value: str | Column, path: str) -> None:
    """Write ``key<TAB>value`` lines (nulls print as empty text)."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    write_lines(df, F.concat(F.coalesce(k.cast("string"), F.lit("")), F.lit("\t"),
                             F.coalesce(v.cast("string"), F.lit(""))), path)


def shard_sorted(df: DataFrame, sort_key: str, n: int = 2, shard: Column | None = None) -> DataFrame:
    """Lay rows out as ``n`` partitions, each sorted by ``sort_key``; there is no global order.

    With ``shard`` (an integer column in [0, n)) rows go to that partition; otherwise
    they are spread by a hash of ``sort_key``.
    """
    if shard is None:
        laid = df.repartition(n, F.col(sort_key))
    else:
        laid = df.repartitionById(n, shard)
    return laid.sortWithinPartitions(sort_key)
