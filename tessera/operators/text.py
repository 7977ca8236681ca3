"""Text operators: one row per token, optionally with its line and position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import leading_empty_token, nonempty, split_pieces, tokens


def tokenize(df: DataFrame, text: str = "text", keep: list[str] | None = None,
             keep_empty: bool = False, out: str = "word") -> DataFrame:
    """One row per token of ``text``, carrying the ``keep`` columns.

    ``keep_empty`` also emits the empty token where the original line splitting
    produced one (an empty line, or a line that starts with a delimiter).
    """
    if not keep_empty:
        return df.select(*(keep or []), F.explode(tokens(text)).alias(out))
    # The split is computed once and reused for both the words and the empty-token count.
    pieces = df.select(*(keep or []), F.col(text).alias("__text"), split_pieces(text).alias("__pieces"))
    words = nonempty("__pieces")
    arr = F.concat(F.array_repeat(F.lit(""), leading_empty_token("__text", words)), words)
    return pieces.select(*(keep or []), F.explode(arr).alias(out))


def tokenize_positions(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per token with its 0-based position among the line's tokens."""
    return df.select(*(keep or []), F.posexplode(tokens(text)).alias("pos", "word"))


def count_by_key(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """64-bit row count per key; Spark combines map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def adjacent_pairs(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per pair of consecutive tokens within a line; pairs never span lines."""
    with_tokens = df.select(*(keep or []), tokens(text).alias("__t"))
    t = F.col("__t")
    n = F.greatest(F.size(t) - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice(t, 1, n), F.slice(t, 2, n)).cast("array<struct<word1: string, word2: string>>")
    return with_tokens.select(*(keep or []), F.explode(pairs).alias("p")).select(*(keep or []), "p.word1", "p.word2")
