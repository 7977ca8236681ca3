"""Put every document beside the one before it in the order of ids, moving each text once."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint

#: Text that a part of the order holds, about.
PART_BYTES = 4 << 20
MOST_PARTS = 10_000


def _part(order: Column, bounds: list) -> Column:
    """Number of bounds below a value, found by the last bounds of some runs and then within one run."""
    if not bounds:
        return F.lit(0)
    width = isqrt(len(bounds)) + 1
    runs = [bounds[i:i + width] for i in range(0, len(bounds), width)]

    def below(values):
        return F.size(F.filter(values, lambda b: b < order))
    run = below(F.array(*[F.lit(r[-1]) for r in runs]))
    within = F.get(F.array(*[F.array(*map(F.lit, r)) for r in runs]), run)
    return run * width + F.coalesce(F.when(within.isNotNull(), below(within)), F.lit(0))


def beside_previous(docs: DataFrame, own: Column | None = None) -> DataFrame:
    """(doc_id, text, own, previous, previous_own): each text with that of the next smaller id, and the smallest id's
    with the largest's.  ``own`` is a value that is computed once from each text.

    Null texts count as empty, null ids come first, and rows that share an id are in a
    fixed order.  The order is cut into parts of about equal numbers of documents, so
    that only one row per part has to be fetched from another part.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(MOST_PARTS, 1 + size // PART_BYTES)
    bounds = rows.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 10 * parts)).first()[0] if parts > 1 else None
    rows = rows.select("*", F.xxhash64("text").alias("tie"), F.coalesce(_part(F.col("doc_id"), sorted(set(bounds or []))), F.lit(0)).alias("part"))
    # A null sorts before every number in a struct too.
    last = reliable_checkpoint(rows.groupBy("part").agg(F.max(F.struct("doc_id", "tie")).alias("last")))
    every = Window.orderBy("part")
    fetched = last.select(F.col("last.doc_id").alias("l_id"), F.col("last.tie").alias("l_tie"), F.coalesce(
        F.lead("part").over(every), F.lit(last.agg(F.min("part")).first()[0])).alias("to"))
    borders = rows.join(F.broadcast(fetched), F.col("doc_id").eqNullSafe(F.col("l_id")) & (F.col("tie") == F.col("l_tie"))).groupBy("to").agg(
        F.first("doc_id").alias("doc_id"), F.first("text").alias("text"), F.first("tie").alias("tie")).withColumnRenamed("to", "part")
    both = rows.withColumn("fetched", F.lit(False)).unionByName(borders.withColumn("fetched", F.lit(True)))
    in_part = Window.partitionBy("part").orderBy(F.desc("fetched"), "doc_id", "tie")
    both = both.withColumn("own", F.lit(None) if own is None else own)
    return both.withColumns({"previous": F.lag("text").over(in_part), "previous_own": F.lag("own").over(in_part)}).where(
        "not fetched").select("doc_id", "text", "own", "previous", "previous_own")
