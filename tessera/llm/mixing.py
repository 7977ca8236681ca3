"""Mix sources to target weights: capped water-filling, then seeded repetitions.

Every source gets a share of the wanted total in proportion to its weight, but no
source is repeated more than ``max_epochs`` times; what a capped source cannot take
is shared among the others by weight until no source is above its cap.  A target of
1.4 epochs takes every document once and a seeded part of the documents, holding
0.4 of the source's words, once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.lookup import bounded_broadcast
from tessera.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
#: A source's documents are dealt over this many slots by their hash to find where its sample ends.
SLOT_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words in a text; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def rank_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """(source, weight): the weights of ``cycle`` in turn, sources by code point and null last."""
    ranked = docs.select("source").distinct().select(
        "source", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("rank"))
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.select("source", F.get(weights, (F.col("rank") - 1) % len(cycle)).alias("weight"))


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, weight, source_size): weighted shares of ``total``, none above its cap.

    All uncapped sources stand at one level of words per unit of weight.  Each round
    caps the sources that the level overfills and raises the level by what they leave;
    it only rises, so the rounds end after at most one per source.  If all the caps
    together are below ``total``, every source stops at its cap.
    """
    cap, weight = F.col("source_size") * F.lit(float(max_epochs)), F.col("weight")
    level = 0.0
    while True:
        full = cap <= weight * level
        row = sources.agg(F.sum(F.when(full, cap)).alias("capped"), F.sum(F.when(~full, weight)).alias("open")).first()
        if not row["open"]:
            break
        risen = max(0.0, total - (row["capped"] or 0.0)) / row["open"]
        if risen <= level:
            break
        level = risen
    return sources.withColumn("target", F.least(cap, weight * level))


def _hash(seed: int) -> Column:
    return F.xxhash64(F.col("doc_id"), F.lit(seed))


def _slot(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - SLOT_BITS)


def sampling_plan(docs: DataFrame, weights: DataFrame, total_share: float = 1.0, max_epochs: float = 2.0,
                  seed: int = 0) -> DataFrame:
    """One row per source: its size, target, whole repetitions, and the hash up to which documents come once more.

    The hash is found without ordering a whole source: word totals per slot of the
    hash range give the slot in which the wanted words end, and only that slot's
    documents are ordered.  The words taken miss a target by half a document at most.
    """
    rows = reliable_checkpoint(docs.select(
        F.col("source").alias("s"), word_count(F.col("text")).alias("size"), _hash(seed).alias("h")))
    sizes = rows.groupBy("s").agg(F.sum("size").alias("source_size"))
    wanted = weights.groupBy(F.col("source").alias("w_s")).agg(
        F.greatest(F.coalesce(F.max("weight"), F.lit(0.0)), F.lit(0.0)).cast("double").alias("weight"))
    sources = reliable_checkpoint(sizes.join(wanted, F.col("s").eqNullSafe(F.col("w_s")), "left").select(
        "s", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = reliable_checkpoint(
        fill_targets(sources, words * total_share, max_epochs).withColumn("whole", F.floor(epochs))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))

    in_order = Window.partitionBy("s").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.groupBy("s", _slot(F.col("h")).alias("slot")).agg(F.sum("size").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(in_order), F.lit(0)))
    rest = plan.select(F.col("s").alias("p_s"), "rest").where("rest > 0")
    ends = slots.join(rest, F.col("s").eqNullSafe(F.col("p_s"))).where(
        "before < rest and rest <= before + n").select(F.col("s").alias("e_s"), F.col("slot").alias("end_slot"),
                                                       "before", "rest")
    by_hash = Window.partitionBy("e_s").orderBy("h").rangeBetween(Window.unboundedPreceding, 0)
    last = (rows.join(bounded_broadcast(ends), F.col("s").eqNullSafe(F.col("e_s")) & (_slot(F.col("h")) == F.col("end_slot")))
            .withColumn("upto", F.col("before") + F.sum("size").over(by_hash))
            .groupBy("e_s", "end_slot")
            .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("h"))).alias("end_hash")))
    return plan.join(last, F.col("s").eqNullSafe(F.col("e_s")), "left").select(
        F.col("s").alias("plan_source"), "source_size", "target", "whole", "end_slot", "end_hash")


def with_repeats(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add the plan's columns and ``repeats``, how often the mix takes each document; texts are not shuffled
    while the plan, one row per source, is small enough to broadcast."""
    slot, h = _slot(_hash(seed)), _hash(seed)
    again = (slot < F.col("end_slot")) | ((slot == F.col("end_slot")) & (h <= F.col("end_hash")))
    return docs.join(bounded_broadcast(plan), docs["source"].eqNullSafe(plan["plan_source"]), "left").withColumn(
        "repeats", (F.col("whole") + F.coalesce(again, F.lit(False)).cast("int")).cast("int"))


def mix_sources(docs: DataFrame, weights: DataFrame, total_share: float = 1.0, max_epochs: float = 2.0,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, repeats, taken).

    Sizes are words.  Documents with equal ids in one source are taken together; a null
    source is a source of its own; a source without weight, or without words, is not taken.
    """
    plan = sampling_plan(docs, weights, total_share, max_epochs, seed)
    narrow = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_repeats(narrow, plan, seed).select(
        "doc_id", "source", "size", "source_size", "target", "repeats",
        (F.col("size") * F.col("repeats")).alias("taken"))


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents to 150% of their words, sources weighing 5, 2, 1 in turn and none read over twice."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs, rank_weights(docs), total_share=1.5, max_epochs=2.0)
