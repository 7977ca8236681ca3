"""Prepare a training corpus from raw documents: each stage works on what the one before it kept.

``run`` applies ``STAGES`` in order.  Every stage takes (spark, docs, sf_dir) and returns
a DataFrame; all but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, languages, mixing, near_duplicates, token_store
from tessera.session import reliable_checkpoint, run_folder


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents that come without one, and drop those in which none can be told: without text or letters."""
    names, table = languages.learn_languages(docs)
    if not names:  # without labels, letters alone tell that there is a language
        return docs.where(languages.has_letter(F.col("text")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    judged = languages.predict_languages(rows, names, table, keep=("row",)).where(F.col("lang_pred") != languages.UNKNOWN)
    return judged.select(*[F.coalesce(F.col("row")[c], "lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c)
                           for c in docs.columns])


def _keyed(docs: DataFrame) -> DataFrame:
    """(row, text, row_key): the key tells apart texts under one id and is never null; null ids come last."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text", F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.xxhash64("text").alias("text")).alias("row_key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that share four fifths of their five-word n-grams, keep one row: that with the smallest id."""
    rows = _keyed(docs)
    found = near_duplicates.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"), words=5, percent=80)
    several = reliable_checkpoint(found.groupBy(F.col("doc_id").alias("row_key")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("doc_id") != F.col("component_id")).alias("dropped")).where("rows > 1 or dropped"))
    repeated = rows.join(several.where("not dropped"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return rows.join(several, "row_key", "left_anti").unionByName(repeated).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    rows = _keyed(docs)
    found = contamination.contaminated(rows.select(F.col("row_key").alias("doc_id"), "text"),
                                       spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(found.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 5, 2, 1 in turn, none of them read more than twice."""
    plan = mixing.sampling_plan(docs, mixing.rank_weights(docs), total_share=1.5, max_epochs=2.0)
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    return mixing.with_repeats(rows, plan).where("repeats > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the mix as compressed token ids; one row for each stored document."""
    return token_store.store_and_read(docs)


STAGES = [
    ("languages", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
