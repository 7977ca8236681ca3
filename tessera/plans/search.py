"""A stored index from words to the lines that hold them, and searches that read only a small part of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.plans.words import TOKENS_SQL
from tessera.session import run_folder
from tessera.sources.tables import read_tables

#: The index is divided into this many folders by a hash of the word.
BUCKETS = 64


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def posting_lists(lines: DataFrame) -> DataFrame:
    """(word, file_name, line_ids): the lines of each file that hold the word, each once and in ascending order."""
    held = lines.select("file_name", "line_id", F.explode(F.array_distinct(tokens("text"))).alias("word"))
    return held.groupBy("word", "file_name").agg(F.array_sort(F.collect_set("line_id")).alias("line_ids"))


def write_word_index(lines: DataFrame, path: str) -> None:
    """Write the posting lists into the new folder ``path``: one folder per bucket, and in it files in order of the words.

    A search opens its words' buckets alone, and in these only row groups whose range
    of words can hold them.
    """
    lists = posting_lists(lines).withColumn("bucket", _bucket(F.col("word")))
    order = ["bucket", "word", "file_name"]
    lists.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").parquet(path)


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("word STRING, file_name STRING, line_ids ARRAY<BIGINT>, bucket INT").parquet(path)


def search_lines(spark: SparkSession, path: str, words: list[str]) -> DataFrame:
    """(line_id) of every line that holds all the words, in any order; no words find no lines.

    Words are compared in lower case, by the same rules as the index.
    """
    wanted = spark.createDataFrame([(w,) for w in words], "word STRING").select(F.lower("word").alias("word")).distinct()
    found = {r["word"]: r["bucket"] for r in wanted.select("word", _bucket(F.col("word")).alias("bucket")).collect()}
    held = read_word_index(spark, path).where(F.col("bucket").isin(list(found.values())) & F.col("word").isin(list(found)))
    return held.select("word", F.explode("line_ids").alias("line_id")).groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") == len(found)).select("line_id")


def run_word_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the index over all text lines and return its posting lists as stored."""
    (lines,) = read_tables(spark, data_dir, "corpus_lines")
    path = f"{out_dir or run_folder(spark, 'word_search_index')}/index"
    write_word_index(lines, path)
    return read_word_index(spark, path).drop("bucket")


WORD_SEARCH_INDEX_SQL = f"""
SELECT word, file_name, list(line_id ORDER BY line_id) AS line_ids
FROM (SELECT DISTINCT file_name, line_id, unnest({TOKENS_SQL}) AS word FROM corpus_lines) GROUP BY word, file_name
"""
