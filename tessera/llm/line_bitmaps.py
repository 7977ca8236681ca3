"""Drop lines that repeat across documents, returning keep bitmaps instead of text.

A line's key is its text without white space at either end, A-Z in lower case.
Keys are hashed, range-partitioned and sorted by document and position, so that one
pass over each range meets a key's first occurrence and counts its documents.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint

BLANKS = " \t\n\x0b\x0c\r"
#: A key's occurrences are dealt over this many cells, so that one frequent line fills no single task.
CELLS = 32
WORD_BITS = 64


def line_key(line: Column) -> Column:
    """The text by which lines are compared."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _document() -> Column:
    return F.xxhash64("doc_id", "text")


def keep_bitmaps(docs: DataFrame, min_docs: int = 2, min_chars: int = 1, keep_first: bool = True) -> DataFrame:
    """(document, dropped, bits) for every document that loses lines.

    Lines whose key has ``min_chars`` code points or more and is found in ``min_docs``
    documents or more are dropped everywhere, or everywhere but in its first
    occurrence by document id and position with ``keep_first``.  ``document`` is the
    hash of id and text, so repeated rows are one document.  ``bits`` holds a set bit
    for each dropped line, 64 lines to a number, and ends with the last one that has any.
    """
    lines = reliable_checkpoint(
        docs.select("doc_id", _document().alias("document"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "document", "pos", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "document", "pos", F.xxhash64("key").alias("key")))
    cell = F.pmod("document", F.lit(CELLS)).cast("int")
    ranged = (lines.withColumn("cell", cell).repartitionByRange("key", "cell")
              .sortWithinPartitions("key", "cell", "doc_id", "document", "pos"))
    in_cell = Window.partitionBy("key", "cell").orderBy("doc_id", "document", "pos")
    counted = ranged.withColumn("opens", ~F.col("document").eqNullSafe(F.lag("document").over(in_cell)))
    cells = counted.groupBy("key", "cell").agg(
        F.count_if("opens").alias("docs"), F.min(F.struct("doc_id", "document", "pos")).alias("first"))
    frequent = cells.groupBy("key").agg(F.sum("docs").alias("docs"), F.min("first").alias("first")).where(
        F.col("docs") >= min_docs)
    found = lines.join(frequent, "key")
    if keep_first:
        found = found.where((F.col("document") != F.col("first.document")) | (F.col("pos") != F.col("first.pos")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % WORD_BITS)
    words = found.groupBy("document", F.floor(F.col("pos") / WORD_BITS).cast("int").alias("word")).agg(
        F.bit_or(bit).alias("bits"))
    return words.groupBy("document").agg(
        F.sum(F.bit_count("bits")).alias("dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("found"), F.max("word").alias("last")
    ).select("document", "dropped", F.transform(
        F.sequence(F.lit(0), F.col("last")), lambda w: F.coalesce(F.try_element_at("found", w), F.lit(0))).alias("bits"))


def kept_text(text: Column, bits: Column) -> Column:
    """The text without its dropped lines; without a bitmap, the text itself."""
    def stays(_, i):
        word = F.coalesce(F.get(bits, F.floor(i / WORD_BITS).cast("int")), F.lit(0).cast("long"))
        return F.call_function("shiftrightunsigned", word, i % WORD_BITS).bitwiseAND(F.lit(1)) == 0
    return F.when(bits.isNull(), F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(F.filter(_lines(text), stays), "\n"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 1, keep_first: bool = True) -> DataFrame:
    """(doc_id, n_lines, n_dropped, bits, text) for every row, the text without its dropped lines."""
    bitmaps = keep_bitmaps(docs, min_docs, min_chars, keep_first)
    rows = docs.select("doc_id", "text", _document().alias("document"))
    return rows.join(bitmaps, "document", "left").select(
        "doc_id", F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("dropped", F.lit(0)).cast("long").alias("n_dropped"), "bits",
        kept_text(F.col("text"), F.col("bits")).alias("text"))


def run_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop every line found in ten or more documents; a digest of the text that is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, min_docs=10, min_chars=1, keep_first=False).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
