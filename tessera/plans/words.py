"""Word-frequency jobs over text lines (``corpus_lines``: line_id, file_name, line_no, text).

Tokens are the lower-cased pieces between runs of delimiter characters (see
``tessera.functions.text``).  Every count is a ``groupBy`` whose partial
aggregation runs in the scan tasks, so a very frequent word costs one row per
task in the shuffle, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.operators.text import adjacent_pairs, count_by_key, tokenize, tokenize_positions
from tessera.session import prepare_session, reliable_checkpoint, run_folder
from tessera.sources.sinks import materialize, shard_sorted, write_key_value_text
from tessera.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "corpus_lines")


def word_count(lines: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each distinct word over all lines; repeated lines count."""
    return count_by_key(tokenize(lines, text), "word")


def write_word_report(counts: DataFrame, path: str, shards: int = 2) -> None:
    """``word<TAB>count`` lines in ``shards`` files split by a hash of the word, each sorted by word."""
    write_key_value_text(shard_sorted(counts, "word", shards), "word", "count", path)


def run_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "word_count")
    result = materialize(word_count(_lines(spark, data_dir)), f"{out}/result")
    write_word_report(result, f"{out}/report")
    return result


# DuckDB form of the tokenizer, used by the expected-result SQL below.  DuckDB lower-cases
# dotted capital I to plain i and never uses the final sigma, so the text is first
# rewritten the way the JVM's locale-independent lower-casing treats those two.
JVM_LOWER_SQL = ("lower(regexp_replace(replace(text, '\u0130', 'i\u0307'), "
                 "'(\\p{L})\u03a3(\\P{L}|$)', '\\1\u03c2\\2', 'g'))")
TOKENS_SQL = ("list_filter(regexp_split_to_array(" + JVM_LOWER_SQL + ", "
              "'[ \\f\\n\\r\\t,.:;\"?!+=()\\[\\]«»{}<>…]+'), lambda w: w <> '')")

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({TOKENS_SQL}) AS word FROM corpus_lines) GROUP BY word
"""


def word_count_keep_empty(lines: DataFrame, text: str = "text") -> DataFrame:
    """Word counts that also count the empty token as the original line splitting produced it."""
    return count_by_key(tokenize(lines, text, keep_empty=True), "word")


def run_word_count_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_keep_empty(_lines(spark, data_dir))


WORD_COUNT_KEEP_EMPTY_SQL = f"""
WITH t AS (
  SELECT unnest({TOKENS_SQL}) AS word FROM corpus_lines
  UNION ALL
  SELECT '' FROM corpus_lines
  WHERE text = '' OR (regexp_matches(text, '^[ \\f\\n\\r\\t,.:;"?!+=()\\[\\]«»{{}}<>…]')
                      AND len({TOKENS_SQL}) > 0)
)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM t GROUP BY word
"""


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: line id, position among the line's tokens, word."""
    return tokenize_positions(lines, keep=["line_id"]).select(
        "line_id", F.col("pos").cast("int"), "word")


def run_tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_lines(_lines(spark, data_dir))


TOKENIZE_LINES_SQL = f"""
SELECT line_id, CAST(pos - 1 AS INT) AS pos, word FROM (
  SELECT line_id, unnest(t) AS word, unnest(generate_series(1, len(t))) AS pos
  FROM (SELECT line_id, {TOKENS_SQL} AS t FROM corpus_lines)
)
"""


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, by count then word; ranks 1..k.

    The ordered limit is a per-partition top-k merged once, not a global sort.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    top = word_count(lines).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def run_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words(_lines(spark, data_dir))


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INT) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 100
"""


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """Occurrences of each word in each file."""
    return count_by_key(tokenize(lines, keep=["file_name"]), "file_name", "word")


def run_word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_per_file(_lines(spark, data_dir))


WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_name, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT file_name, unnest({TOKENS_SQL}) AS word FROM corpus_lines) GROUP BY file_name, word
"""


def line_stats_per_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines (no token), tokens, distinct words and the most tokens on a line.

    The line figures are summed in the tasks that read the text; only distinct (file,
    word) pairs are shuffled for the vocabulary.
    """
    n = F.size(tokens("text"))
    totals = lines.select("file_name", n.alias("n")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("n") == 0).alias("n_blank_lines"),
        F.sum("n").cast("bigint").alias("n_tokens"),
        F.max("n").cast("int").alias("max_line_tokens"),
    )
    words = lines.select("file_name", F.explode(tokens("text")).alias("word")).distinct()
    vocab = words.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_distinct_words"))
    joined = totals.join(vocab, "file_name", "left")
    return joined.select("file_name", "n_lines", "n_blank_lines", "n_tokens",
                         F.coalesce("n_distinct_words", F.lit(0)).cast("bigint").alias("n_distinct_words"),
                         "max_line_tokens")


def run_line_stats_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_stats_per_file(_lines(spark, data_dir))


LINE_STATS_PER_FILE_SQL = f"""
WITH l AS (SELECT line_id, file_name, {TOKENS_SQL} AS t FROM corpus_lines),
s AS (
  SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines, CAST(count_if(len(t) = 0) AS BIGINT) AS n_blank_lines,
         CAST(sum(len(t)) AS BIGINT) AS n_tokens, CAST(max(len(t)) AS INT) AS max_line_tokens
  FROM l GROUP BY file_name
), v AS (
  SELECT file_name, CAST(count(DISTINCT word) AS BIGINT) AS n_distinct_words
  FROM (SELECT file_name, unnest(t) AS word FROM l) GROUP BY file_name
)
SELECT s.file_name, n_lines, n_blank_lines, n_tokens, coalesce(n_distinct_words, 0) AS n_distinct_words,
       max_line_tokens
FROM s LEFT JOIN v USING (file_name)
"""


def bigram_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each pair of consecutive tokens within lines."""
    return count_by_key(adjacent_pairs(lines), "word1", "word2")


def run_bigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return bigram_count(_lines(spark, data_dir))


BIGRAM_COUNT_SQL = f"""
WITH l AS (SELECT {TOKENS_SQL} AS t FROM corpus_lines),
p AS (
  SELECT t[i] AS word1, t[i + 1] AS word2
  FROM (SELECT t, unnest(generate_series(1, len(t) - 1)) AS i FROM l WHERE len(t) >= 2)
)
SELECT word1, word2, CAST(count(*) AS BIGINT) AS count FROM p GROUP BY word1, word2
"""


def word_line_frequency(lines: DataFrame) -> DataFrame:
    """For each word, the number of lines and of files containing it.

    Each line contributes its distinct words once; counting per (word, file)
    first keeps the distinct-file count a plain second aggregation.
    """
    per_line = lines.select("file_name", F.explode(F.array_distinct(tokens("text"))).alias("word"))
    per_file = per_line.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(F.sum("n").cast("bigint").alias("n_lines"),
                                        F.count(F.lit(1)).alias("n_files"))


def run_word_line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_line_frequency(_lines(spark, data_dir))


WORD_LINE_FREQUENCY_SQL = f"""
WITH p AS (SELECT DISTINCT line_id, file_name, unnest({TOKENS_SQL}) AS word FROM corpus_lines)
SELECT word, CAST(count(DISTINCT line_id) AS BIGINT) AS n_lines, CAST(count(DISTINCT file_name) AS BIGINT) AS n_files
FROM p GROUP BY word
"""


def distinct_words_per_file_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and approximate vocabulary size per file, in one aggregation pass.

    Each line yields its tokens, or one null row when it has none, so the line
    count comes from position 0 (or the null) of every line.
    """
    exploded = lines.select("file_name", F.posexplode_outer(tokens("text")).alias("pos", "word"))
    return exploded.groupBy("file_name").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_lines"),
        F.approx_count_distinct("word", rsd).cast("bigint").alias("n_words_est"),
    )


def run_distinct_words_per_file_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_words_per_file_approx(_lines(spark, data_dir))


def heavy_hitter_words_approx(lines: DataFrame, share: float = 0.005, slack: float = 0.0005) -> DataFrame:
    """Words holding at least ``share`` of all tokens.

    Counts come from the map-side-combined word count, so each reported count is
    exact; the cut is placed ``slack`` below ``share`` so that every word at or
    above the share is kept and none below ``share - slack`` is.  The counts are
    checkpointed once, so the total and the cut read them instead of the text.
    """
    counts = reliable_checkpoint(word_count(lines))
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= F.lit((share - slack) * total)).select(
        "word", F.col("count").alias("count_est"))


def run_heavy_hitter_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_words_approx(_lines(spark, data_dir))


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart from the rest of the corpus, by log-likelihood ratio.

    A word's score compares how often it occurs in the file and elsewhere with what equal
    shares would give; only words more frequent in the file take part.  Scores are rounded
    to three decimals, and ties go to the smaller word.
    """
    counts = reliable_checkpoint(word_count_per_file(lines).where("file_name is not null"))
    by_word = counts.groupBy("word").agg(F.sum("count").alias("everywhere"))
    by_file = reliable_checkpoint(counts.groupBy("file_name").agg(F.sum("count").alias("size")))
    total = by_file.agg(F.sum("size")).first()[0] or 0
    a, b, c = F.col("count"), F.col("everywhere") - F.col("count"), F.col("size")
    d = F.lit(total) - c
    expected = F.col("everywhere").cast("double") / total if total else F.lit(0.0)
    score = 2 * (a * F.log(a / (c * expected)) + F.when(b > 0, b * F.log(b / (d * expected))).otherwise(0.0))
    # The products of counts can pass 64 bits.
    more_here = a.cast("decimal(19,0)") * d.cast("decimal(19,0)") > b.cast("decimal(19,0)") * c.cast("decimal(19,0)")
    scored = counts.join(by_word, "word").join(by_file, "file_name").where(more_here).select(
        "file_name", "word", a.alias("n_file"), b.alias("n_other"), F.round(score, 3).alias("score"))
    best = Window.partitionBy("file_name").orderBy(F.col("score").desc(), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "file_name", "rank", "word", "n_file", "n_other", "score")


def run_file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_keywords(_lines(spark, data_dir))


FILE_KEYWORDS_SQL = f"""
WITH n AS ({WORD_COUNT_PER_FILE_SQL}),
s AS (
  SELECT file_name, word, count AS a, sum(count) OVER (PARTITION BY word) - count AS b,
         sum(count) OVER (PARTITION BY file_name) AS c, sum(count) OVER () - sum(count) OVER (PARTITION BY file_name) AS d
  FROM n WHERE file_name IS NOT NULL
), scored AS (
  SELECT file_name, word, a, b, round(2 * (a * ln(a / (c * (a + b) / (c + d)))
         + CASE WHEN b > 0 THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END), 3) AS score
  FROM s WHERE a * d > b * c
), ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank FROM scored)
SELECT file_name, CAST(rank AS INT) AS rank, word, CAST(a AS BIGINT) AS n_file, CAST(b AS BIGINT) AS n_other, score
FROM ranked WHERE rank <= 10
"""
