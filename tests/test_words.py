"""Hand-worked text cases, counting laws and the approximate text summaries."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import DELIMITER_RUN
from tessera.plans import words

from .conftest import sf_dir

# Mixed-case words, guillemets and ellipsis, an empty line, a delimiter-only line, and word characters
# that are not delimiters (apostrophe, hyphen, slash, dash, digits).
LINES = ["Hello, hello WORLD!", "«Мир» мир…", "", "?!", "don't re-run a/b — 3.14"]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(i, "f.txt", i + 1, t) for i, t in enumerate(LINES)],
                                 "line_id BIGINT, file_name STRING, line_no INT, text STRING")


def test_word_count_fixture(lines):
    got = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert got == {"hello": 2, "мир": 2, "world": 1, "don't": 1, "re-run": 1, "a/b": 1, "—": 1, "3": 1, "14": 1}


def test_keep_empty_counts_the_original_empty_tokens(lines):
    got = {r.word: r["count"] for r in words.word_count_keep_empty(lines).collect()}
    assert got.pop("") == 2
    assert got == {r.word: r["count"] for r in words.word_count(lines).collect()}


def test_tokenize_positions_and_bigrams(lines):
    toks = [(r.line_id, r.pos, r.word) for r in words.tokenize_lines(lines).orderBy("line_id", "pos").collect()]
    assert toks[:3] == [(0, 0, "hello"), (0, 1, "hello"), (0, 2, "world")]
    pairs = {(r.word1, r.word2): r["count"] for r in words.bigram_count(lines).collect()}
    assert pairs[("hello", "hello")] == 1 and ("world", "мир") not in pairs
    assert sum(pairs.values()) == 2 + 1 + 5


def test_line_stats(lines):
    r = words.line_stats_per_file(lines).first()
    assert (r.n_lines, r.n_blank_lines, r.n_tokens, r.n_distinct_words, r.max_line_tokens) == (5, 2, 11, 9, 6)


def test_counts_sum_to_token_total_and_ignore_case(spark):
    src = spark.read.parquet(f"{sf_dir('sf0.01')}/corpus_lines.parquet")
    total = src.select(F.sum(F.size(F.filter(F.split(F.lower("text"), DELIMITER_RUN),
                                             lambda w: w != ""))))
    counts = words.word_count(src)
    assert counts.agg(F.sum("count")).first()[0] == total.first()[0]
    upper = src.withColumn("text", F.upper("text"))
    lower_cased = src.withColumn("text", F.lower("text"))
    assert words.word_count(upper.withColumn("text", F.lower("text"))).exceptAll(
        words.word_count(lower_cased)).isEmpty()


def test_results_do_not_depend_on_partitioning(spark):
    src = spark.read.parquet(f"{sf_dir('sf0.01')}/corpus_lines.parquet")
    a = words.word_count(src)
    b = words.word_count(src.repartition(7))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_distinct_words_estimate(spark):
    got = words.run_distinct_words_per_file_approx(spark, sf_dir("sf0.01")).toPandas().set_index("file_name")
    exact = words.line_stats_per_file(spark.read.parquet(f"{sf_dir('sf0.01')}/corpus_lines.parquet")).toPandas()
    for r in exact.itertuples():
        est = got.loc[r.file_name]
        assert est.n_lines == r.n_lines
        assert math.isclose(est.n_words_est, r.n_distinct_words, rel_tol=0.05)


def test_heavy_hitters_bounds(spark):
    src = spark.read.parquet(f"{sf_dir('sf0.01')}/corpus_lines.parquet")
    exact = {r.word: r["count"] for r in words.word_count(src).collect()}
    total = sum(exact.values())
    got = {r.word: r.count_est for r in words.heavy_hitter_words_approx(src).collect()}
    assert {w for w, c in exact.items() if c >= 0.005 * total} <= set(got)
    assert all(exact[w] >= 0.004 * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.001 * total for w in got)


def test_word_report_shards(spark, scratch):
    out = f"{scratch}/wc"
    words.run_word_count(spark, sf_dir("sf0.001"), out)
    import glob
    files = sorted(glob.glob(f"{out}/report/part-*"))
    assert len(files) == 2
    for path in files:
        keys = [line.split("\t")[0] for line in open(path, encoding="utf-8").read().splitlines()]
        assert keys == sorted(keys, key=lambda w: w.encode("utf-8"))
    with pytest.raises(Exception):
        words.write_word_report(spark.read.parquet(f"{out}/result"), f"{out}/report")


def test_word_count_combines_before_the_shuffle(spark):
    src = spark.read.parquet(f"{sf_dir('sf0.01')}/corpus_lines.parquet")
    plan = words.word_count(src)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert "ReadSchema: struct<text:string>" in plan


@pytest.mark.parametrize("text, empties", [("", 1), ("  a", 1), ("a  ", 0), (",,", 0), ("a, b", 0), ("…x", 1),
                                           (" x", 1), ("\u00a0x", 0)])
def test_empty_token_rule(spark, text, empties):
    df = spark.createDataFrame([(1, "f", 1, text)], "line_id BIGINT, file_name STRING, line_no INT, text STRING")
    got = {r.word: r["count"] for r in words.word_count_keep_empty(df).collect()}
    assert got.get("", 0) == empties
