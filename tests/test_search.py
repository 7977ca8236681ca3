"""The word index against a scan of all lines, and what a search reads."""

import re

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.plans import search
from tessera.sources.tables import read_table
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", [sf_dir("sf0.001"), odd_dir()])
def test_index_matches_sql(spark, folder):
    assert_same_rows(search.run_word_search_index(spark, folder), duck(folder), search.WORD_SEARCH_INDEX_SQL)


def test_searches_match_a_scan_and_read_few_files(spark, scratch):
    lines = read_table(spark, sf_dir("sf0.001"), "corpus_lines")
    path = f"{scratch}/index"
    search.write_word_index(lines, path)
    common = [r.word for r in search.read_word_index(spark, path).groupBy("word").agg(
        F.sum(F.size("line_ids")).alias("n")).orderBy(F.desc("n"), "word").limit(6).collect()]
    for words in ([common[0]], [common[1].upper(), common[2]], common[:4], [common[5], common[5]], [common[0], "no-such-word"], []):
        lowered = [w.lower() for w in words]
        want = lines.where(F.size(F.array_intersect(tokens("text"), F.array(*map(F.lit, lowered)))) == len(set(lowered))) if words else None
        got = sorted(r.line_id for r in search.search_lines(spark, path, words).collect())
        assert got == (sorted(r.line_id for r in want.collect()) if words else [])
    one = search.search_lines(spark, path, [common[0]])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", plan) and re.search(r"PushedFilters: \[[^\]]*\(word,", plan)
    held = search.read_word_index(spark, path)
    bucket = held.where(F.col("word") == common[0]).select("bucket").first()[0]
    read = held.where(F.col("bucket") == bucket).select(F.input_file_name()).distinct().count()
    assert read < held.select(F.input_file_name()).distinct().count() / 4


def test_index_of_odd_lines(spark, scratch):
    rows = [(1, "f", "A a, b"), (2, "f", ""), (3, "g", "b"), (3, "g", "b"), (4, None, None), (5, None, "a")]
    search.write_word_index(spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, text STRING"), f"{scratch}/odd")
    got = {(r.word, r.file_name): r.line_ids for r in search.read_word_index(spark, f"{scratch}/odd").collect()}
    assert got == {("a", "f"): [1], ("b", "f"): [1], ("b", "g"): [3], ("a", None): [5]}
    search.write_word_index(spark.createDataFrame([], "line_id BIGINT, file_name STRING, text STRING"), f"{scratch}/none")
    assert search.search_lines(spark, f"{scratch}/none", ["a"]).count() == 0
