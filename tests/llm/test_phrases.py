"""Mined phrases against counts over all runs of words."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import phrases
from tessera.llm.key_filter import KeyFilter


def _brute(rows, min_count, cover, best):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {g: n for g, n in counts.items() if len(g[1]) > 1 and n >= min_count}
    covered = set()
    for (lang, words), n in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                if 100 * n >= cover * counts[lang, words[i:i + k]]:
                    covered.add((lang, words[i:i + k]))
    found = defaultdict(list)
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            score, k = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words)))
            found[lang].append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
            for lang, all_of in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(all_of)[:best], 1)}


def test_phrases_match_brute_force(spark):
    rng = random.Random(5)
    words = ["New", "york", "é", "the", "of", "a", "x-y", "b", "c", " q"]
    passage = "this whole passage runs on and on without any end for many words"
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", "!"]) for _ in range(rng.randint(0, 60)))
        rows.append((text + ("\n" + passage if i % 6 == 0 else ""), rng.choice(["en", "en", "de", None])))
    rows += [(None, "en"), ("", None), ("...", "xx"), ("a " * 5000, "de"), ("New York", "en"), ("New York", "en")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text STRING, lang STRING, words STRING, n INT").repartition(3)
    for min_count, cover, best in ((30, 80, 2000), (5, 60, 40)):
        got = {tuple(r) for r in phrases.collocations(docs, min_count, cover, best).collect()}
        assert got == _brute(rows, min_count, cover, best) and len(got) > 5


def test_unary_paths_are_joined(spark):
    text = "one two three four five six seven. zero two three four five nine"
    docs = spark.createDataFrame([(text, "en")] * 4, "text STRING, lang STRING")
    runs = phrases.node_flow(phrases.count_walks(docs, 2))
    got = {(" ".join(r.words), r.n) for r in phrases.compact_paths(runs).collect()}
    assert got == {("one two three four", 4), ("zero two three four", 4), ("two three four five", 8),
                   ("three four five six seven", 4), ("three four five nine", 4)}


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text STRING, lang STRING")).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None)], "text STRING, lang STRING")).where(F.col("n") >= 0).count() == 0


def test_a_batch_of_long_texts_takes_little_memory():
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["some", "words", "of", "a", "text", "é"], k=40_000)) for _ in range(60)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * 60})
    every = KeyFilter(np.full(64, np.iinfo(np.uint64).max), 12)
    tracemalloc.start()
    counted = sum(sum(part.column("n").to_pylist()) for part in phrases._walk(iter([batch]), every, every))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counted == 2 * 60 * 40_000
    assert peak < 200 << 20
