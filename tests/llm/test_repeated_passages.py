"""Passage removal and its suffix arrays against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import repeated_passages
from tessera.llm.suffix_array import permuted_common_prefixes, suffix_array


def _brute(rows, length):
    """Per row: bytes, removed bytes, runs of them and what is left."""
    first = {}
    for doc_id, text in rows:
        order, data = -1 if doc_id is None else doc_id, (text or "").encode()
        for i in range(len(data) - length + 1):
            first[data[i:i + length]] = min(order, first.get(data[i:i + length], order))
    out = []
    for doc_id, text in rows:
        order, data = -1 if doc_id is None else doc_id, (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < order:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((doc_id, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def _key(row):
    return (row[0] is not None, row[0] or 0, row[1:])


@pytest.mark.parametrize(("length", "hot"), [(50, 200_000), (50, 3), (24, 200_000), (17, 5)])
def test_repeated_passages_match_brute_force(spark, length, hot):
    rng = random.Random(length)
    words = ["über", "a", "the", "whole", "passage", "again", "\n", "日本語", "xx"]
    shared = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 40))) for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [rng.choice(shared) if rng.random() < 0.5 else " ".join(rng.choice(words) for _ in range(rng.randint(1, 30)))
                 for _ in range(rng.randint(0, 6))]
        rows.append((i // 2 if i < 20 else i, " ".join(parts)[rng.randint(0, 9):]))
    rows += [(200, rows[30][1]), (201, rows[30][1]), (202, "ab" * 600), (203, "b" * 70 + "ab" * 400), (1, None), (None, rows[31][1]),
             (204, ""), (205, shared[0][:20]), (201, rows[30][1]), (207, "z" * 3000), (208, "z" * 60), (209, "Z" * 100 + "z" * 49)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id INT, text STRING, document STRING, spans INT").repartition(3)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeated_passages.remove_repeats(docs, length, hot).collect()]
    assert sorted(got, key=_key) == sorted(_brute(rows, length), key=_key)
    assert sum(r[2] for r in got) > 1000


def test_long_repeats_move_few_bytes(spark):
    rng = random.Random(5)
    # Made-up texts: one long passage in all of them, between letters of their own.
    repeated, own = ("".join(rng.choices("abcdefghij ", k=3000)) for _ in range(2))
    rows = [(i, own[60 * i:60 * i + 60] + repeated + own[-60 * i - 60:-60 * i or None]) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING").repartition(20)
    moved = repeated_passages.possible_repeats(docs).agg(F.sum(F.length("passage"))).first()[0]
    assert moved < 20 * 3000 / 2
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()]
    assert sorted(got) == _brute(rows, 50)


def test_texts_without_passages(spark):
    schema = "doc_id INT, text STRING"
    assert repeated_passages.remove_repeats(spark.createDataFrame([], schema)).count() == 0
    got = repeated_passages.remove_repeats(spark.createDataFrame([(1, None), (2, "short"), (3, "short")], schema)).collect()
    assert sorted(tuple(r)[:4] for r in got) == [(1, 0, 0, 0), (2, 5, 0, 0), (3, 5, 0, 0)]


def test_suffix_arrays_match_sorted_suffixes():
    rng = random.Random(1)
    for size in [*range(12), *[60] * 150, 3000]:
        letters = rng.choice([1, 2, 3, 256])
        text = bytes(rng.randrange(letters) for _ in range(size))
        text += text[:size // 2]
        data = np.frombuffer(text, np.uint8)
        want = sorted(range(len(text)), key=lambda i: text[i:])
        order = suffix_array(data, len(text))
        assert order.tolist() == want
        assert [text[i:i + 7] for i in suffix_array(data, 7)] == [text[i:i + 7] for i in want]
        shared = permuted_common_prefixes(data, order, 9)
        for a, b in zip(want, want[1:]):
            assert text[a:a + shared[b]] == text[b:b + shared[b]]
            assert shared[b] == 9 or text[a:a + shared[b] + 1] != text[b:b + shared[b] + 1]
