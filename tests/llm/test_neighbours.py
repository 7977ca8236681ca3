"""Each document beside the one before it, against a sorted list."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import fingerprints, neighbours


@pytest.mark.parametrize("part_bytes", [1 << 24, 300, 20])
def test_previous_texts_match_a_sorted_list(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(neighbours, "PART_BYTES", part_bytes)
    rng = random.Random(part_bytes)
    rows = [(i * rng.choice([1, 1, 50]), "x" * rng.randint(0, 30) + str(i)) for i in range(1, 200)]
    rows = list({r[0]: r for r in rows}.values()) + [(-5, None), (1_000_000, "last"), (None, "no id")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id BIGINT, text STRING, part STRING").repartition(3)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    want = {r[0]: (r[1] or "", before[1] or "") for before, r in zip([ordered[-1], *ordered], ordered)}
    got = neighbours.beside_previous(docs).collect()
    assert len(got) == len(rows) and {r.doc_id: (r.text, r.previous) for r in got} == want


def test_few_and_equal_documents(spark):
    schema = "doc_id INT, text STRING"
    assert neighbours.beside_previous(spark.createDataFrame([], schema)).count() == 0
    assert neighbours.beside_previous(spark.createDataFrame([(1, "a")], schema), F.length("text")).first() == (1, "a", 1, "a", 1)
    got = neighbours.beside_previous(spark.createDataFrame([(1, "a"), (1, "a"), (1, "b")], schema)).collect()
    assert sorted(r.text for r in got) == ["a", "a", "b"] == sorted(r.previous for r in got)


def test_versions_are_compared(spark):
    text = " ".join(f"Sentence number {i} of this text." for i in range(60))
    rows = [(1, text, text[:1500] + "Other words. " * 3, "Nothing alike. " * 9), (2, None, "", None), (3, "a", "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, edited STRING, next STRING").withColumns(
        {"own": fingerprints.text_fingerprint("text"), "other": fingerprints.text_fingerprint("next")})
    got = {r.doc_id: r for r in fingerprints.compare_versions(docs).orderBy("doc_id").collect()}
    assert got[1].n_chars == len(text) and got[1].edited_sha256 == hashlib.sha256(rows[0][2].encode()).hexdigest()
    assert 0.5 < got[1].near_edited < 1 and got[1].near_next < 0.3
    assert (got[2].n_chars, got[2].near_edited, got[2].near_next) == (0, 1.0, 1.0)
    assert got[3].fingerprint == got[3].edited_fingerprint and got[3].near_edited == 1.0 and got[3].near_next < 1
    assert docs.where(F.lit(False)).transform(fingerprints.compare_versions).count() == 0
