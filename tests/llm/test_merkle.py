"""The manifest against a tree hashed row by row."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars INT, text STRING, rank STRING, size INT"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The top, and for each node the others of its run at every level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = i - i % 3
            ways[k].append((nodes[run:i], nodes[i + 1:run + 3]))
        nodes = [_hash(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], ways


def _expected(rows, tampered):
    """(doc_id, leaf, subroot, root, proof hash, folded root, verified) of each row."""
    sources = defaultdict(list)
    for r in rows:
        sources[r[1]].append((r[0] is not None, r[0] or 0, _leaf(*r[:5]), _leaf(*r[:4], tampered(r[4])), r[0]))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([x[2] for x in sorted(sources[s], key=lambda x: x[:3])]) for s in names}
    root, tops = _tree([trees[s][0] for s in names])
    out = []
    for s, top in zip(names, tops):
        for (_, _, leaf, other, doc_id), way in zip(sorted(sources[s], key=lambda x: x[:3]), trees[s][1]):
            folded = other
            for left, right in way + top:
                folded = _hash(*left, folded, *right)
            out.append((doc_id, leaf, trees[s][0], root, _hash(*[n for a, b in way + top for n in a + b]), folded, folded == root))
    return out


def _key(row):
    return tuple((v is not None, v) for v in row)


@pytest.mark.parametrize("rows", [
    [(1, "a", "en", 3, "x\ny", "r", 0)],
    [(i, "a", "en", 3, f"x{i}\ny", "r", 0) for i in range(3)],
    # A large source, small ones, a null source and id, null and empty texts, repeated rows and repeated ids.
    [(i, "big", "en", i, f"text {i}\n" if i % 3 else None, None, 7) for i in range(760)]
    + [(5000 + i, f"s{i % 7}é", None, None, "", "x", 7) for i in range(40)]
    + [(None, None, None, None, None, None, None), (3, None, "de", 1, "a\nb", None, None), (3, None, "de", 1, "a\nb", None, None),
       (3, None, "de", 2, "other", None, None)],
], ids=["one", "three", "mixed"])
def test_manifest_matches_trees_hashed_row_by_row(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle.verify_documents(docs, F.replace("text", F.lit("\n"), F.lit(""))).collect()
    want = _expected(rows, lambda t: t and t.replace("\n", ""))
    assert sorted(map(tuple, got), key=_key) == sorted(want, key=_key)


def test_manifest_of_no_documents(spark):
    assert merkle.verify_documents(spark.createDataFrame([], SCHEMA), F.col("text")).count() == 0
