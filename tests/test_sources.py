"""File readers over small files written by the tests."""

import json
import os

import pytest
from tessera.sources.text import read_text_files

HEADER = ",".join(f"f{i}" for i in range(23))


def _line(origin="1", dest="2", delay="10.0", cancelled="0.0", width=23, quoted_name=False):
    fields = ["0"] * 23
    fields[11], fields[14], fields[18], fields[19] = origin, dest, delay, cancelled
    if quoted_name:
        fields[6] = '"Carrier, ""Big"""'
    return ",".join(fields[:width])


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_text_files(spark, scratch):
    root = os.path.join(scratch, "texts")
    os.makedirs(os.path.join(root, "a b"))
    with open(os.path.join(root, "a b", "x+y.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("one\ntwo\rthree\r\n\nlast\n")
    rows = [(r.file_name, r.text) for r in read_text_files(spark, root).collect()]
    assert sorted(rows) == sorted([("a b/x+y.txt", t) for t in ["one", "two", "three", "", "last"]])


def test_text_lines(spark, scratch):
    from tessera.sources.text import read_text_lines
    with open(os.path.join(scratch, "a.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("x\r\ny\rz\n\n")
    assert [r.text for r in read_text_lines(spark, scratch).collect()] == ["x", "y", "z", ""]
