"""Which pages are stored and which revisit another, against a dictionary of payloads."""

import pytest

from tessera.llm import warc


@pytest.mark.parametrize("min_bytes", [0, 3])
def test_equal_payloads_revisit_the_page_with_the_largest_id(spark, min_bytes):
    rows = [(i, (b"", b"ab", b"abc", b"abcd", b"own%d" % i)[i % 5]) for i in range(60)]
    newest = {payload: page_id for page_id, payload in rows if len(payload) >= min_bytes}
    got = warc.name_revisits(spark.createDataFrame(rows, "page_id BIGINT, payload BINARY"), min_bytes).collect()
    assert {r.page_id: r.original for r in got} == {
        i: newest[p] if newest.get(p, i) != i else None for i, p in rows} and len(got) == 60
    assert warc.name_revisits(spark.createDataFrame([], "page_id BIGINT, payload BINARY")).count() == 0
