"""Hand-worked probe requests: defaults, count 0, repeated parameters and rounding."""

import datetime as dt

import pytest

from tessera.plans import probes

T0 = dt.datetime(2026, 1, 1, 10, 0, 0)
REQUESTS = [
    (1, "/?testUrl=http%3A%2F%2Fa.example&count=3"),
    (2, "/?testUrl=http%3A%2F%2Fa.example&count=0"),
    (3, "/?count=5"),
    (4, "/?testUrl=http%3A%2F%2Fb.example&count=8"),
    (5, "/?testUrl=http%3A%2F%2Fc.example&count=1&count=2"),
    (6, "/?testUrl=http%3A%2F%2Fd.example&count=+3"),
    (7, "/?Count=2&testUrl=x"),
    (8, "/?testUrl=x&count=007&extra&count=04"),
]
SAMPLES = ([(1, 0, 10, True), (1, 1, 20, True), (1, 2, 31, False), (1, 2, 31, False), (1, 5, 99, True),
            (4, 0, 1, True)] + [(4, k, 0, True) for k in range(1, 8)] + [(5, 0, 1234, True), (5, 1, 1235, True)])


def test_latency_percentiles_within_rank_error(spark):
    from .conftest import sf_dir
    folder = sf_dir("sf0.01")
    got = probes.run_latency_percentiles_by_url_approx(spark, folder).toPandas()
    req = spark.read.parquet(f"{folder}/probe_requests.parquet")
    smp = spark.read.parquet(f"{folder}/probe_samples.parquet")
    parsed = probes.parse_probe_requests(req).where("status = 'ok'")
    exact = probes.samples_in_plan(parsed, smp).select("url", "latency_ms").toPandas()
    groups = exact.groupby("url")["latency_ms"].apply(list).to_dict()
    assert set(groups) == set(got["url"])
    for r in got.itertuples():
        vals = groups[r.url]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            below = sum(1 for x in vals if x < v)
            at_most = sum(1 for x in vals if x <= v)
            assert below <= (q + 0.01) * len(vals) and at_most >= (q - 0.01) * len(vals)


def test_samples_are_deduplicated_on_the_full_key(spark):
    from .conftest import sf_dir
    folder = sf_dir("sf0.01")
    df = probes.latency_report(spark.read.parquet(f"{folder}/probe_requests.parquet"),
                               spark.read.parquet(f"{folder}/probe_samples.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" not in plan
    assert "hashpartitioning(request_id" in plan and "attempt" in plan


def test_counts_with_line_ends_are_bad_counts(spark):
    uris = [f"/?testUrl=u&count=5{end}" for end in ("", "%0A", "%0D", "%E2%80%A8", "%00")]
    rows = spark.createDataFrame(list(enumerate(uris)), "request_id BIGINT, uri STRING")
    got = {r.request_id: (r.requested, r.status) for r in probes.parse_probe_requests(rows).collect()}
    assert got == {0: (5, "ok"), **{k: (None, "bad_count") for k in range(1, 5)}}
