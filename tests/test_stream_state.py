"""What streams keep: small markers for finished requests, and a status table rewritten only where it changes."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.streaming import grading, probes

from .conftest import sf_dir

T0 = dt.datetime(2026, 1, 1)
STATUS = grading.STATUS_SCHEMA


def test_finished_requests_leave_an_empty_marker(spark, scratch):
    folder, out = f"{scratch}/in", f"{scratch}/out"
    requests = [(1, T0, "/?testUrl=a&count=3"), (2, T0, "/?testUrl=b&count=2"), (3, T0, "/?testUrl=b&count=0")]
    spark.createDataFrame(requests, "request_id BIGINT, received_at TIMESTAMP, uri STRING").write.parquet(f"{folder}/probe_requests.parquet")
    emitted = []
    for batch in ([(1, 0, 10), (1, 0, 10), (2, 1, 5), (1, 7, 99)], [(1, 2, 20), (1, 1, 31), (3, 0, 1)], [(1, 2, 20), (2, 1, 5)], [(2, 0, 6)]):
        rows = [(r, a, T0, ms, True, 200) for r, a, ms in batch]
        spark.createDataFrame(rows, "request_id BIGINT, attempt INT, started_at TIMESTAMP, latency_ms BIGINT, ok BOOLEAN, status INT").coalesce(
            1).write.mode("append").parquet(f"{folder}/probe_samples.parquet")
        emitted.append(sorted((r.request_id, r.total_ms, round(r.mean_ms, 3)) for r in probes.run_latency_stream(spark, folder, out).collect()))
    assert emitted == [[], [(1, 61, 20.333)], [(1, 61, 20.333)], [(1, 61, 20.333), (2, 11, 5.5)]]
    states = spark.read.format("statestore").load(f"{out}/checkpoint").select("key.*", "value.*")
    flat = states.select(F.to_json(F.struct("*")).alias("j")).collect()
    assert len(flat) == 2 and not any("seen" in r.j or "total" in r.j for r in flat)


def test_a_batch_rewrites_only_its_own_buckets(spark, scratch):
    def status(*rows):
        return spark.createDataFrame([(p, s, T0 + dt.timedelta(s), 1, 1, True, 1) for p, s in rows], STATUS)
    table = f"{scratch}/status"
    grading.merge_status(status(*[(f"p{i}", i) for i in range(300)]), table, 0)
    before = grading._newest_buckets(spark, table)
    for _ in range(2):  # the second time as after a failure
        grading.merge_status(status(("p7", 900), ("p8", 1)), table, 1)
    after = grading._newest_buckets(spark, table)
    assert len(before) == len(after) > 50 and sum(before[b] != after[b] for b in before) in (1, 2)
    found = {r.package_id: (r.submission_id, r.n_submissions) for r in grading.read_status_table(spark, table).collect()}
    assert len(found) == 300 and found["p7"] == (900, 2) and found["p8"] == (8, 2) and found["p9"] == (9, 1)
    whole = grading.COMPACT_EVERY - 1
    grading.merge_status(status(("new", 5)), table, whole)
    assert all(f"version={whole:020d}" in path for path in grading._newest_buckets(spark, table).values())
    assert grading.read_status_table(spark, table).count() == 301


def test_status_table_of_a_folder(spark, scratch):
    got = grading.run_latest_status_stream(spark, sf_dir("sf0.001"), f"{scratch}/run")
    assert got.count() == got.select("package_id").distinct().count() > 0
