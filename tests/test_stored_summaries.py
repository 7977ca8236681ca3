"""Answers from stored summaries against full scans."""

import bisect
import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.plans import connections, delay_summaries
from tessera.sources.tables import read_table

from .conftest import odd_dir, sf_dir
from .oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", [sf_dir("sf0.01"), odd_dir()])
def test_delay_quantiles_are_within_one_percent_of_ranks(spark, folder):
    got = delay_summaries.run_period_delay_quantiles(spark, folder).collect()
    values = defaultdict(list)
    flights = read_table(spark, folder, "ontime").where("cancelled <= 0.5 and arr_delay_new is not null and not isnan(arr_delay_new)")
    for r in flights.select("dest_airport_id", "fl_date", "arr_delay_new").collect():
        values[r[0]].append((r[1], r[2]))
    assert len({r[:3] for r in got}) == len(got) > len(values)
    for r in got:
        own = sorted(v for day, v in values[r.dest_airport_id] if r.from_date <= day <= r.to_date)
        assert r.n == len(own) > 0
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in own
            assert bisect.bisect_left(own, v) <= (q + 0.01) * r.n and bisect.bisect_right(own, v) >= (q - 0.01) * r.n


def test_a_new_day_leaves_the_others_as_they_are(spark, scratch):
    flights, path = read_table(spark, sf_dir("sf0.001"), "ontime"), f"{scratch}/daily"
    border = dt.date(2026, 2, 1)
    delay_summaries.write_daily_summaries(flights.where(F.col("fl_date") < border), path)
    def files():
        return {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}
    before = files()
    delay_summaries.write_daily_summaries(flights.where(F.col("fl_date") == border), path)
    assert before < files()
    span = spark.createDataFrame([(dt.date(2026, 1, 15), border)], "from_date DATE, to_date DATE")
    counted = flights.where(f"fl_date between '2026-01-15' and '{border}' and cancelled <= 0.5 and arr_delay_new is not null and not isnan(arr_delay_new)")
    assert delay_summaries.delay_quantiles(spark, path, span).agg(F.sum("n")).first()[0] == counted.count()


@pytest.mark.parametrize("folder", [sf_dir("sf0.01"), odd_dir()])
def test_connections_at_messages_match_sql(spark, folder):
    assert_same_rows(connections.run_connections_at_messages(spark, folder), duck(folder), connections.CONNECTIONS_AT_MESSAGES_SQL)


def test_one_instant_reads_one_day(spark, scratch):
    def at(hour, minute=0, day=1):
        return dt.datetime(2026, 1, day, hour, minute)
    rows = [(1, 1, at(1), at(2)), (2, 1, at(1, 30), None), (3, 1, at(1, 30), at(1, 30)), (4, 2, at(5), at(9, day=3))]
    connections.write_connection_counts(spark.createDataFrame(
        rows, "session_id BIGINT, server_id INT, opened_at TIMESTAMP, closed_at TIMESTAMP"), f"{scratch}/c")
    asked = {(1, at(0)): 0, (1, at(1)): 1, (1, at(1, 30)): 2, (1, at(2)): 1, (1, at(3, day=20)): 1, (2, at(4, 59)): 0, (2, at(0, day=2)): 1,
             (2, at(9, day=3)): 0, (3, at(1)): 0}
    assert {k: connections.connections_at_instant(spark, f"{scratch}/c", *k) for k in asked} == asked
    got = connections.connections_at(spark, f"{scratch}/c", spark.createDataFrame(list(asked), "server_id INT, at_time TIMESTAMP"))
    assert sorted(r.n_open for r in got.collect()) == sorted(asked.values())
