"""Hand-worked flight and airport cases, number rendering, and plan shape."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.numbers import half_even_2dp, half_up_1dp, with_java_float_text
from tessera.plans import flights

from .conftest import odd_dir, sf_dir

AIRPORTS = [(1, "Alpha, AA"), (2, "Beta, BB"), (3, 'Gamma "Old" Strip'), (4, "Delta, DD")]
# (origin, dest, delay, cancelled): late, late, on time, cancelled with a blank delay, cancelled with a
# delay, late only because the threshold is 0, 0.5 is not cancelled, negative delay, unknown airport.
FLIGHTS = [(1, 2, 10.0, 0.0), (1, 2, 35.0, 0.0), (1, 2, 0.0, 0.0), (1, 2, None, 1.0), (3, 2, 5.0, 1.0),
           (2, 1, 0.001, 0.0), (2, 3, None, 0.5), (3, 1, -4.0, 0.0), (1, 9, 7.0, 0.0)]
FLIGHT_SCHEMA = "origin_airport_id INT, dest_airport_id INT, arr_delay_new DOUBLE, cancelled DOUBLE"


@pytest.fixture()
def small(spark):
    return (spark.createDataFrame(FLIGHTS, FLIGHT_SCHEMA),
            spark.createDataFrame(AIRPORTS, "code INT, description STRING"))


def test_route_report_lines(small):
    ontime, airports = small
    got = {r.report for r in flights.route_punctuality(ontime, airports).collect()}
    labels = flights.ROUTE_REPORT_LABELS

    def line(o, d, a, b, c, e):
        return (f"(({o},{d}),{labels[0]}: {a}, {labels[1]}: {b}, {labels[2]}: {c}, {labels[3]}: {e})")
    assert got == {
        line("Alpha, AA", "Beta, BB", "35.0", "50.0", "25.0", "75.0"),
        line("Gamma Old Strip", "Beta, BB", "5.0", "0.0", "100.0", "100.0"),
        line("Beta, BB", "Alpha, AA", "0.0", "100.0", "0.0", "100.0"),
        line("Beta, BB", "Gamma Old Strip", "0.0", "0.0", "0.0", "0.0"),
        line("Gamma Old Strip", "Alpha, AA", "0.0", "0.0", "0.0", "0.0"),
        line("Alpha, AA", "null", "7.0", "100.0", "0.0", "100.0"),
    }


def test_destination_report(small, spark):
    ontime, airports = small
    rows = {(r.report_key, r.report_value) for r in flights.destination_delays(ontime, airports).collect()}
    assert rows == {("Airport name: Alpha, AA", "Min: 0.001, Max: 0.001, Mean: 0.001"),
                    ("Airport name: Beta, BB", "Min: 5.0, Max: 35.0, Mean: 16.666666")}


def test_duplicate_codes_do_not_multiply_rows(small, spark):
    ontime, airports = small
    doubled = airports.unionByName(spark.createDataFrame([(2, "Beta, ZZ")], "code INT, description STRING"))
    result = flights.route_punctuality(ontime, doubled)
    assert result.count() == 6
    names = {r.dest_name for r in result.where("dest_airport_id = 2").collect()}
    assert names == {"Beta, ZZ"}


def test_one_late_in_sixteen_rounds_half_up(spark):
    rows = [(1, 2, 5.0, 0.0)] + [(1, 2, 0.0, 0.0)] * 15
    result = flights.route_punctuality(spark.createDataFrame(rows, FLIGHT_SCHEMA),
                                       spark.createDataFrame(AIRPORTS, "code INT, description STRING"))
    assert ", Процент опоздания: 6.3," in result.first().report


def test_nan_delay_is_neither_late_nor_delayed(spark):
    rows = [(1, 2, float("nan"), 0.0), (1, 2, 3.0, 0.0)]
    ontime = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    airports = spark.createDataFrame(AIRPORTS, "code INT, description STRING")
    r = flights.route_punctuality(ontime, airports).first()
    assert (r.n_flights, r.n_late, r.max_delay) == (2, 1, 3.0)
    d = flights.destination_delays(ontime, airports).first()
    assert (d.n_delayed, d.min_delay) == (1, 3.0)


def test_java_float_text_matches_shortest_float_repr(spark):
    values = list(np.exp(np.random.default_rng(7).uniform(-12, 20, 4000))) + [0.0, 1e7, 9999999.0, 5e-4, 0.001, 1.0]
    df = spark.createDataFrame([(float(v),) for v in values], "x DOUBLE")
    got = [r.t for r in with_java_float_text(df, {"t": "x"}).collect()]
    for v, text in zip(values, got):
        f = np.float32(v)
        digits, exp = np.format_float_scientific(f, unique=True, trim="-").split("e")
        assert np.float32(text.replace("E", "e")) == f, (v, text)
        want_digits = digits.replace(".", "").rstrip("0") or "0"
        mantissa = text.split("E")[0].replace(".", "").replace("-", "").lstrip("0").rstrip("0") or "0"
        assert mantissa == want_digits, (v, text)
        if 1e-3 <= abs(f) < 1e7:
            assert "E" not in text and "." in text
        elif f != 0:
            assert "E" in text


def test_rounding_modes(spark):
    df = spark.createDataFrame([(6.25, 203 / 200), (0.05, 0.125), (26.25, 1234.5)], "a DOUBLE, b DOUBLE")
    got = [(r.a, r.b) for r in df.select(half_up_1dp("a").alias("a"), half_even_2dp("b").alias("b")).collect()]
    assert got == [("6.3", "1.01"), ("0.1", "0.12"), ("26.3", "1234.50")]


def test_report_files_are_written(spark, scratch):
    out = f"{scratch}/dest"
    flights.run_destination_delays(spark, sf_dir("sf0.01"), out)
    lines = spark.read.text(f"{out}/report")
    assert lines.count() == spark.read.parquet(f"{out}/result").count()
    files = {r[0] for r in lines.select(F.input_file_name()).distinct().collect()}
    assert len(files) == 2
    with pytest.raises(Exception):
        flights.write_destination_report(spark.read.parquet(f"{out}/result"), f"{out}/report")


def test_destination_files_split_by_code_parity_and_sorted(spark, scratch):
    out = f"{scratch}/dest2"
    flights.run_destination_delays(spark, sf_dir("sf0.01"), out)
    import glob
    import os
    files = sorted(glob.glob(os.path.join(out.replace("file:", ""), "report", "part-*")))
    names = spark.read.parquet(f"{out}/result").select("report_key", "dest_airport_id").collect()
    code_of = {r.report_key: r.dest_airport_id for r in names}
    for path in files:
        codes = [code_of[line.split("\t")[0]] for line in open(path, encoding="utf-8").read().splitlines()]
        assert codes == sorted(codes)
        assert len({c % 2 for c in codes}) == 1


@pytest.mark.parametrize("job", [flights.run_route_punctuality, flights.run_ontime_quality_report,
                                 flights.run_destination_delay_histogram, flights.run_rolling_7day_late_rate,
                                 flights.run_distinct_tails_per_carrier_approx])
def test_dirty_tables_run(spark, job):
    assert job(spark, odd_dir()).count() > 0


def test_route_plan_broadcasts_the_lookup_and_prunes_columns(spark):
    plan = flights.route_punctuality(
        spark.read.parquet(f"{sf_dir('sf0.01')}/ontime.parquet"),
        spark.read.parquet(f"{sf_dir('sf0.01')}/airport_codes.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<origin_airport_id:int,dest_airport_id:int,arr_delay_new:double,cancelled:double>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_delay_filter_reaches_the_scan(spark):
    df = flights.destination_delays(spark.read.parquet(f"{sf_dir('sf0.01')}/ontime.parquet"),
                                    spark.read.parquet(f"{sf_dir('sf0.01')}/airport_codes.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(arr_delay_new,0.0)" in plan


def _rank_ok(values, v, q, tol=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= (q + tol) * n and at_most >= (q - tol) * n


def test_route_quantiles_within_rank_error(spark):
    df = flights.run_route_delay_quantiles_approx(spark, sf_dir("sf0.01")).toPandas()
    raw = spark.read.parquet(f"{sf_dir('sf0.01')}/ontime.parquet").where(
        "cancelled <= 0.5 AND arr_delay_new IS NOT NULL AND NOT isnan(arr_delay_new)").toPandas()
    groups = raw.groupby(["origin_airport_id", "dest_airport_id"])["arr_delay_new"].apply(list).to_dict()
    assert len(groups) == len(df)
    for r in df.itertuples():
        vals = groups[(r.origin_airport_id, r.dest_airport_id)]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r, q)


def test_distinct_tails_estimate(spark):
    df = flights.run_distinct_tails_per_carrier_approx(spark, sf_dir("sf0.01")).toPandas()
    raw = spark.read.parquet(f"{sf_dir('sf0.01')}/ontime.parquet").select(
        "unique_carrier", F.month("fl_date").alias("m"), "tail_num").toPandas()
    exact = raw.groupby(["unique_carrier", "m"]).agg(n=("tail_num", "size"), t=("tail_num", "nunique"))
    for r in df.itertuples():
        e = exact.loc[(r.unique_carrier, r.month)]
        assert r.n_rows == e.n
        if e.t <= 100:
            assert r.n_tails_est == e.t
        assert math.isclose(r.n_tails_est, e.t, rel_tol=0.15)
    near = [math.isclose(r.n_tails_est, exact.loc[(r.unique_carrier, r.month)].t, rel_tol=0.05) for r in df.itertuples()]
    assert sum(near) >= 0.95 * len(near)


def test_broadcast_guard(spark):
    from tessera.operators.lookup import bounded_broadcast
    small = spark.createDataFrame([(1, "a"), (2, "bb")], "code INT, description STRING")
    hinted = small.join(bounded_broadcast(small), "code")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in hinted
    assert bounded_broadcast(small, max_rows=1) is small
    assert bounded_broadcast(small, max_bytes=5) is small


def test_quality_report_groups_narrow_rows(spark):
    """Rows are told apart by all columns, but only their digests are kept in memory and moved."""
    odd = [("2026-01-01", 1, 2, None, 5.0, 0.0, "x"), ("2026-01-01", 1, 2, 5.0, None, 0.0, "x"), ("2026-01-01", 1, 2, 5.0, None, 0.0, "x"),
           ("2026-01-01", 1, 2, float("nan"), float("nan"), 0.0, None), ("2026-01-01", 1, 2, float("nan"), float("nan"), -0.0, None)]
    rows = spark.createDataFrame(odd, "fl_date STRING, origin_airport_id INT, dest_airport_id INT, arr_delay DOUBLE, "
                                 "arr_delay_new DOUBLE, cancelled DOUBLE, tail_num STRING")
    report = flights.ontime_quality_report(rows, spark.createDataFrame([(1, "one")], "code INT, description STRING"))
    assert [tuple(r) for r in report.collect()] == [("2026-01-01", 5, 2, 2, 2, 0, 0, 5)]
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not any("tail_num" in line for line in plan.splitlines() if "Aggregate(" in line)
