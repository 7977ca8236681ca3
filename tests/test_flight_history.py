"""The stored flight table: batches of any size and order, again and again, give the same set of rows."""

import pytest

from tessera.sources.tables import read_table
from tessera.streaming import flight_history
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", [sf_dir("sf0.001"), odd_dir()])
def test_stream_stores_each_record_once(spark, folder):
    assert_same_rows(flight_history.run_flight_history(spark, folder), duck(folder), flight_history.FLIGHT_HISTORY_SQL)


def test_batches_loaded_again_change_nothing(spark, scratch):
    flights = read_table(spark, odd_dir(), "ontime")
    parts, path = flights.randomSplit([0.5, 0.3, 0.2], seed=1), f"{scratch}/flights"
    for part in (parts[2], parts[0], parts[2], parts[1], parts[0], flights.limit(0), flights):
        flight_history.add_flights(part, path)
    stored = flight_history.read_flight_history(spark, path)
    assert stored.schema.names == flights.schema.names
    assert stored.count() == flights.distinct().count()
    assert stored.exceptAll(flights.distinct()).count() == 0


def test_half_written_batch_is_completed(spark, scratch):
    """As after a crash: some of a batch's rows are stored, and the batch comes again."""
    flights = read_table(spark, sf_dir("sf0.001"), "ontime")
    path = f"{scratch}/flights"
    flight_history.add_flights(flights.where("fl_num % 3 = 0"), path)
    flight_history.add_flights(flights, path)
    assert flight_history.read_flight_history(spark, path).count() == flights.distinct().count()


def test_restarted_stream_loads_new_files_only(spark, scratch):
    flights = read_table(spark, sf_dir("sf0.001"), "ontime")
    folder, path, checkpoint = f"{scratch}/in", f"{scratch}/flights", f"{scratch}/progress"
    early, late = flights.randomSplit([0.6, 0.4], seed=3)
    for part in (early, late, early):
        part.repartition(2).write.mode("append").parquet(f"{folder}/ontime.parquet")
        flight_history.start_flight_history(spark, folder, path, checkpoint, max_files_per_trigger=1)
    stored = flight_history.read_flight_history(spark, path)
    assert stored.count() == flights.distinct().count()


def test_one_day_is_read_from_its_own_files(spark, scratch):
    flight_history.add_flights(read_table(spark, sf_dir("sf0.001"), "ontime"), f"{scratch}/flights")
    day = flight_history.read_flight_history(spark, f"{scratch}/flights").where("fl_date = date'2026-02-01'")
    assert "PartitionFilters: [isnotnull(fl_date" in day._jdf.queryExecution().executedPlan().toString()
