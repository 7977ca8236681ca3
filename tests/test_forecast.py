"""Late-arrival chances: held-out loss on the tables, and a pattern that is there to be learned."""

import datetime as dt
import random

import pytest

from tessera.plans import forecast
from tessera.sources.tables import read_table
from tests.conftest import odd_dir, sf_dir

SCHEMA = ("fl_date DATE, unique_carrier STRING, fl_num INT, origin_airport_id INT, dest_airport_id INT, cancelled DOUBLE, "
          "arr_delay_new DOUBLE, weekday STRING")


def _baselines(spark, ontime, days=14):
    """The losses of one late share for all flights, and of one per origin drawn towards it."""
    ontime.select(*forecast.FLIGHT, forecast.is_late().cast("int").alias("late")).createOrReplaceTempView("flights")
    return spark.sql(f"""
        WITH border AS (SELECT date_sub(max(fl_date), {days}) AS day FROM flights),
             past AS (SELECT flights.* FROM flights, border WHERE fl_date <= day),
             overall AS (SELECT avg(late) AS s FROM past),
             origins AS (SELECT origin_airport_id AS o, count(*) AS n, sum(late) AS k FROM past GROUP BY 1),
             scored AS (SELECT late, s AS p, (coalesce(k, 0) + 100 * s) / (coalesce(n, 0) + 100) AS q FROM flights
                        JOIN border ON fl_date > day CROSS JOIN overall LEFT JOIN origins ON o = origin_airport_id)
        SELECT avg(-ln(if(late = 1, p, 1 - p))), avg(-ln(if(late = 1, q, 1 - q))) FROM scored""").first()


@pytest.mark.parametrize("folder", [sf_dir("sf0.001"), sf_dir("sf0.01"), odd_dir()])
def test_held_out_loss_is_no_worse_than_plain_shares(spark, folder):
    ontime = read_table(spark, folder, "ontime")
    chances = forecast.late_arrival_forecast(ontime)
    rows = chances.collect()
    assert all(0 < r.p_late < 1 for r in rows)
    assert len(rows) == len({r[:5] for r in rows}) > 100
    assert forecast.log_loss(ontime, chances) <= 1.01 * min(_baselines(spark, ontime))


def test_differences_between_carriers_and_routes_are_learned(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(12_000):
        carrier, origin, dest = rng.choice("AB"), rng.randint(1, 5), rng.randint(1, 5)
        late = rng.random() < (0.8 if carrier == "A" else 0.15) * (0.4 if origin == dest else 1)
        rows.append((dt.date(2026, 1, 1) + dt.timedelta(rng.randint(0, 79)), carrier, rng.randint(1, 30), origin, dest, 0.0,
                     10.0 if late else 0.0, None))
    ontime = spark.createDataFrame(rows, SCHEMA)
    chances = forecast.late_arrival_forecast(ontime)
    assert forecast.log_loss(ontime, chances) < 0.88 * min(_baselines(spark, ontime))
    mean = {r[0]: r[1] for r in chances.where("origin_airport_id <> dest_airport_id").groupBy("unique_carrier").avg("p_late").collect()}
    assert mean["A"] == pytest.approx(0.8, abs=0.07) and mean["B"] == pytest.approx(0.15, abs=0.07)


def test_flights_without_a_past(spark):
    assert forecast.late_arrival_forecast(spark.createDataFrame([], SCHEMA)).count() == 0
    day = dt.date(2026, 3, 1)
    rows = [(day, None, None, 1, 2, 0.0, None, None), (day, "A", 1, 1, 2, 1.0, 5.0, None), (day, "A", 1, 1, 2, 1.0, 5.0, None)]
    got = forecast.late_arrival_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.p_late for r in got] == [0.5, 0.5]
    assert forecast.late_arrival_forecast(spark.createDataFrame(rows, SCHEMA)).count() == 2
