"""How likely scheduled flights are to arrive late, learned from past flights.

Past late shares are taken at several levels (airports, route, carrier, flight number,
weekday), sparse groups drawn towards a wider one.  A logistic regression weighs them.
It is fitted on the later part of the past with shares from the earlier part alone, so
that a level counts for as much as it really tells about days to come.
"""

from __future__ import annotations

from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import flights as fl
from tessera.operators.lookup import bounded_broadcast
from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_tables

FLIGHT = ["fl_date", "unique_carrier", "fl_num", fl.ORIGIN, fl.DEST]
#: Each level's keys, and the level that its sparse groups are drawn towards; None is all flights.
LEVELS: dict[str, tuple[list[str], str | None]] = {
    "origin": ([fl.ORIGIN], None), "destination": ([fl.DEST], None), "carrier": (["unique_carrier"], None),
    "weekday": (["weekday"], None), "route": ([fl.ORIGIN, fl.DEST], "origin"), "flight": (["unique_carrier", "fl_num"], "carrier"),
}
#: A group's share counts as if this many flights of the wider level had been added to it.
DRAWN_BY = 100
#: Weight of the penalty on large coefficients.
PENALTY = 0.0003


def is_late(delay: str = "arr_delay_new") -> Column:
    """Not cancelled and late on arrival; a blank delay is not late."""
    on = (F.col("cancelled") <= 0.5) & (F.col(delay) > 0) & ~F.isnan(delay)
    return F.coalesce(on, F.lit(False))


def _odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _totals(flights: DataFrame) -> tuple[int, float]:
    """Number of flights and their late share, kept off 0 and 1."""
    row = flights.agg(F.sum("n").alias("n"), F.sum("late").alias("late")).first()
    n, late = row["n"] or 0, row["late"] or 0
    return n, (late + 1) / (n + 2)


def _with_shares(flights: DataFrame, past: DataFrame) -> DataFrame:
    """Add for each level the log odds of the group's late share in ``past``, as distance from those of all flights."""
    _, overall = _totals(past)
    for level, (keys, wider) in LEVELS.items():
        groups = bounded_broadcast(past.groupBy(*keys).agg(F.sum("n").alias("g_n"), F.sum("late").alias("g_late")))
        base = F.col(f"{wider}_share") if wider else F.lit(overall)
        # A group without past flights has the wider level's share.
        share = (F.coalesce("g_late", F.lit(0)) + DRAWN_BY * base) / (F.coalesce("g_n", F.lit(0)) + DRAWN_BY)
        flights = flights.join(groups, keys, "left").withColumn(f"{level}_share", share).drop("g_n", "g_late")
    return flights.withColumns({level: _odds(F.col(f"{level}_share")) - log(overall / (1 - overall)) for level in LEVELS}).drop(
        *[f"{level}_share" for level in LEVELS])


def _fit(past: DataFrame, first_day, last_day) -> tuple[list[float], float]:
    """A weight for each level and the intercept: how the later half of the past follows from the earlier half."""
    middle = first_day + (last_day - first_day) / 2
    earlier, later = past.where(F.col("fl_date") <= F.lit(middle)), past.where(F.col("fl_date") > F.lit(middle))
    _, share = _totals(past)
    both = later.agg(F.sum("late").alias("late"), F.sum(F.col("n") - F.col("late")).alias("other")).first()
    if not both["late"] or not both["other"]:
        return [0.0] * len(LEVELS), log(share / (1 - share))
    outcome = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("late").alias("weight")),
                                F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("late")).alias("weight"))))
    rows = _with_shares(later, earlier).select(*LEVELS, outcome.alias("seen")).select(
        *LEVELS, "seen.label", F.col("seen.weight").cast("double").alias("weight")).where("weight > 0")
    vectors = VectorAssembler(inputCols=list(LEVELS), outputCol="features").transform(rows)
    model = LogisticRegression(weightCol="weight", regParam=PENALTY, standardization=False).fit(vectors)
    # Distances from the overall odds are 0 on average, so the intercept is that of the whole past.
    return [float(c) for c in model.coefficients], log(share / (1 - share))


def late_arrival_forecast(ontime: DataFrame, days: int = 14) -> DataFrame:
    """(fl_date, unique_carrier, fl_num, origin, destination, p_late) for each flight of the last ``days`` days.

    Only earlier flights are learned from.  Flights that differ in none of the five
    columns have one row.  Without earlier flights every chance is one half.
    """
    per_flight = reliable_checkpoint(ontime.groupBy(*FLIGHT).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_late()).alias("late")).withColumn("weekday", F.dayofweek("fl_date")))
    first_day, last_day = per_flight.agg(F.min("fl_date"), F.max("fl_date")).first()
    border = F.date_sub(F.lit(last_day).cast("date"), days)
    past, coming = per_flight.where(F.col("fl_date") <= border), per_flight.where(F.col("fl_date") > border)
    last_past = past.agg(F.max("fl_date")).first()[0]
    weights, intercept = _fit(past, first_day, last_past) if last_past else ([0.0] * len(LEVELS), 0.0)
    odds = sum((F.col(level) * weight for level, weight in zip(LEVELS, weights)), F.lit(intercept))
    return _with_shares(coming, past).select(*FLIGHT, (1 / (1 + F.exp(-odds))).alias("p_late"))


def log_loss(ontime: DataFrame, forecast: DataFrame) -> float:
    """Mean over all flights in the forecast, repeats included, of -ln of the chance given to what happened."""
    seen = ontime.select(*FLIGHT, is_late().alias("late")).join(forecast, FLIGHT)
    return seen.agg(F.avg(-F.log(F.when(F.col("late"), F.col("p_late")).otherwise(1 - F.col("p_late"))))).first()[0]


def run_late_arrival_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    (ontime,) = read_tables(spark, data_dir, "ontime")
    return late_arrival_forecast(ontime)
