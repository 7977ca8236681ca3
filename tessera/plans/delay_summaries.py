"""Stored daily summaries of arrival delays, from which quantiles for any dates are answered.

A summary is a quantile sketch of some kilobytes for each destination and day.
Sketches merge, so a range of dates costs one small row per day, however many flights
there were, and a new day is added from its own flights alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import flights as fl
from tessera.session import run_folder
from tessera.sources.tables import read_tables

#: Size of a sketch: the rank of an answer is off by about 0.3% of the flights.
SKETCH_SIZE = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def write_daily_summaries(flights: DataFrame, path: str) -> None:
    """Write the summaries of all days in ``flights``, each of them whole; a day already stored is replaced.

    Cancelled flights and blank delays are left out; repeated rows each count.
    """
    delay = F.col("arr_delay_new")
    counted = flights.where((F.col("cancelled") <= 0.5) & delay.isNotNull() & ~F.isnan(delay))
    daily = counted.groupBy("fl_date", fl.DEST).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(delay, F.lit(SKETCH_SIZE)).alias("sketch"))
    daily.repartition("fl_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("fl_date").parquet(path)


def delay_quantiles(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """(dest_airport_id, from_date, to_date, n, p50, p90, p99) for every range (from_date, to_date), both days included.

    Only the stored summaries are read.  A destination without flights in a range has no row.
    """
    stored = spark.read.schema(f"{fl.DEST} INT, n BIGINT, sketch BINARY, fl_date DATE").parquet(path)
    days = ranges.distinct().select("from_date", "to_date", F.explode(F.sequence("from_date", "to_date")).alias("fl_date"))
    merged = stored.join(days, "fl_date").groupBy(fl.DEST, "from_date", "to_date").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select(fl.DEST, "from_date", "to_date", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def report_periods(first, last, spark: SparkSession) -> DataFrame:
    """(from_date, to_date): every calendar month and Monday-to-Sunday week from ``first`` to ``last``, and the whole span."""
    days = spark.createDataFrame([(first, last)], "first DATE, last DATE").where("first is not null")
    each = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    week = F.trunc("day", "week")
    return each.select(F.trunc("day", "month").alias("from_date"), F.last_day("day").alias("to_date")).union(
        each.select(week, F.date_add(week, 6))).union(days).distinct()


def run_period_delay_quantiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay quantiles per destination for all months, weeks and the whole span, from newly stored summaries."""
    (ontime,) = read_tables(spark, data_dir, "ontime")
    path = f"{out_dir or run_folder(spark, 'delay_summaries')}/daily"
    write_daily_summaries(ontime, path)
    return delay_quantiles(spark, path, report_periods(*ontime.agg(F.min("fl_date"), F.max("fl_date")).first(), spark))
