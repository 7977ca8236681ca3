"""A lasting table of flight records, divided by flight date, that arriving files are loaded into.

The table is a set: a batch adds only those of its rows that the table lacks, so
records delivered again, batches loaded again after a failure, and even a batch of
which a crash left only some files, all end in the same table.  Late records go to
their own date, and only the dates of a batch are read for comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.session import prepare_session, run_folder
from tessera.sources.tables import read_table_stream
from tessera.streaming.runner import path_exists, run_until_caught_up

DATE = "fl_date"


def read_flight_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored flights, with all columns as delivered; a filter on ``fl_date`` reads only those dates' files."""
    schema = schemas.TABLES["ontime"]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def add_flights(batch: DataFrame, path: str) -> None:
    """Add the batch's rows to the table ``path``, except those that it already holds.

    Rows are the same if all columns are equal, nulls and NaN included.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates()
    if path_exists(spark, path):
        # One row per flight date of the batch.
        dates = [r[0] for r in batch.select(DATE).distinct().collect()]
        stored = read_flight_history(spark, path).where(F.col(DATE).isin(dates) | F.col(DATE).isNull())
        same = [rows[c].eqNullSafe(stored[c]) for c in batch.columns]
        # The hash spreads a date over many tasks; the columns decide.
        same.append(F.xxhash64(*[rows[c] for c in batch.columns]) == F.xxhash64(*[stored[c] for c in batch.columns]))
        rows = rows.join(stored, reduce(lambda a, b: a & b, same), "left_anti")
    # Few files per date, but several where a date is large.
    rows.hint("rebalance", DATE).write.mode("append").partitionBy(DATE).parquet(path)


def start_flight_history(spark: SparkSession, data_dir: str, path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Load all on-time files that have arrived since the last run."""
    prepare_session(spark)
    flights = read_table_stream(spark, data_dir, "ontime", max_files_per_trigger)
    run_until_caught_up(flights.writeStream.foreachBatch(lambda batch, _: add_flights(batch, path)), checkpoint)


def run_flight_history(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Every distinct flight record once, as stored by date."""
    out = out_dir or run_folder(spark, "flight_history")
    start_flight_history(spark, data_dir, f"{out}/flights", f"{out}/checkpoint", max_files_per_trigger)
    return read_flight_history(spark, f"{out}/flights")


FLIGHT_HISTORY_SQL = """
SELECT DISTINCT * FROM ontime
"""
