"""Route punctuality kept current while flight files arrive on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import flights as fl
from tessera.operators.lookup import attach_names
from tessera.plans.flights import airport_names
from tessera.session import prepare_session, run_folder
from tessera.sources.tables import read_table, read_table_stream
from tessera.streaming.runner import keyed_batch_writer, latest_per_key, run_until_caught_up

ROUTE_KEYS = [fl.ORIGIN, fl.DEST]
ROUTE_STATS_SCHEMA = ("origin_airport_id INT, dest_airport_id INT, n_flights BIGINT, n_late BIGINT, "
                      "n_cancelled BIGINT, max_delay DOUBLE")


def route_stats_stream(flights_stream: DataFrame) -> DataFrame:
    """Per route running counts and max delay; one state row per route."""
    flagged = fl.flag_flights(flights_stream.select(fl.ORIGIN, fl.DEST, fl.DELAY, fl.CANCELLED))
    return fl.route_stats(flagged)


def start_route_stats_stream(flights_stream: DataFrame, table_path: str, checkpoint: str) -> None:
    writer = route_stats_stream(flights_stream).writeStream.outputMode("update").foreachBatch(
        keyed_batch_writer(table_path, ROUTE_KEYS))
    run_until_caught_up(writer, checkpoint)


def read_route_punctuality(spark: SparkSession, table_path: str, airport_codes: DataFrame) -> DataFrame:
    """Current route report: latest totals per route, shares, and names from the lookup."""
    stats = fl.route_percentages(latest_per_key(spark, table_path, ROUTE_KEYS, ROUTE_STATS_SCHEMA))
    named = attach_names(stats, airport_names(airport_codes), [(fl.ORIGIN, "origin_name"), (fl.DEST, "dest_name")])
    return named.select(fl.ORIGIN, fl.DEST, "origin_name", "dest_name", "n_flights", "n_late", "n_cancelled",
                        "max_delay", "pct_late", "pct_cancelled", "pct_disrupted")


def run_route_punctuality_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    prepare_session(spark)
    out = out_dir or run_folder(spark, "route_punctuality_stream")
    flights = read_table_stream(spark, data_dir, "ontime", max_files_per_trigger)
    start_route_stats_stream(flights, f"{out}/routes", f"{out}/checkpoint")
    return read_route_punctuality(spark, f"{out}/routes", read_table(spark, data_dir, "airport_codes"))
