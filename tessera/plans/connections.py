"""Stored connection counts, from which the number of open connections at any instant is answered.

For each server and hour the store holds how many connections were open when the
hour began and the changes within it, so an answer reads one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import run_folder
from tessera.sources.tables import read_tables

#: Length of the stretches; shorter ones hold fewer changes each.
STRETCH_SECONDS = 3600
_SCHEMA = "server_id INT, stretch BIGINT, open_before BIGINT, changes ARRAY<STRUCT<at: TIMESTAMP, n: BIGINT>>, day DATE"


def _stretch(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / STRETCH_SECONDS)


def write_connection_counts(sessions: DataFrame, path: str) -> None:
    """Write the counts of all sessions into the new folder ``path``, divided by day.

    A session without an end stays open; one that ends when it begins never counts.
    """
    real = sessions.where("closed_at is null or closed_at > opened_at")
    events = real.select("server_id", F.explode(F.array(
        F.struct(F.col("opened_at").alias("at"), F.lit(1).alias("n")), F.struct(F.col("closed_at").alias("at"), F.lit(-1).alias("n")))).alias("e"))
    changes = events.where("e.at is not null").groupBy("server_id", F.col("e.at").alias("at")).agg(F.sum("e.n").alias("n"))
    busy = changes.groupBy("server_id", _stretch(F.col("at")).alias("stretch")).agg(
        F.array_sort(F.collect_list(F.struct("at", "n"))).alias("changes"), F.sum("n").alias("total"))
    # Quiet stretches are stored too, so that none has to be searched for; one row per stretch and server is summed in order.
    spans = busy.groupBy("server_id").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b"))
    every = spans.select("server_id", F.explode(F.sequence("a", F.col("b") + 1)).alias("stretch"))
    before = Window.partitionBy("server_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = every.join(busy, ["server_id", "stretch"], "left").select(
        "server_id", "stretch", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("open_before"), "changes",
        F.to_date(F.timestamp_seconds(F.col("stretch") * STRETCH_SECONDS)).alias("day"))
    counts.repartition("day").sortWithinPartitions("day", "server_id", "stretch").write.partitionBy("day").parquet(f"{path}/counts")
    counts.groupBy("server_id").agg(F.max("stretch").alias("last")).write.parquet(f"{path}/ends")


def connections_at(spark: SparkSession, path: str, questions: DataFrame) -> DataFrame:
    """(server_id, at_time, n_open) for every question (server_id, at_time), the instant included.

    An unknown server and a time before its first session give 0.  Later than all
    changes, the last stretch answers.
    """
    ends = spark.read.schema("server_id INT, last BIGINT").parquet(f"{path}/ends")
    asked = questions.join(F.broadcast(ends), "server_id", "left").withColumn("stretch", F.least(_stretch(F.col("at_time")), "last"))
    asked = asked.withColumn("day", F.to_date(F.timestamp_seconds(F.col("stretch") * STRETCH_SECONDS)))
    counts = spark.read.schema(_SCHEMA).parquet(f"{path}/counts")
    within = F.aggregate(F.filter("changes", lambda c: c.at <= F.col("at_time")), F.lit(0).cast("long"), lambda n, c: n + c.n)
    return asked.join(counts, ["day", "server_id", "stretch"], "left").select(
        "server_id", "at_time", (F.coalesce("open_before", F.lit(0)) + F.coalesce(within, F.lit(0))).alias("n_open"))


def connections_at_instant(spark: SparkSession, path: str, server_id: int, at) -> int:
    """Connections open on one server at one instant; only that day's files are read."""
    end = spark.read.schema("server_id INT, last BIGINT").parquet(f"{path}/ends").where(F.col("server_id") == server_id).first()
    if end is None:
        return 0
    asked = spark.createDataFrame([(server_id, at)], "server_id INT, at_time TIMESTAMP")
    day = asked.select(F.to_date(F.timestamp_seconds(F.least(_stretch(F.col("at_time")), F.lit(end["last"])) * STRETCH_SECONDS))).first()[0]
    counts = spark.read.schema(_SCHEMA).parquet(f"{path}/counts").where((F.col("day") == F.lit(day)) & (F.col("server_id") == server_id))
    stretch = F.least(_stretch(F.lit(at).cast("timestamp")), F.lit(end["last"]))
    row = counts.where(F.col("stretch") == stretch).select("open_before", F.aggregate(F.filter(
        "changes", lambda c: c.at <= F.lit(at)), F.lit(0).cast("long"), lambda n, c: n + c.n).alias("within")).first()
    return row["open_before"] + (row["within"] or 0) if row else 0


def run_connections_at_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many clients were connected to a server whenever it received a message."""
    sessions, messages = read_tables(spark, data_dir, "chat_sessions", "chat_messages")
    path = out_dir or run_folder(spark, "connection_counts")
    write_connection_counts(sessions, path)
    return connections_at(spark, path, messages.select("server_id", F.col("ts").alias("at_time")).distinct())


CONNECTIONS_AT_MESSAGES_SQL = """
WITH asked AS (SELECT DISTINCT server_id, ts AS at_time FROM chat_messages)
SELECT a.server_id, at_time, count(s.session_id) AS n_open
FROM asked a LEFT JOIN chat_sessions s
  ON s.server_id = a.server_id AND s.opened_at <= at_time AND (s.closed_at IS NULL OR at_time < s.closed_at)
GROUP BY a.server_id, at_time
"""
