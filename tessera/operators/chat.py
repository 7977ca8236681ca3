"""Chat message operators: payload decoding, display lines, validation and relay fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.json import json_object_fields

PAYLOAD_FIELDS = ["message", "name", "color", "type"]
USER_MESSAGE = "usermsg"
SYSTEM_MESSAGE = "system"
LINE_SEPARATOR = " : "
# Client-side length limits, in characters.
MAX_NAME_LENGTH = 15
MAX_MESSAGE_LENGTH = 80
# Width of the time buckets that turn the "open at ts" interval test into an equi-join.
BUCKET_SECONDS = 3600


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per msg_id; rows sharing a msg_id are identical copies."""
    return messages.dropDuplicates(["msg_id"])


def decode_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the four payload fields; payloads that are not JSON objects give nulls."""
    fields = json_object_fields(payload, PAYLOAD_FIELDS)
    return messages.withColumn("__f", fields).withColumns(
        {n: F.col(f"__f.{n}") for n in PAYLOAD_FIELDS}).drop("__f")


def display_line(type_: Column | None = None, name: Column | None = None, message: Column | None = None) -> Column:
    """The line a client shows: 'name : message' for user messages, the message for system ones, else null."""
    t = F.col("type") if type_ is None else type_
    n = F.col("name") if name is None else name
    m = F.col("message") if message is None else message
    return (F.when((t == USER_MESSAGE) & n.isNotNull() & m.isNotNull(), F.concat(n, F.lit(LINE_SEPARATOR), m))
            .when((t == SYSTEM_MESSAGE) & m.isNotNull(), m))


def message_lines(messages: DataFrame) -> DataFrame:
    """Distinct messages that produce a line, with ts, server and line."""
    decoded = decode_messages(distinct_messages(messages))
    return decoded.select("msg_id", "ts", "server_id", "type", display_line().alias("line")).where(
        F.col("line").isNotNull())


def is_valid_message(name: Column | None = None, message: Column | None = None) -> Column:
    """Send-side checks: a name of 1 to 15 and a message of 1 to 80 characters, untrimmed."""
    n = F.col("name") if name is None else name
    m = F.col("message") if message is None else message
    return (F.coalesce(F.length(n).between(1, MAX_NAME_LENGTH), F.lit(False))
            & F.coalesce(F.length(m).between(1, MAX_MESSAGE_LENGTH), F.lit(False)))


def encode_payload(message: str = "message", name: str = "name", color: str = "color",
                   type_: str = "type") -> Column:
    """JSON object with keys message, name, color, type, in that order."""
    return F.to_json(F.struct(F.col(message).alias("message"), F.col(name).alias("name"),
                              F.col(color).alias("color"), F.col(type_).alias("type")))


def latest_micros(df: DataFrame, column: str) -> int | None:
    """The largest value of a timestamp column, in microseconds since the epoch (one scalar aggregate)."""
    return df.agg(F.max(F.unix_micros(column))).first()[0]


def _bucket(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / BUCKET_SECONDS).cast("bigint")


def session_buckets(sessions: DataFrame, horizon_micros: int) -> DataFrame:
    """One row per session and time bucket it overlaps; open-ended sessions run to the horizon.

    ``horizon_micros`` is the latest message time the sessions will be joined
    against, in microseconds since the epoch (a plain number, so no time zone is
    involved in passing it around).
    """
    end = F.coalesce(F.col("closed_at"), F.timestamp_micros(F.lit(horizon_micros)))
    live = sessions.where((F.unix_micros("opened_at") <= F.lit(horizon_micros)) & (
        F.col("closed_at").isNull() | (F.col("closed_at") > F.col("opened_at"))))
    return live.select(
        "session_id", "opened_at", "closed_at",
        F.explode(F.sequence(_bucket(F.col("opened_at")), _bucket(end))).alias("bucket"))


def fan_out(lines: DataFrame, sessions: DataFrame, horizon_micros: int | None = None) -> DataFrame:
    """Deliver every line to each session open when it arrived: opened_at <= ts < closed_at.

    The range test becomes an equi-join on the time bucket plus the exact test, so
    Spark plans a hash or sort-merge join instead of a nested loop.  A null
    closed_at is open with no end; such sessions are bucketed up to
    ``horizon_micros`` (by default the latest message time).
    """
    if horizon_micros is None:
        horizon_micros = latest_micros(lines, "ts")
    if horizon_micros is None:
        horizon_micros = latest_micros(sessions, "opened_at")
    buckets = session_buckets(sessions, horizon_micros or 0)
    keyed = lines.withColumn("bucket", _bucket(F.col("ts")))
    joined = keyed.join(buckets, "bucket").where(
        (F.col("opened_at") <= F.col("ts")) & (F.col("closed_at").isNull() | (F.col("ts") < F.col("closed_at"))))
    return joined.drop("bucket", "opened_at", "closed_at")


def next_whole_hour(ts: Column) -> Column:
    """The first whole hour at or after ``ts``."""
    floor = F.date_trunc("hour", ts)
    return F.when(floor == ts, floor).otherwise(floor + F.expr("INTERVAL 1 HOUR"))


def open_at(sessions: DataFrame, at) -> DataFrame:
    """Connections open on each server at one instant ``at`` (opened_at <= at < closed_at), zero included."""
    instant = F.lit(at).cast("timestamp")
    is_open = (F.col("opened_at") <= instant) & (F.col("closed_at").isNull() | (instant < F.col("closed_at")))
    return sessions.groupBy("server_id").agg(F.count_if(is_open).alias("n_open"))
