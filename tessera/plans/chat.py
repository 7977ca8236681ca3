"""Chat relay jobs: what each client session is shown, and connection and sender summaries.

``chat_messages`` holds every message a server received (msg_id, ts, server_id and a
JSON payload with message, name, color and type); ``chat_sessions`` holds client
connections (session_id, server_id, opened_at, closed_at with null meaning still
open).  A message reaches every session open when it arrived, on any server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import chat
from tessera.operators.prefix import running_sum
from tessera.session import reliable_checkpoint, run_folder
from tessera.sources.sinks import materialize
from tessera.sources.tables import read_tables


# DuckDB decoding used by the expected-result SQL: each field as text, null when the
# payload is not a JSON object.
_DECODE_SQL = """
SELECT msg_id, ts, server_id,
  CASE WHEN json_type(p, '$.message') = 'VARCHAR' THEN p ->> '$.message'
       WHEN json_type(p, '$.message') = 'NULL' THEN NULL ELSE json_extract(p, '$.message')::VARCHAR END AS message,
  CASE WHEN json_type(p, '$.name') = 'VARCHAR' THEN p ->> '$.name'
       WHEN json_type(p, '$.name') = 'NULL' THEN NULL ELSE json_extract(p, '$.name')::VARCHAR END AS name,
  CASE WHEN json_type(p, '$.color') = 'VARCHAR' THEN p ->> '$.color'
       WHEN json_type(p, '$.color') = 'NULL' THEN NULL ELSE json_extract(p, '$.color')::VARCHAR END AS color,
  CASE WHEN json_type(p, '$.type') = 'VARCHAR' THEN p ->> '$.type'
       WHEN json_type(p, '$.type') = 'NULL' THEN NULL ELSE json_extract(p, '$.type')::VARCHAR END AS type
FROM (
  SELECT *, CASE WHEN json_type(p0) = 'OBJECT' THEN p0 END AS p
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS p0 FROM {source})
)
"""
_DISTINCT_SQL = "(SELECT DISTINCT ON (msg_id) * FROM chat_messages)"
_LINES_SQL = f"""
SELECT *, CASE WHEN type = 'usermsg' AND name IS NOT NULL AND message IS NOT NULL THEN name || ' : ' || message
               WHEN type = 'system' AND message IS NOT NULL THEN message END AS line
FROM ({_DECODE_SQL.format(source=_DISTINCT_SQL)})
"""


def decode_messages(messages: DataFrame) -> DataFrame:
    """The four payload fields of every received row, repeats kept."""
    return chat.decode_messages(messages).select("msg_id", *chat.PAYLOAD_FIELDS)


def run_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(*read_tables(spark, data_dir, "chat_messages"))


DECODE_MESSAGES_SQL = (f"SELECT msg_id, message, name, color, type FROM "
                       f"({_DECODE_SQL.format(source='chat_messages')})")


def message_lines(messages: DataFrame) -> DataFrame:
    """The line each distinct message shows; types the client ignores give no row."""
    return chat.message_lines(messages).select("msg_id", "ts", "server_id", "line")


def run_message_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_lines(*read_tables(spark, data_dir, "chat_messages"))


MESSAGE_LINES_SQL = f"SELECT msg_id, ts, server_id, line FROM ({_LINES_SQL}) WHERE line IS NOT NULL"


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages passing the client's send-side length checks."""
    decoded = chat.decode_messages(chat.distinct_messages(messages))
    return decoded.where(chat.is_valid_message()).select("msg_id", "name", "message")


def run_filter_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_messages(*read_tables(spark, data_dir, "chat_messages"))


FILTER_VALID_MESSAGES_SQL = f"""
SELECT msg_id, name, message FROM ({_DECODE_SQL.format(source=_DISTINCT_SQL)})
WHERE length(name) BETWEEN 1 AND 15 AND length(message) BETWEEN 1 AND 80
"""


def encode_messages(decoded: DataFrame) -> DataFrame:
    """Pack message, name, color and type into the JSON payload the relay carries."""
    return decoded.select("msg_id", chat.encode_payload().alias("payload"))


def message_delivery(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Which session is shown which line: every line to all sessions open at its arrival."""
    lines = message_lines(messages)
    # The latest arrival bounds the buckets of still-open sessions; one column of the raw table gives it.
    horizon = chat.latest_micros(messages, "ts")
    delivered = chat.fan_out(lines, sessions.select("session_id", "opened_at", "closed_at"), horizon)
    return delivered.select("msg_id", "session_id", "ts", "server_id", "line")


def run_message_delivery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the delivery log and store it as a table; returns the stored rows."""
    messages, sessions = read_tables(spark, data_dir, "chat_messages", "chat_sessions")
    out = out_dir or run_folder(spark, "message_delivery")
    return materialize(message_delivery(messages, sessions), f"{out}/deliveries")


MESSAGE_DELIVERY_SQL = f"""
SELECT l.msg_id, s.session_id, l.ts, l.server_id, l.line
FROM ({_LINES_SQL}) l JOIN chat_sessions s
  ON s.opened_at <= l.ts AND (s.closed_at IS NULL OR l.ts < s.closed_at)
WHERE l.line IS NOT NULL
"""


def _ever_open(sessions: DataFrame) -> DataFrame:
    """Sessions open at some instant: still open, or closed after they opened."""
    return sessions.where(F.col("closed_at").isNull() | (F.col("closed_at") > F.col("opened_at")))


def _time_bounds(sessions: DataFrame):
    """Earliest and latest connect time as timestamp literals (carried as epoch microseconds)."""
    micros = F.unix_micros("opened_at")
    row = sessions.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    if row["lo"] is None:
        return None, None
    return F.timestamp_micros(F.lit(row["lo"])), F.timestamp_micros(F.lit(row["hi"]))


def open_connections(sessions: DataFrame) -> DataFrame:
    """Open connections per server at every whole UTC hour between the first and last connect.

    Each session contributes +1 at the first whole hour it is open and -1 at the
    first whole hour it is closed; a running sum over the hours of each server
    then gives the count.  Work per session is constant, however long it stays open.
    """
    lo, hi = _time_bounds(sessions)
    if lo is None:
        return sessions.sparkSession.createDataFrame([], "at_hour TIMESTAMP, server_id INT, n_open BIGINT")
    first_hour, last_hour = F.date_trunc("hour", lo), F.date_trunc("hour", hi)
    live = _ever_open(sessions)
    opens = live.select("server_id", chat.next_whole_hour(F.col("opened_at")).alias("h"),
                        F.lit(1).alias("delta"))
    closes = live.where(F.col("closed_at").isNotNull()).select(
        "server_id", chat.next_whole_hour(F.col("closed_at")).alias("h"), F.lit(-1).alias("delta"))
    deltas = (opens.unionByName(closes).where(F.col("h") <= last_hour)
              .groupBy("server_id", "h").agg(F.sum("delta").alias("delta")))
    grid = sessions.select("server_id").distinct().select(
        "server_id", F.explode(F.sequence(first_hour, last_hour, F.expr("INTERVAL 1 HOUR"))).alias("h"))
    filled = grid.join(deltas, ["server_id", "h"], "left").fillna(0, ["delta"])
    running = F.sum("delta").over(Window.partitionBy("server_id").orderBy("h")
                                  .rowsBetween(Window.unboundedPreceding, 0))
    return filled.select(F.col("h").alias("at_hour"), "server_id", running.cast("bigint").alias("n_open"))


def run_open_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_connections(*read_tables(spark, data_dir, "chat_sessions"))


OPEN_CONNECTIONS_SQL = """
WITH hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(opened_at)), date_trunc('hour', max(opened_at)),
                                INTERVAL 1 HOUR)) AS at_hour FROM chat_sessions
), servers AS (SELECT DISTINCT server_id FROM chat_sessions)
SELECT h.at_hour, s.server_id,
       CAST((SELECT count(*) FROM chat_sessions c WHERE c.server_id = s.server_id AND c.opened_at <= h.at_hour
             AND (c.closed_at IS NULL OR h.at_hour < c.closed_at)) AS BIGINT) AS n_open
FROM hours h CROSS JOIN servers s
"""


def session_concurrency_peak(sessions: DataFrame) -> DataFrame:
    """Largest number of simultaneously open connections per server and UTC day.

    Connects (+1) and disconnects (-1) are netted per instant; a running sum per
    server in time order gives the count after each instant.  The running sum is
    split into balanced time pieces (``operators.prefix``), so a busy server is not
    one task.  A day's peak is the largest count at its instants, or the count
    carried from the days before when the day does not start with an event.
    """
    lo, hi = _time_bounds(sessions)
    if lo is None:
        return sessions.sparkSession.createDataFrame([], "on_date DATE, server_id INT, peak_open BIGINT")
    first_day, last_day = F.to_date(lo), F.to_date(hi)
    live = _ever_open(sessions)
    opens = live.select("server_id", F.col("opened_at").alias("t"), F.lit(1).alias("delta"))
    closes = live.where(F.col("closed_at").isNotNull()).select(
        "server_id", F.col("closed_at").alias("t"), F.lit(-1).alias("delta"))
    per_instant = (opens.unionByName(closes).where(F.to_date("t") <= last_day)
                   .groupBy("server_id", "t").agg(F.sum("delta").alias("delta"))
                   .withColumn("k", F.unix_micros("t")))
    counted = running_sum(per_instant, "k", ["delta"], group=["server_id"]).withColumn("day", F.to_date("t"))
    per_day = counted.groupBy("server_id", "day").agg(
        F.max("run_delta").alias("day_max"),
        F.min("t").alias("first_t"),
        F.max_by("run_delta", "k").alias("day_end"))
    grid = sessions.select("server_id").distinct().select(
        "server_id", F.explode(F.sequence(first_day, last_day)).alias("day"))
    filled = grid.join(per_day, ["server_id", "day"], "left")
    carried = F.coalesce(F.last("day_end", ignorenulls=True).over(
        Window.partitionBy("server_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    at_midnight = F.col("first_t") == F.col("day").cast("timestamp")
    peak = (F.when(F.col("day_max").isNull(), carried)
            .when(at_midnight, F.col("day_max"))
            .otherwise(F.greatest(F.col("day_max"), carried)))
    return filled.select(F.col("day").alias("on_date"), "server_id", peak.cast("bigint").alias("peak_open"))


def run_session_concurrency_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_concurrency_peak(*read_tables(spark, data_dir, "chat_sessions"))


SESSION_CONCURRENCY_PEAK_SQL = """
WITH days AS (
  SELECT unnest(generate_series(CAST(min(opened_at) AS DATE), CAST(max(opened_at) AS DATE), INTERVAL 1 DAY))::DATE
         AS on_date FROM chat_sessions
), servers AS (SELECT DISTINCT server_id FROM chat_sessions),
grid AS (SELECT on_date, server_id FROM days CROSS JOIN servers),
instants AS (
  SELECT g.on_date, g.server_id, CAST(g.on_date AS TIMESTAMPTZ) AS t FROM grid g
  UNION SELECT g.on_date, g.server_id, c.opened_at FROM grid g JOIN chat_sessions c
    ON c.server_id = g.server_id AND CAST(c.opened_at AS DATE) = g.on_date
)
SELECT i.on_date, i.server_id, CAST(max((SELECT count(*) FROM chat_sessions c WHERE c.server_id = i.server_id
       AND c.opened_at <= i.t AND (c.closed_at IS NULL OR i.t < c.closed_at))) AS BIGINT) AS peak_open
FROM instants i GROUP BY i.on_date, i.server_id
"""


def deliveries_per_session(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Lines shown to each session (all, user and system), zero included, without building the deliveries.

    A session sees the lines with opened_at <= ts < closed_at, which is N(closed_at)
    - N(opened_at) where N(t) counts lines strictly before t.  Lines and session
    boundaries are put in one time order (a boundary before the lines of the same
    instant) and N is read off a running count that ``operators.prefix`` splits
    into balanced time pieces, so a busy hour is not one task.  Still-open sessions
    see the totals, taken from the same written event table.
    """
    lines = chat.message_lines(messages).select(
        "msg_id", "ts", (F.col("type") == chat.USER_MESSAGE).cast("int").alias("u"),
        (F.col("type") == chat.SYSTEM_MESSAGE).cast("int").alias("s"))
    points = sessions.select("session_id", F.col("opened_at").alias("ts"), F.lit(0).alias("role")).unionByName(
        sessions.where(F.col("closed_at").isNotNull()).select(
            "session_id", F.col("closed_at").alias("ts"), F.lit(1).alias("role")))
    origin = points.agg(F.min(F.unix_micros("ts"))).first()[0]
    if origin is None:
        return sessions.select("session_id", "server_id", *[F.lit(0).cast("bigint").alias(c)
                                                           for c in ("n_lines", "n_user", "n_system")])
    # Time order key: microseconds since the first boundary, then 0 for boundaries and 1..4095 for lines.
    micros = F.unix_micros("ts") - F.lit(origin)
    no_session, no_role = F.lit(None).cast("bigint"), F.lit(None).cast("int")
    zero = [F.lit(0).alias(c) for c in "aus"]
    # The narrow event table is written once: the messages are decoded a single time, and the
    # totals and the running counts both read it.
    events = reliable_checkpoint(
        lines.select(no_session.alias("session_id"), no_role.alias("role"),
                     (micros * 4096 + 1 + F.pmod(F.xxhash64("msg_id"), F.lit(4095))).alias("k"),
                     F.lit(1).alias("a"), "u", "s")
        .unionByName(points.select("session_id", "role", (micros * 4096).alias("k"), *zero)))
    totals = events.agg(*[F.sum(c).alias(c) for c in "aus"]).first()
    counted = running_sum(events, "k", ["a", "u", "s"], checkpoint_input=False)
    per_session = counted.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(*[
        F.sum(F.when(F.col("role") == 1, F.col(f"run_{c}")).otherwise(-F.col(f"run_{c}"))).alias(f"d_{c}")
        for c in "aus"])
    result = sessions.select("session_id", "server_id", "closed_at").join(per_session, "session_id", "left")

    def count(c):
        total = F.lit(int(totals[c] or 0))
        return (F.when(F.col("closed_at").isNull(), total + F.col(f"d_{c}"))
                .otherwise(F.greatest(F.col(f"d_{c}"), F.lit(0))).cast("bigint"))

    return result.select("session_id", "server_id", count("a").alias("n_lines"), count("u").alias("n_user"),
                         count("s").alias("n_system"))


def run_deliveries_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries_per_session(*read_tables(spark, data_dir, "chat_messages", "chat_sessions"))


DELIVERIES_PER_SESSION_SQL = f"""
WITH d AS ({MESSAGE_DELIVERY_SQL.replace('l.line', 'l.line, l.type', 1)})
SELECT s.session_id, s.server_id, CAST(count(d.msg_id) AS BIGINT) AS n_lines,
       CAST(count(d.msg_id) FILTER (WHERE d.type = 'usermsg') AS BIGINT) AS n_user,
       CAST(count(d.msg_id) FILTER (WHERE d.type = 'system') AS BIGINT) AS n_system
FROM chat_sessions s LEFT JOIN d ON s.session_id = d.session_id
GROUP BY s.session_id, s.server_id
"""


def _senders(messages: DataFrame) -> DataFrame:
    decoded = chat.decode_messages(chat.distinct_messages(messages))
    return decoded.where((F.col("type") == chat.USER_MESSAGE) & F.col("name").isNotNull())


def daily_active_names_approx(messages: DataFrame, lg_nominal_entries: int = 12) -> DataFrame:
    """User messages per UTC day and an estimate of distinct sender names (exact for small days).

    A theta sketch is exact below 2^lg_nominal_entries distinct names; names are
    prefixed with one character so that the empty name counts as a value.
    """
    s = _senders(messages).select(F.to_date("ts").alias("on_date"), F.concat(F.lit("#"), F.col("name")).alias("n"))
    return s.groupBy("on_date").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.theta_sketch_estimate(F.theta_sketch_agg("n", lg_nominal_entries)).cast("bigint").alias("n_names_est"))


def run_daily_active_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_names_approx(*read_tables(spark, data_dir, "chat_messages"))


def sender_activity(messages: DataFrame) -> DataFrame:
    """Per sender name: messages, servers used and first and last message time.

    Grouping by (name, server) first makes the server count a plain count and keeps
    a prolific sender's rows combined map-side.
    """
    per_server = _senders(messages).groupBy("name", "server_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_server.groupBy("name").agg(
        F.sum("n").cast("bigint").alias("n_messages"), F.count(F.lit(1)).alias("n_servers"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def run_sender_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sender_activity(*read_tables(spark, data_dir, "chat_messages"))


SENDER_ACTIVITY_SQL = f"""
SELECT name, CAST(count(*) AS BIGINT) AS n_messages, CAST(count(DISTINCT server_id) AS BIGINT) AS n_servers,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({_DECODE_SQL.format(source=_DISTINCT_SQL)}) WHERE type = 'usermsg' AND name IS NOT NULL GROUP BY name
"""


SERVER_MESSAGE_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, server_id, CAST(count(*) AS BIGINT) AS n_messages,
       CAST(count(line) AS BIGINT) AS n_lines
FROM ({_LINES_SQL}) GROUP BY 1, 2
"""


def session_duration_stats(sessions: DataFrame) -> DataFrame:
    """Per server: connections, those still open, and the shortest, mean and longest closed
    connection in seconds (closing time minus opening time)."""
    seconds = (F.unix_micros("closed_at") - F.unix_micros("opened_at")) / F.lit(1_000_000)
    return sessions.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(F.col("closed_at").isNull()).alias("n_open"),
        F.min(seconds).alias("min_duration_s"),
        F.avg(seconds).alias("mean_duration_s"),
        F.max(seconds).alias("max_duration_s"))


def run_session_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_duration_stats(*read_tables(spark, data_dir, "chat_sessions"))


SESSION_DURATION_STATS_SQL = """
SELECT server_id, CAST(count(*) AS BIGINT) AS n_sessions, CAST(count_if(closed_at IS NULL) AS BIGINT) AS n_open,
       min((epoch_us(closed_at) - epoch_us(opened_at)) / 1e6) AS min_duration_s,
       avg((epoch_us(closed_at) - epoch_us(opened_at)) / 1e6) AS mean_duration_s,
       max((epoch_us(closed_at) - epoch_us(opened_at)) / 1e6) AS max_duration_s
FROM chat_sessions GROUP BY server_id
"""


def session_duration_percentiles(sessions: DataFrame) -> DataFrame:
    """Per server, closed connections and the approximate median and 95th percentile of their length in seconds."""
    seconds = (F.unix_micros("closed_at") - F.unix_micros("opened_at")) / 1e6
    return sessions.groupBy("server_id").agg(
        F.count("closed_at").alias("n_closed"),
        F.percentile_approx(seconds, [0.5, 0.95], 1_000).alias("__p")).select(
        "server_id", "n_closed", F.get("__p", F.lit(0)).alias("p50_s"), F.get("__p", F.lit(1)).alias("p95_s"))


def run_session_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_duration_percentiles(*read_tables(spark, data_dir, "chat_sessions"))
