"""Chat relay over two streams: messages, and the connections that open and close while it runs.

Sessions are dealt over a fixed number of shards, each a group of keyed state that
holds when its sessions opened and closed.  Every message visits every shard, and a
shard delivers it to those of its sessions that were open when the server received it.
The state lives in the stream's checkpoint, so a restarted relay knows all sessions.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.operators import chat
from tessera.streaming.runner import keyed_batch_writer, run_until_caught_up

#: Events of a session, as the ``event`` column names them.
OPENED, CLOSED = "opened", "closed"
#: Later than any time: a session that has not closed, or whose opening is not known yet.
NEVER = np.iinfo(np.int64).max
#: Stands for a null id inside the state function, where whole numbers have no null.
NO_ID = np.iinfo(np.int64).min
#: Deliveries that a shard hands on at a time.
OUTPUT_ROWS = 100_000
#: Messages that a shard holds in memory at a time.
MESSAGE_ROWS = 50_000

_STATE = "ids BINARY, opened BINARY, closed BINARY"
_DELIVERED = "msg_id BIGINT, session_id BIGINT, at BIGINT, server_id BIGINT, line STRING"


def _set_aside(batches: Iterator[pd.DataFrame], file: BinaryIO) -> tuple[pd.DataFrame, int]:
    """Write the messages to ``file`` in pieces; returns the events and the number of pieces."""
    events, held, pieces = [], [], 0
    for rows in batches:
        is_message = rows["event"] == ""
        events.append(rows.loc[~is_message, ["event", "id", "at"]])
        held.append(rows[is_message])
        if sum(map(len, held)) >= MESSAGE_ROWS:
            pickle.dump(pd.concat(held, ignore_index=True), file)
            held, pieces = [], pieces + 1
    pickle.dump(pd.concat(held, ignore_index=True) if held else pd.DataFrame({"at": []}), file)
    return pd.concat(events, ignore_index=True), pieces + 1


def _deliver(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Learn what opened and closed in this batch, then deliver its messages to the shard's sessions.

    Events may come after the messages that they concern, so these wait in a file that vanishes when it is closed.
    """
    known = state.get if state.exists else (b"", b"", b"")
    sessions = pd.DataFrame({c: np.frombuffer(part, np.int64) for c, part in zip(("id", "opened", "closed"), known)})
    with tempfile.TemporaryFile() as file:
        events, pieces = _set_aside(batches, file)
        if len(events):
            new = pd.DataFrame({"id": events["id"], "opened": events["at"].where(events["event"] == OPENED, NEVER),
                                "closed": events["at"].where(events["event"] == CLOSED, NEVER)})
            sessions = pd.concat([sessions, new]).groupby("id", as_index=False).min()
            state.update(tuple(sessions[c].to_numpy(np.int64).tobytes() for c in ("id", "opened", "closed")))
        file.seek(0)
        for _ in range(pieces):
            yield from _match(pickle.load(file).sort_values("at"), sessions)


def _match(messages: pd.DataFrame, sessions: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Each message, given in order of time, with every session that was open then."""
    # The messages that a session receives lie side by side.
    times = messages["at"].to_numpy()
    first = np.searchsorted(times, sessions["opened"].to_numpy())
    count = np.maximum(np.searchsorted(times, sessions["closed"].to_numpy()) - first, 0)
    receiving = np.flatnonzero(count)
    part = np.cumsum(count[receiving]) // OUTPUT_ROWS
    for some in np.split(receiving, np.flatnonzero(np.diff(part)) + 1):
        n = count[some]
        out = messages.iloc[np.arange(n.sum()) + np.repeat(first[some] - np.cumsum(n) + n, n)]
        if len(out):
            yield pd.DataFrame({"msg_id": out["id"].to_numpy(), "session_id": np.repeat(sessions["id"].to_numpy()[some], n),
                                "at": out["at"].to_numpy(), "server_id": out["server_id"].to_numpy(), "line": out["line"].to_numpy()})


def live_deliveries(messages_stream: DataFrame, events_stream: DataFrame, shards: int = 32) -> DataFrame:
    """(msg_id, session_id, ts, server_id, line) for every session open at a message's ``ts``.

    ``events_stream`` holds (session_id, event, at), where ``event`` is 'opened' or
    'closed'.  An event must arrive before, or in one batch with, the first message that
    is not earlier than it.  Messages may be late by any time and still reach the sessions
    that were open then.  A repeated msg_id is delivered once; of repeated events the
    earliest counts; events without a session or a time are left out.  ``shards`` is fixed
    for the life of a checkpoint: about as many as the cluster has cores.
    """
    lines = chat.decode_messages(messages_stream.dropDuplicates(["msg_id"])).withColumn("line", chat.display_line())
    messages = lines.where("line is not null and ts is not null").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit("").alias("event"),
        F.coalesce("msg_id", F.lit(NO_ID)).alias("id"), F.unix_micros("ts").alias("at"),
        F.coalesce(F.col("server_id").cast("bigint"), F.lit(NO_ID)).alias("server_id"), "line")
    events = events_stream.where("session_id is not null and at is not null").where(F.col("event").isin(OPENED, CLOSED)).select(
        F.pmod(F.xxhash64("session_id"), F.lit(shards)).cast("int").alias("shard"), "event", F.col("session_id").alias("id"),
        F.unix_micros("at").alias("at"), F.lit(NO_ID).alias("server_id"), F.lit("").alias("line"))
    delivered = messages.unionByName(events).groupBy("shard").applyInPandasWithState(
        _deliver, _DELIVERED, _STATE, "append", GroupStateTimeout.NoTimeout)
    return delivered.select(
        F.nullif("msg_id", F.lit(NO_ID)).alias("msg_id"), "session_id", F.timestamp_micros("at").alias("ts"),
        F.nullif("server_id", F.lit(NO_ID)).cast("int").alias("server_id"), "line")


def run_live_relay(messages_stream: DataFrame, events_stream: DataFrame, out_dir: str, shards: int = 32) -> str:
    """Deliver all that has arrived since the last run; returns the folder of the delivery log."""
    writer = live_deliveries(messages_stream, events_stream, shards).writeStream.foreachBatch(
        keyed_batch_writer(f"{out_dir}/deliveries"))
    run_until_caught_up(writer, f"{out_dir}/checkpoint")
    return f"{out_dir}/deliveries"
