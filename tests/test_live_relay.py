"""The live relay: sessions that open and close during the run, late and repeated messages, restarts."""

import datetime as dt
import json
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
from tessera.streaming import live_relay

T0 = dt.datetime(2026, 1, 1)
EVENTS = "session_id BIGINT, event STRING, at TIMESTAMP"


def _at(minute):
    return None if minute is None else T0 + dt.timedelta(minutes=minute)


def test_a_shard_holds_few_messages_at_a_time(monkeypatch):
    monkeypatch.setattr(live_relay, "MESSAGE_ROWS", 10_000)
    monkeypatch.setattr(live_relay, "OUTPUT_ROWS", 10_000)

    def arriving():
        for start in range(0, 300_000, 5_000):
            ids = np.arange(start, start + 5_000)
            # Made-up chat lines.
            yield pd.DataFrame({"event": "", "id": ids, "at": ids, "server_id": 1, "line": [f"made-up line {i}" for i in ids]})
        yield pd.DataFrame({"event": ["opened", "closed"], "id": 7, "at": [10, 299_000], "server_id": 0, "line": ""})
    tracemalloc.start()
    state = SimpleNamespace(exists=False, update=lambda _: None)
    delivered = sum(len(rows) for rows in live_relay._deliver((0,), arriving(), state))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert delivered == 298_990
    assert peak < 20 << 20
