"""Hand-worked chat delivery: interval edges, open sessions, types and undecodable payloads."""

import datetime as dt
import json

import pytest

from tessera.operators.chat import decode_messages
from tessera.plans import chat


def at(h, m):
    return dt.datetime(2024, 1, 1, h, m)


def payload(type_, name, message):
    return json.dumps({"message": message, "name": name, "color": "336699", "type": type_})


SESSIONS = [(1, 0, at(10, 0), at(11, 10)), (2, 1, at(10, 30), None)]
# Made-up chat traffic: an early message, a message at the opening instant, a system notice,
# an ignored type at the closing instant, and a payload that is not JSON.
MESSAGES = [(1, at(9, 59), 0, payload("usermsg", "ann", "early")), (2, at(10, 0), 0, payload("usermsg", "ann", "hi")),
            (3, at(11, 5), 1, payload("system", None, "notice")), (4, at(11, 10), 1, payload("other", "bo", "x")),
            (5, at(11, 11), 1, "not json"), (2, at(10, 0), 0, payload("usermsg", "ann", "hi"))]


def test_encode_round_trip(spark):
    df = spark.createDataFrame([(1, 'quote " and é', "n", "c", "usermsg")],
                               "msg_id BIGINT, message STRING, name STRING, color STRING, type STRING")
    text = chat.encode_messages(df).first().payload
    assert list(json.loads(text).items()) == [("message", 'quote " and é'), ("name", "n"), ("color", "c"),
                                              ("type", "usermsg")]


def test_delivery_plan_is_an_equi_join(spark):
    from tests.conftest import sf_dir
    messages = spark.read.parquet(f"{sf_dir('sf0.01')}/chat_messages.parquet")
    sessions = spark.read.parquet(f"{sf_dir('sf0.01')}/chat_sessions.parquet")
    plan = chat.message_delivery(messages, sessions)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_session_percentiles_are_within_a_hundredth_of_their_rank(spark):
    from tessera.plans import chat

    from .conftest import sf_dir
    sessions = spark.read.parquet(f"{sf_dir('sf0.01')}/chat_sessions.parquet")
    lengths = {}
    for r in sessions.collect():
        own = lengths.setdefault(r.server_id, [])
        if r.closed_at is not None:
            own.append((r.closed_at - r.opened_at).total_seconds())
    for r in chat.session_duration_percentiles(sessions).collect():
        own = lengths.pop(r.server_id)
        assert r.n_closed == len(own)
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s)) if own else ():
            assert sum(x < v for x in own) <= (q + 0.01) * len(own) and sum(x <= v for x in own) >= (q - 0.01) * len(own)
    assert not lengths


def test_daily_name_estimates_are_near_the_exact_counts(spark):
    from tessera.operators.chat import decode_messages, distinct_messages
    from tessera.plans import chat

    from .conftest import sf_dir
    folder = sf_dir("sf0.1")
    rows = decode_messages(distinct_messages(spark.read.parquet(f"{folder}/chat_messages.parquet"))).collect()
    exact = {}
    for r in rows:
        if r.name is not None and r.type == "usermsg":
            exact.setdefault(r.ts.date(), set()).add(r.name)
    got = chat.run_daily_active_names_approx(spark, folder)
    day, estimate = got.columns[0], got.columns[-1]
    errors = [abs(r[estimate] - len(exact[r[day]])) / len(exact[r[day]]) for r in got.collect() if r[day] in exact]
    assert errors and max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_numbers_keep_their_spelling(spark):
    # Made-up payloads.
    payloads = ['{"message": 1.50, "name": "a \\" 1.50", "color": -0, "type": [1, 2]}', '{"message":1e3,"name":"1.0","type":{"a":7}}',
                '{"message":"x: 5","name":12345678901234567890123.10}', '{"message": 1.50', '{"message": "' + "ab\\\\ 7" * 20_000 + '", "name": 2.0}']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_id INT, payload STRING")
    got = [tuple(r)[2:] for r in decode_messages(df).orderBy("msg_id").collect()]
    assert got[:4] == [("1.50", 'a " 1.50', "-0", "[1,2]"), ("1e3", "1.0", None, '{"a":7}'),
                       ("x: 5", "12345678901234567890123.10", None, None), (None,) * 4]
    assert got[4][0] == "ab\\ 7" * 20_000 and got[4][1] == "2.0"
