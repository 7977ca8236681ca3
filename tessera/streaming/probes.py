"""Response-time jobs over the probe-sample stream, with the request table static."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.plans import probes
from tessera.session import prepare_session, run_folder
from tessera.sources.tables import read_table, read_table_stream
from tessera.streaming.runner import keyed_batch_writer, latest_per_key, read_output, run_until_caught_up


LATENCY_SCHEMA = "request_id BIGINT, url STRING, requested INT, total_ms BIGINT, mean_ms DOUBLE"


def _in_plan(sample_stream: DataFrame, requests: DataFrame) -> DataFrame:
    """In-plan samples of 'ok' requests, however late, repeats included."""
    parsed = probes.parse_probe_requests(requests).where(F.col("status") == "ok").select(
        "request_id", "url", "requested")
    in_plan = (F.col("attempt") >= 0) & (F.col("attempt") < F.col("requested"))
    return sample_stream.join(parsed, "request_id").where(in_plan)


def _fold_samples(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Gather a request's attempts until all have arrived; from then on its state is an empty marker."""
    request_id, url, requested = key
    seen, total = state.get if state.exists else (b"", 0)
    if seen is None:  # finished: whatever still comes is a copy
        return
    known = np.frombuffer(seen, np.int32)
    for samples in batches:
        new = samples[~samples["attempt"].isin(known)].drop_duplicates("attempt")
        known, total = np.concatenate([known, new["attempt"].to_numpy(np.int32)]), total + int(new["latency_ms"].sum())
    if len(known) < requested:
        state.update((known.tobytes(), total))
        return
    state.update((None, None))
    yield pd.DataFrame({"request_id": [request_id], "url": [url], "requested": [requested], "total_ms": [total],
                        "mean_ms": [total / requested]})


def latency_stream(sample_stream: DataFrame, requests: DataFrame) -> DataFrame:
    """Mean response time of each request, emitted in the micro-batch where its last attempt arrives.

    The state of an open request is the attempts seen so far, that of a finished one an
    empty marker, by which copies that arrive later are known.
    """
    samples = _in_plan(sample_stream, requests).select("request_id", "url", "requested", "attempt", "latency_ms")
    return samples.groupBy("request_id", "url", "requested").applyInPandasWithState(
        _fold_samples, LATENCY_SCHEMA, "seen BINARY, total BIGINT", "update", GroupStateTimeout.NoTimeout)


def run_latency_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    prepare_session(spark)
    out = out_dir or run_folder(spark, "latency_stream")
    samples = read_table_stream(spark, data_dir, "probe_samples", max_files_per_trigger)
    requests = read_table(spark, data_dir, "probe_requests")
    emitted = latency_stream(samples, requests)
    writer = emitted.writeStream.outputMode("update").foreachBatch(keyed_batch_writer(f"{out}/emitted"))
    run_until_caught_up(writer, f"{out}/checkpoint")
    return read_emitted(spark, f"{out}/emitted", emitted.schema)


def read_emitted(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every request emitted so far (each appears in exactly one micro-batch folder)."""
    return read_output(spark, path, schema)


def latency_hourly_windows(sample_stream: DataFrame, requests: DataFrame) -> DataFrame:
    """Calls, failures and mean latency per URL and UTC hour of the call start, late samples included; repeats of
    (request, attempt) are dropped by state."""
    s = _in_plan(sample_stream, requests).dropDuplicates(["request_id", "attempt"])
    agg = s.groupBy(F.window("started_at", "1 hour").alias("w"), "url").agg(
        F.count(F.lit(1)).alias("n_samples"), F.count_if(~F.col("ok")).alias("n_failed"),
        F.avg("latency_ms").alias("mean_latency_ms"))
    return agg.select(F.col("w.start").alias("window_start"), "url", "n_samples", "n_failed", "mean_latency_ms")


def run_latency_hourly_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    prepare_session(spark)
    out = out_dir or run_folder(spark, "latency_hourly_windows")
    samples = read_table_stream(spark, data_dir, "probe_samples", max_files_per_trigger)
    requests = read_table(spark, data_dir, "probe_requests")
    windows = latency_hourly_windows(samples, requests)
    writer = windows.writeStream.outputMode("update").foreachBatch(
        keyed_batch_writer(f"{out}/updates", ["window_start", "url"]))
    run_until_caught_up(writer, f"{out}/checkpoint")
    return latest_per_key(spark, f"{out}/updates", ["window_start", "url"], windows.schema)
