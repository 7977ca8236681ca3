"""Response-time analysis of URL probes.

A probe request (``probe_requests``) asks for ``count`` timed calls to ``testUrl``;
each call made is one row of ``probe_samples`` (request, 0-based attempt, latency,
success).  The mean response time divides the summed latency by the *requested*
count, so missing calls add 0 and failed calls still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import half_even_2dp
from tessera.functions.urls import last_param, query_params
from tessera.operators.prefix import running_sum
from tessera.session import reliable_checkpoint, run_folder
from tessera.sources.sinks import materialize
from tessera.sources.tables import read_tables

DEFAULT_URL = "localhost"
# Report label: "mean response time".
LATENCY_REPORT_LABEL = "Среднее время отклика"
# Largest number of attempts generated from one array; bigger requests are expanded in chunks.
ATTEMPT_CHUNK = 100_000


def parse_probe_requests(requests: DataFrame) -> DataFrame:
    """Target URL, requested call count and parse status of each request.

    The last ``testUrl`` and last ``count`` parameters win.  Without either, the
    request defaults to ('localhost', 0).  A count other than 1 to 9 ASCII digits
    is a bad count: requested is null and the URL is kept.
    """
    params = query_params("uri")
    parsed = requests.select("request_id", "uri", params.alias("__p"))
    url = last_param(F.col("__p"), "testUrl")
    count = last_param(F.col("__p"), "count")
    absent = url.isNull() | count.isNull()
    good = count.rlike(r"\A[0-9]{1,9}\z")
    return parsed.select(
        "request_id", "uri",
        F.when(absent, F.lit(DEFAULT_URL)).otherwise(url).alias("url"),
        F.when(absent, F.lit(0)).when(good, count.try_cast("int")).alias("requested"),
        F.when(absent, F.lit("defaulted")).when(good, F.lit("ok")).otherwise(F.lit("bad_count")).alias("status"),
    )


def run_parse_probe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    (requests,) = read_tables(spark, data_dir, "probe_requests")
    return parse_probe_requests(requests).drop("uri")


_PARSE_SQL = """
WITH q AS (
  SELECT request_id, uri,
         CASE WHEN instr(uri, '?') > 0 THEN substr(uri, instr(uri, '?') + 1) ELSE '' END AS query
  FROM probe_requests
), p AS (
  SELECT request_id, uri, list_transform(string_split(query, '&'), lambda x: {
           'name': url_decode(CASE WHEN instr(x, '=') > 0 THEN substr(x, 1, instr(x, '=') - 1) ELSE x END),
           'value': url_decode(CASE WHEN instr(x, '=') > 0 THEN substr(x, instr(x, '=') + 1) ELSE '' END)}) AS ps
  FROM q
), l AS (
  SELECT request_id, uri,
         list_filter(ps, lambda x: x.name = 'testUrl')[-1].value AS u,
         list_filter(ps, lambda x: x.name = 'count')[-1].value AS c
  FROM p
)
SELECT request_id, uri,
       CASE WHEN u IS NULL OR c IS NULL THEN 'localhost' ELSE u END AS url,
       CASE WHEN u IS NULL OR c IS NULL THEN 0
            WHEN regexp_full_match(c, '[0-9]{1,9}') THEN CAST(c AS INT) END AS requested,
       CASE WHEN u IS NULL OR c IS NULL THEN 'defaulted'
            WHEN regexp_full_match(c, '[0-9]{1,9}') THEN 'ok' ELSE 'bad_count' END AS status
FROM l
"""

PARSE_PROBE_REQUESTS_SQL = f"SELECT request_id, url, requested, status FROM ({_PARSE_SQL})"


def planned_attempts(parsed: DataFrame) -> DataFrame:
    """One row per planned call (request, url, attempt) of usable requests.

    Attempts are generated in chunks of at most ``ATTEMPT_CHUNK``, dealt to tasks before
    they are expanded, so that a very large request fills neither an array nor a task.
    """
    usable = parsed.where(F.col("status").isin("ok", "defaulted") & (F.col("requested") > 0))
    chunks = usable.select("request_id", "url", "requested", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("requested") - 1) / ATTEMPT_CHUNK).cast("int"))).alias("chunk")).repartition("request_id", "chunk")
    start = F.col("chunk") * ATTEMPT_CHUNK
    stop = F.least(F.col("requested"), start + ATTEMPT_CHUNK) - 1
    return chunks.select("request_id", "url", F.explode(F.sequence(start, stop)).alias("attempt"))


def replicate_requests(requests: DataFrame) -> DataFrame:
    return planned_attempts(parse_probe_requests(requests))


def run_replicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return replicate_requests(*read_tables(spark, data_dir, "probe_requests"))


REPLICATE_REQUESTS_SQL = f"""
SELECT request_id, url, CAST(unnest(generate_series(0, requested - 1)) AS INT) AS attempt
FROM ({_PARSE_SQL}) WHERE status IN ('ok', 'defaulted') AND requested > 0
"""


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One sample per (request, attempt).

    The deduplication shuffles on the full (request_id, attempt) key, so a request
    with a very large number of calls is spread over many tasks; the later join on
    request_id is a planner-chosen shuffle, which adaptive execution can split when
    one request is skewed.
    """
    return samples.dropDuplicates(["request_id", "attempt"])


def samples_in_plan(parsed: DataFrame, samples: DataFrame) -> DataFrame:
    """Distinct samples with 0 <= attempt < requested, joined to their request."""
    s = distinct_samples(samples).select("request_id", "attempt", "latency_ms", "ok", "started_at")
    r = parsed.select("request_id", "url", "requested", "status")
    return s.join(r, "request_id").where((F.col("attempt") >= 0) & (F.col("attempt") < F.col("requested")))


def latency_report(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Mean response time per usable request, with the report text."""
    parsed = parse_probe_requests(requests)
    usable = parsed.where(F.col("status").isin("ok", "defaulted"))
    per_req = samples_in_plan(usable, samples).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(~F.col("ok")).alias("n_failed"),
        F.sum("latency_ms").alias("total_ms"))
    joined = usable.select("request_id", "url", "requested").join(per_req, "request_id", "left")
    total = F.coalesce("total_ms", F.lit(0)).cast("bigint")
    mean = total.cast("double") / F.greatest(F.col("requested"), F.lit(1))
    out = joined.select(
        "request_id", "url", "requested",
        F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples"),
        F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"),
        total.alias("total_ms"), mean.alias("mean_ms"))
    return out.withColumn("report", F.concat(F.lit(f"{LATENCY_REPORT_LABEL}: "), half_even_2dp("mean_ms"),
                                             F.lit(" ms")))


def bad_count_requests(requests: DataFrame) -> DataFrame:
    """Requests set aside because their count parameter is unusable, with their uri."""
    return parse_probe_requests(requests).where(F.col("status") == "bad_count").select("request_id", "uri")


def run_latency_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    requests, samples = read_tables(spark, data_dir, "probe_requests", "probe_samples")
    out = out_dir or run_folder(spark, "latency_report")
    bad_count_requests(requests).write.mode("errorifexists").parquet(f"{out}/rejects")
    return materialize(latency_report(requests, samples), f"{out}/result")


_SAMPLES_SQL = "SELECT DISTINCT ON (request_id, attempt) * FROM probe_samples"

LATENCY_REPORT_SQL = f"""
WITH r AS (SELECT * FROM ({_PARSE_SQL}) WHERE status IN ('ok', 'defaulted')),
s AS (
  SELECT r.request_id, CAST(count(*) AS BIGINT) AS n_samples, CAST(count_if(NOT s.ok) AS BIGINT) AS n_failed,
         CAST(sum(s.latency_ms) AS BIGINT) AS total_ms
  FROM r JOIN ({_SAMPLES_SQL}) s ON r.request_id = s.request_id AND s.attempt >= 0 AND s.attempt < r.requested
  GROUP BY r.request_id
), j AS (
  SELECT r.request_id, r.url, r.requested, coalesce(n_samples, 0) AS n_samples, coalesce(n_failed, 0) AS n_failed,
         CAST(coalesce(total_ms, 0) AS BIGINT) AS total_ms,
         CAST(coalesce(total_ms, 0) AS DOUBLE) / greatest(r.requested, 1) AS mean_ms
  FROM r LEFT JOIN s ON r.request_id = s.request_id
)
SELECT *, '{LATENCY_REPORT_LABEL}: ' || printf('%.2f', mean_ms) || ' ms' AS report FROM j
"""


def incomplete_probes(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """'ok' requests whose distinct sample attempts miss planned calls or fall outside the plan."""
    parsed = parse_probe_requests(requests).where((F.col("status") == "ok") & (F.col("requested") > 0))
    s = distinct_samples(samples).select("request_id", "attempt")
    joined = s.join(parsed.select("request_id", "requested"), "request_id")
    inside = (F.col("attempt") >= 0) & (F.col("attempt") < F.col("requested"))
    per_req = joined.groupBy("request_id").agg(F.count_if(inside).alias("n_present"),
                                               F.count_if(~inside).alias("n_extra"))
    out = parsed.select("request_id", "url", "requested").join(per_req, "request_id", "left").select(
        "request_id", "url", "requested",
        F.coalesce("n_present", F.lit(0)).cast("bigint").alias("n_present"),
        (F.col("requested") - F.coalesce("n_present", F.lit(0))).cast("bigint").alias("n_missing"),
        F.coalesce("n_extra", F.lit(0)).cast("bigint").alias("n_extra"))
    return out.where((F.col("n_missing") > 0) | (F.col("n_extra") > 0))


def run_incomplete_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return incomplete_probes(*read_tables(spark, data_dir, "probe_requests", "probe_samples"))


INCOMPLETE_PROBES_SQL = f"""
WITH r AS (SELECT * FROM ({_PARSE_SQL}) WHERE status = 'ok' AND requested > 0),
s AS (
  SELECT r.request_id, count_if(s.attempt >= 0 AND s.attempt < r.requested) AS n_present,
         count_if(NOT (s.attempt >= 0 AND s.attempt < r.requested)) AS n_extra
  FROM r JOIN (SELECT DISTINCT request_id, attempt FROM probe_samples) s ON r.request_id = s.request_id
  GROUP BY r.request_id
), j AS (
  SELECT r.request_id, r.url, r.requested, CAST(coalesce(n_present, 0) AS BIGINT) AS n_present,
         CAST(r.requested - coalesce(n_present, 0) AS BIGINT) AS n_missing,
         CAST(coalesce(n_extra, 0) AS BIGINT) AS n_extra
  FROM r LEFT JOIN s ON r.request_id = s.request_id
)
SELECT * FROM j WHERE n_missing > 0 OR n_extra > 0
"""


def url_failure_rates(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Per decoded URL: requests, in-plan samples, failures, failure share and mean successful latency.

    Samples are first reduced to one row per request, then per URL, so a popular
    URL is summed map-side.
    """
    parsed = parse_probe_requests(requests).where((F.col("status") == "ok") & (F.col("requested") > 0))
    per_req = samples_in_plan(parsed, samples).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("ok")).alias("failed"),
        F.count_if("ok").alias("n_ok"), F.sum(F.when(F.col("ok"), F.col("latency_ms"))).alias("ok_ms"))
    joined = parsed.select("request_id", "url").join(per_req, "request_id", "left")
    per_url = joined.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_samples"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("bigint").alias("n_failed"),
        F.sum("n_ok").alias("__n_ok"), F.sum("ok_ms").alias("__ok_ms"))
    return per_url.select(
        "url", "n_requests", "n_samples", "n_failed",
        F.when(F.col("n_samples") > 0, (F.col("n_failed") * 100).cast("double") / F.col("n_samples"))
        .alias("failure_pct"),
        F.when(F.col("__n_ok") > 0, F.col("__ok_ms").cast("double") / F.col("__n_ok")).alias("mean_ok_latency_ms"))


def run_url_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_failure_rates(*read_tables(spark, data_dir, "probe_requests", "probe_samples"))


URL_FAILURE_RATES_SQL = f"""
WITH r AS (SELECT * FROM ({_PARSE_SQL}) WHERE status = 'ok' AND requested > 0),
s AS (
  SELECT s.* FROM ({_SAMPLES_SQL}) s JOIN r ON s.request_id = r.request_id
  WHERE s.attempt >= 0 AND s.attempt < r.requested
), per AS (
  SELECT r.url, r.request_id, count(s.attempt) AS n, count_if(NOT s.ok) AS failed,
         count_if(s.ok) AS n_ok, sum(CASE WHEN s.ok THEN s.latency_ms END) AS ok_ms
  FROM r LEFT JOIN s ON r.request_id = s.request_id GROUP BY r.url, r.request_id
)
SELECT url, CAST(count(*) AS BIGINT) AS n_requests, CAST(sum(n) AS BIGINT) AS n_samples,
       CAST(coalesce(sum(failed), 0) AS BIGINT) AS n_failed,
       CASE WHEN sum(n) > 0 THEN CAST(100 * coalesce(sum(failed), 0) AS DOUBLE) / sum(n) END AS failure_pct,
       CASE WHEN sum(n_ok) > 0 THEN CAST(sum(ok_ms) AS DOUBLE) / sum(n_ok) END AS mean_ok_latency_ms
FROM per GROUP BY url
"""


def latency_percentiles_by_url_approx(requests: DataFrame, samples: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per URL over in-plan samples of 'ok' requests."""
    parsed = parse_probe_requests(requests).where(F.col("status") == "ok")
    q = samples_in_plan(parsed, samples).groupBy("url").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return q.select("url", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def run_latency_percentiles_by_url_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_percentiles_by_url_approx(*read_tables(spark, data_dir, "probe_requests", "probe_samples"))


LATENCY_STREAM_SQL = f"""
WITH r AS (SELECT * FROM ({_PARSE_SQL}) WHERE status = 'ok' AND requested > 0),
s AS (
  SELECT r.request_id, r.url, r.requested, count(*) AS n, CAST(sum(s.latency_ms) AS BIGINT) AS total_ms
  FROM r JOIN ({_SAMPLES_SQL}) s ON r.request_id = s.request_id AND s.attempt >= 0 AND s.attempt < r.requested
  GROUP BY r.request_id, r.url, r.requested
)
SELECT request_id, url, requested, total_ms, CAST(total_ms AS DOUBLE) / requested AS mean_ms
FROM s WHERE n = requested
"""

LATENCY_HOURLY_WINDOWS_SQL = f"""
WITH r AS (SELECT * FROM ({_PARSE_SQL}) WHERE status = 'ok'),
s AS (
  SELECT s.*, r.url FROM ({_SAMPLES_SQL}) s JOIN r ON s.request_id = r.request_id
  WHERE s.attempt >= 0 AND s.attempt < r.requested
)
SELECT date_trunc('hour', started_at) AS window_start, url, CAST(count(*) AS BIGINT) AS n_samples,
       CAST(count_if(NOT ok) AS BIGINT) AS n_failed, avg(latency_ms) AS mean_latency_ms
FROM s GROUP BY 1, 2
"""


def url_daily_latency_slo(requests: DataFrame, samples: DataFrame, threshold_ms: int = 1000) -> DataFrame:
    """Per probed URL and UTC day of the call start: calls, and the share that succeeded within
    ``threshold_ms`` (failures count as over).  Samples are the in-plan distinct calls of 'ok' requests."""
    parsed = parse_probe_requests(requests).where(F.col("status") == "ok")
    within = F.col("ok") & (F.col("latency_ms") <= threshold_ms)
    per_day = samples_in_plan(parsed, samples).groupBy("url", F.to_date("started_at").alias("on_date")).agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(within).alias("n_within"))
    return per_day.withColumn("pct_within", (F.col("n_within") * 100).cast("double") / F.col("n_calls"))


def run_url_daily_latency_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_daily_latency_slo(*read_tables(spark, data_dir, "probe_requests", "probe_samples"))


URL_DAILY_LATENCY_SLO_SQL = f"""
WITH r AS (SELECT * FROM ({_PARSE_SQL}) WHERE status = 'ok'),
s AS (
  SELECT s.*, r.url FROM ({_SAMPLES_SQL}) s JOIN r ON s.request_id = r.request_id
  WHERE s.attempt >= 0 AND s.attempt < r.requested
)
SELECT url, CAST(started_at AS DATE) AS on_date, CAST(count(*) AS BIGINT) AS n_calls,
       CAST(count_if(ok AND latency_ms <= 1000) AS BIGINT) AS n_within,
       CAST(100 * count_if(ok AND latency_ms <= 1000) AS DOUBLE) / count(*) AS pct_within
FROM s GROUP BY 1, 2
"""


def _ok_samples(requests: DataFrame, samples: DataFrame) -> DataFrame:
    return samples_in_plan(parse_probe_requests(requests).where(F.col("status") == "ok"), samples)


def probe_url_latency_drift(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Per URL and UTC day, the exact median latency and its change from the calendar day before.

    Days without samples on the day before give no row.
    """
    daily = _ok_samples(requests, samples).groupBy("url", F.to_date("started_at").alias("on_date")).agg(
        F.count(F.lit(1)).alias("n_samples"), F.percentile("latency_ms", F.lit(0.5)).alias("median_ms"))
    by_day = Window.partitionBy("url").orderBy("on_date")
    previous = daily.withColumns({"prev_median_ms": F.lag("median_ms").over(by_day), "__day": F.lag("on_date").over(by_day)})
    return previous.where(F.datediff("on_date", "__day") == 1).select(
        "url", "on_date", "n_samples", "median_ms", "prev_median_ms",
        (F.col("median_ms") - F.col("prev_median_ms")).alias("change_ms"))


def run_probe_url_latency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_url_latency_drift(*read_tables(spark, data_dir, "probe_requests", "probe_samples"))


_OK_SAMPLES_SQL = f"""
SELECT r.url, s.* FROM (SELECT * FROM ({_PARSE_SQL}) WHERE status = 'ok') r
JOIN ({_SAMPLES_SQL}) s ON r.request_id = s.request_id AND s.attempt >= 0 AND s.attempt < r.requested
"""

PROBE_URL_LATENCY_DRIFT_SQL = f"""
WITH d AS (
  SELECT url, CAST(started_at AS DATE) AS on_date, CAST(count(*) AS BIGINT) AS n_samples, median(latency_ms) AS median_ms
  FROM ({_OK_SAMPLES_SQL}) GROUP BY ALL
)
SELECT a.*, b.median_ms AS prev_median_ms, a.median_ms - b.median_ms AS change_ms
FROM d a JOIN d b ON a.url = b.url AND b.on_date = a.on_date - 1
"""


def url_outages(requests: DataFrame, samples: DataFrame, min_failures: int = 3) -> DataFrame:
    """Runs of ``min_failures`` or more failed calls in a row per URL, with the recovery after each.

    The number of successful calls before a call is the same throughout a run of
    failures and tells it from other runs, so runs are plain groups; the next success
    has the number after.  The running count works on a busy URL in pieces.
    """
    ordered = _ok_samples(requests, samples).select(
        "url", "request_id", "attempt", "started_at", F.unix_micros("started_at").alias("t"),
        F.col("ok").cast("int").alias("up"))
    counted = running_sum(ordered, ["t", "request_id", "attempt"], ["up"], group=["url"])
    first = F.struct("started_at", "request_id", "attempt")
    runs = counted.where("up = 0").groupBy("url", "run_up").agg(
        F.min(first).alias("first"), F.max("started_at").alias("last_failed_at"), F.count(F.lit(1)).alias("n_failed")
    ).where(F.col("n_failed") >= min_failures)
    recoveries = counted.where("up = 1").select(
        F.col("url").alias("__url"), (F.col("run_up") - 1).alias("__run"), F.col("started_at").alias("recovered_at"))
    return runs.join(recoveries, (F.col("url") == F.col("__url")) & (F.col("run_up") == F.col("__run")), "left").select(
        "url", F.col("first.request_id").alias("first_request_id"), F.col("first.attempt").alias("first_attempt"),
        F.col("first.started_at").alias("began_at"), "last_failed_at", "recovered_at", "n_failed")


def run_url_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_outages(*read_tables(spark, data_dir, "probe_requests", "probe_samples"))


URL_OUTAGES_SQL = f"""
WITH s AS (
  SELECT *, sum(CAST(ok AS INT)) OVER o AS run, lead(started_at) OVER o AS next_at
  FROM ({_OK_SAMPLES_SQL}) WINDOW o AS (PARTITION BY url ORDER BY started_at, request_id, attempt)
)
SELECT url, arg_min(request_id, (started_at, request_id, attempt)) AS first_request_id,
       arg_min(attempt, (started_at, request_id, attempt)) AS first_attempt, min(started_at) AS began_at,
       max(started_at) AS last_failed_at, arg_max_null(next_at, (started_at, request_id, attempt)) AS recovered_at,
       CAST(count(*) AS BIGINT) AS n_failed
FROM s WHERE NOT ok GROUP BY url, run HAVING count(*) >= 3
"""


def latency_under_load(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Calls, failures and mean latency per URL and number of calls in flight when a call starts.

    A call is in flight from its start until its latency has passed; it counts itself and
    all others of its URL that are running when it starts.  Starts and ends are netted per
    instant, and the running sum over them is split into balanced pieces of time, so that a
    busy URL is not one task.
    """
    s = _ok_samples(requests, samples).select(
        "url", F.unix_micros("started_at").alias("at"), "latency_ms", "ok",
        F.coalesce((F.col("latency_ms") > 0) & F.col("started_at").isNotNull(), F.lit(False)).alias("runs"))
    s = reliable_checkpoint(s)
    measures = ["n_calls", "n_failed", "total_ms", "n_timed"]
    starts = s.groupBy("url", "at", "runs").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(~F.col("ok")).alias("n_failed"),
        F.sum("latency_ms").alias("total_ms"), F.count("latency_ms").alias("n_timed"))
    ends = s.where("runs").groupBy("url", (F.col("at") + F.col("latency_ms") * 1000).alias("at")).agg(
        (-F.count(F.lit(1))).alias("delta"))
    # A call without duration runs at no instant: it sees the others, and counts itself on top.
    calls = F.struct("runs", *measures)
    steps = starts.select("url", "at", F.when(F.col("runs"), F.col("n_calls")).otherwise(0).alias("delta"), calls.alias("calls"))
    instants = steps.unionByName(ends, allowMissingColumns=True).groupBy("url", "at").agg(
        F.sum("delta").alias("delta"), F.collect_list("calls").alias("calls"))  # two at most
    counted = running_sum(instants, "at", ["delta"], group=["url"]).select("url", "run_delta", F.inline("calls"))
    return counted.groupBy("url", (F.col("run_delta") + F.when(F.col("runs"), 0).otherwise(1)).alias("in_flight")).agg(
        F.sum("n_calls").alias("n_calls"), F.sum("n_failed").alias("n_failed"),
        (F.sum("total_ms") / F.sum("n_timed")).alias("mean_ms"))


def run_latency_under_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_under_load(*read_tables(spark, data_dir, "probe_requests", "probe_samples"))


LATENCY_UNDER_LOAD_SQL = f"""
WITH s AS ({_OK_SAMPLES_SQL}),
counted AS (
  SELECT a.url, a.request_id, a.attempt, any_value(a.ok) AS ok, any_value(a.latency_ms) AS latency_ms,
         1 + count(b.request_id) AS in_flight
  FROM s a LEFT JOIN s b ON b.url = a.url AND (b.request_id <> a.request_id OR b.attempt <> a.attempt)
    AND b.started_at <= a.started_at AND a.started_at < b.started_at + b.latency_ms * INTERVAL 1 MILLISECOND
  GROUP BY a.url, a.request_id, a.attempt
)
SELECT url, in_flight, count(*) AS n_calls, count(*) FILTER (WHERE NOT ok) AS n_failed, avg(latency_ms) AS mean_ms
FROM counted GROUP BY url, in_flight
"""
