"""Bulk grading of test packages from their recorded executions.

A submission (``test_packages``) carries an ordered list of cases; each case was
run once and its outcome recorded in ``test_executions`` (keyed by submission and
case position).  Grading pairs every case with its execution and gives exactly
one verdict: pass, mismatch, script error or missing function.

The join key (submission_id, position) is the same key the executions are
deduplicated on, so the deduplication's shuffle already places both sides.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.grading import evaluate_cases
from tessera.operators.prefix import previous_row
from tessera.session import run_folder
from tessera.sources.sinks import materialize
from tessera.sources.tables import read_tables

# Verdict texts: a pass, a mismatch, and the two error outcomes.
PASS_TEXT = "OK"
MISMATCH_PREFIX = "Expected: "
MISMATCH_OUTPUT = " Output: "
SCRIPT_ERROR = "ScriptException"
MISSING_FUNCTION = "NoSuchMethodException"
ERROR_PREFIX = "Error: "

EMPTY_RESULT_JSON = '{"result":[]}'

VERDICT_COLUMNS = ["submission_id", "package_id", "seq", "test_name", "res", "descr"]


def explode_tests(packages: DataFrame) -> DataFrame:
    """One row per case of each non-null test list, with its 0-based position and package fields."""
    cases = packages.select("submission_id", "packageId", "functionName",
                            F.posexplode("tests").alias("seq", "t"))
    return cases.select(
        "submission_id",
        F.col("packageId").alias("package_id"),
        F.col("seq").cast("int").alias("seq"),
        F.col("t.testName").alias("test_name"),
        F.col("functionName").alias("function_name"),
        F.col("t.params").alias("params"),
        F.col("t.expectedResult").alias("expected"),
    )


EXPLODE_TESTS_SQL = """
SELECT submission_id, packageId AS package_id, CAST(pos - 1 AS INT) AS seq, t.testName AS test_name,
       functionName AS function_name, t.params AS params, t.expectedResult AS expected
FROM (SELECT submission_id, packageId, functionName, unnest(tests) AS t,
             unnest(generate_series(1, len(tests))) AS pos
      FROM test_packages WHERE tests IS NOT NULL AND len(tests) > 0)
"""


def dedupe_executions(executions: DataFrame) -> DataFrame:
    """One execution per (submission, position); repeated deliveries are identical copies."""
    return executions.dropDuplicates(["submission_id", "test_index"])


def verdict(expected: Column, params: Column, output: Column, error_kind: Column,
            error_message: Column, executed: Column) -> tuple[Column, Column]:
    """(res, descr) by the first matching rule: missing function, script error, pass, mismatch.

    A null output, null arguments or a case that never ran count as script errors.
    Passing needs exact string equality of output and expectation.
    """
    message = F.coalesce(error_message, F.lit(""))
    missing = error_kind == MISSING_FUNCTION
    script = (error_kind == SCRIPT_ERROR) | output.isNull() | params.isNull() | ~executed
    passed = F.coalesce(output == expected, F.lit(False))
    descr = (F.when(missing, F.concat(F.lit(f"{ERROR_PREFIX}{MISSING_FUNCTION}\n"), message))
             .when(script, F.concat(F.lit(f"{ERROR_PREFIX}{SCRIPT_ERROR}\n"), message))
             .when(passed, F.lit(PASS_TEXT))
             .otherwise(F.concat(F.lit(MISMATCH_PREFIX), F.coalesce(expected, F.lit("null")),
                                 F.lit(MISMATCH_OUTPUT), output)))
    res = F.when(missing | script, F.lit(False)).otherwise(passed)
    return res, descr


def grade_cases(cases: DataFrame, executions: DataFrame) -> DataFrame:
    """Pair each case with its execution and grade it; cases keep all their columns."""
    ex = dedupe_executions(executions).select(
        F.col("submission_id").alias("__sid"), F.col("test_index").alias("__idx"),
        "output", "error_kind", "error_message", F.lit(True).alias("__ran"))
    joined = cases.join(ex, (cases["submission_id"] == ex["__sid"]) & (cases["seq"] == ex["__idx"]), "left")
    res, descr = verdict(F.col("expected"), F.col("params"), F.col("output"), F.col("error_kind"),
                         F.col("error_message"), F.col("__ran").isNotNull())
    return joined.withColumns({"res": res, "descr": descr}).drop(
        "__sid", "__idx", "__ran", "output", "error_kind", "error_message")


def grade_packages(packages: DataFrame, executions: DataFrame) -> DataFrame:
    """One verdict per case of every submission."""
    return grade_cases(explode_tests(packages), executions).select(*VERDICT_COLUMNS)


def grade_evaluated(evaluated: DataFrame) -> DataFrame:
    """Verdicts (res, descr) for cases that carry their own output and error columns."""
    res, descr = verdict(F.col("expected"), F.col("params"), F.col("output"), F.col("error_kind"),
                         F.col("error_message"), F.lit(True))
    return evaluated.withColumns({"res": res, "descr": descr})


def run_and_grade(packages: DataFrame, functions: dict[str, Callable], results_path: str, time_limit: float = 10.0) -> DataFrame:
    """Run every submitted case with the registered functions, and append the verdicts to the results table.

    Cases are spread over all tasks first, since one of them may take up to ``time_limit``
    seconds.  Returns the verdicts with each case's output and kind of error.
    """
    cases = explode_tests(packages).repartition("submission_id", "seq")
    evaluated = evaluate_cases(cases, functions, time_limit=time_limit)
    graded = grade_evaluated(evaluated).select(*VERDICT_COLUMNS, "output", "error_kind")
    return append_verdicts(graded, results_path)


def append_verdicts(verdicts: DataFrame, results_path: str) -> DataFrame:
    """Append verdicts to the results table that package lookups read; returns what this call has stored."""
    run = f"{results_path}/run={uuid.uuid4().hex}"
    verdicts.write.parquet(run)
    return verdicts.sparkSession.read.parquet(run)


def stored_verdicts(spark: SparkSession, results_path: str) -> DataFrame:
    """All verdicts in the results table."""
    return spark.read.parquet(results_path).select(*VERDICT_COLUMNS)


def run_grade_packages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    packages, executions = read_tables(spark, data_dir, "test_packages", "test_executions")
    out = out_dir or run_folder(spark, "grade_packages")
    return append_verdicts(grade_packages(packages, executions), f"{out}/verdicts")


def run_explode_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    (packages,) = read_tables(spark, data_dir, "test_packages")
    return explode_tests(packages)


_VERDICTS_SQL = f"""
WITH cases AS ({EXPLODE_TESTS_SQL}),
ex AS (SELECT DISTINCT ON (submission_id, test_index) * FROM test_executions),
j AS (
  SELECT c.*, e.output, e.error_kind, coalesce(e.error_message, '') AS msg, e.submission_id IS NOT NULL AS ran
  FROM cases c LEFT JOIN ex e ON c.submission_id = e.submission_id AND c.seq = e.test_index
)
SELECT submission_id, package_id, seq, test_name, function_name, params, expected,
  CASE WHEN error_kind = 'NoSuchMethodException' THEN false
       WHEN error_kind = 'ScriptException' OR output IS NULL OR params IS NULL OR NOT ran THEN false
       ELSE coalesce(output = expected, false) END AS res,
  CASE WHEN error_kind = 'NoSuchMethodException' THEN 'Error: NoSuchMethodException' || chr(10) || msg
       WHEN error_kind = 'ScriptException' OR output IS NULL OR params IS NULL OR NOT ran
         THEN 'Error: ScriptException' || chr(10) || msg
       WHEN output = expected THEN 'OK'
       ELSE 'Expected: ' || coalesce(expected, 'null') || ' Output: ' || output END AS descr
FROM j
"""

GRADE_PACKAGES_SQL = f"SELECT {', '.join(VERDICT_COLUMNS)} FROM ({_VERDICTS_SQL})"


# ---------------------------------------------------------------- per-package results

def submission_results(packages: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row per submission: verdict counts and its verdicts as a JSON array body.

    The per-submission fragment is bounded by the size of one submission; the
    package document is then assembled from fragments, never from raw verdicts.
    """
    ordered = F.sort_array(F.collect_list(F.struct("seq", F.struct(
        F.col("test_name").alias("name"), "res", "descr").alias("v"))))
    per_sub = verdicts.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_verdicts"),
        F.count_if("res").alias("n_passed"),
        F.to_json(F.transform(ordered, lambda x: x.getField("v")), {"ignoreNullFields": "false"}).alias("__arr"),
    ).select("submission_id", "n_verdicts", "n_passed",
             F.expr("substring(__arr, 2, length(__arr) - 2)").alias("fragment"))
    subs = packages.select("submission_id", F.col("packageId").alias("package_id"), "received_at")
    return subs.join(per_sub, "submission_id", "left")


def package_results(packages: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per distinct package id: submission and verdict counts and the result JSON document.

    Verdicts are ordered by submission time, submission id and case position;
    resubmissions append, so repeated verdicts stay.
    """
    subs = submission_results(packages, verdicts)
    frags = F.sort_array(F.collect_list(F.struct("received_at", "submission_id", "fragment")))
    per_pkg = subs.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("n_submissions"),
        F.coalesce(F.sum("n_verdicts"), F.lit(0)).cast("bigint").alias("n_verdicts"),
        F.coalesce(F.sum("n_passed"), F.lit(0)).cast("bigint").alias("n_passed"),
        frags.alias("__frags"),
    )
    non_empty = F.filter(F.transform("__frags", lambda x: x.getField("fragment")),
                         lambda s: s.isNotNull() & (s != ""))
    doc = F.concat(F.lit('{"result":['), F.array_join(non_empty, ","), F.lit("]}"))
    return per_pkg.select("package_id", "n_submissions", "n_verdicts", "n_passed", doc.alias("result_json"))


def run_package_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Grade into the results table, and export each package's document from the verdicts stored there."""
    out = out_dir or run_folder(spark, "package_results")
    packages, executions = read_tables(spark, data_dir, "test_packages", "test_executions")
    results = package_results(packages, append_verdicts(grade_packages(packages, executions), f"{out}/verdicts"))
    return write_package_results(results, f"{out}/results")


PACKAGE_RESULTS_SQL = f"""
WITH v AS ({_VERDICTS_SQL}),
p AS (SELECT submission_id, packageId AS package_id, received_at FROM test_packages)
SELECT p.package_id, CAST(count(DISTINCT p.submission_id) AS BIGINT) AS n_submissions,
       CAST(count(v.seq) AS BIGINT) AS n_verdicts, CAST(coalesce(count_if(v.res), 0) AS BIGINT) AS n_passed,
       '{{"result":' || CAST(to_json(coalesce(
           list(struct_pack(name := v.test_name, res := v.res, descr := v.descr)
                ORDER BY p.received_at, p.submission_id, v.seq) FILTER (WHERE v.seq IS NOT NULL),
           [])) AS VARCHAR) || '}}' AS result_json
FROM p LEFT JOIN v ON p.submission_id = v.submission_id
GROUP BY p.package_id
"""


def lookup_package_results(results: DataFrame, package_ids: DataFrame) -> DataFrame:
    """Serve lookups: one row per requested id; an id never submitted gets an empty result."""
    ids = package_ids.select(F.col(package_ids.columns[0]).alias("package_id"))
    found = ids.join(results.select("package_id", "result_json"), "package_id", "left")
    return found.select("package_id", F.coalesce("result_json", F.lit(EMPTY_RESULT_JSON)).alias("result_json"))


def lookup_results(verdicts: DataFrame, packages: DataFrame, package_ids: DataFrame) -> DataFrame:
    """Answer lookups from the results table: (package_id, result), one row per distinct id looked up.

    ``result`` lists the id's stored verdicts by submission time, submission id and
    case position, those of unknown submissions last; without any it is empty.  Ids are
    compared exactly.
    """
    ids = package_ids.select(F.col(package_ids.columns[0]).alias("package_id")).distinct()
    times = packages.select(F.col("submission_id").alias("__sid"), "received_at")
    placed = verdicts.join(ids, "package_id", "left_semi").join(times, F.col("submission_id") == F.col("__sid"), "left")
    found = placed.groupBy(F.col("package_id").alias("__id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col("received_at").isNull(), "received_at", "submission_id", "seq",
        F.struct(F.col("test_name").alias("name"), "res", "descr").alias("v")))).alias("found"))
    result = F.transform("found", lambda x: x.getField("v"))
    return ids.join(found, F.col("package_id") == F.col("__id"), "left").select(
        "package_id", F.coalesce(result, F.array().cast("array<struct<name: string, res: boolean, descr: string>>")).alias("result"))


# ---------------------------------------------------------------- summaries

def grading_summary_by_function(packages: DataFrame, executions: DataFrame) -> DataFrame:
    """Counts of the four outcomes per tested function name."""
    graded = grade_cases(explode_tests(packages), executions)
    d = F.col("descr")
    return graded.groupBy("function_name").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(d == PASS_TEXT).alias("n_pass"),
        F.count_if(d.startswith(MISMATCH_PREFIX)).alias("n_mismatch"),
        F.count_if(d.startswith(ERROR_PREFIX + SCRIPT_ERROR)).alias("n_script_error"),
        F.count_if(d.startswith(ERROR_PREFIX + MISSING_FUNCTION)).alias("n_missing_function"),
    )


def run_grading_summary_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading_summary_by_function(*read_tables(spark, data_dir, "test_packages", "test_executions"))


GRADING_SUMMARY_BY_FUNCTION_SQL = f"""
SELECT function_name, CAST(count(*) AS BIGINT) AS n_cases,
       CAST(count_if(descr = 'OK') AS BIGINT) AS n_pass,
       CAST(count_if(starts_with(descr, 'Expected: ')) AS BIGINT) AS n_mismatch,
       CAST(count_if(starts_with(descr, 'Error: ScriptException')) AS BIGINT) AS n_script_error,
       CAST(count_if(starts_with(descr, 'Error: NoSuchMethodException')) AS BIGINT) AS n_missing_function
FROM ({_VERDICTS_SQL}) GROUP BY function_name
"""


def flaky_tests(packages: DataFrame, executions: DataFrame) -> DataFrame:
    """Identical cases (package, function, name, arguments, expectation) with both verdicts."""
    graded = grade_cases(explode_tests(packages), executions)
    keys = ["package_id", "function_name", "test_name", "params", "expected"]
    groups = graded.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_runs"), F.count_if("res").alias("n_passed"))
    return groups.where((F.col("n_passed") > 0) & (F.col("n_passed") < F.col("n_runs")))


def run_flaky_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return flaky_tests(*read_tables(spark, data_dir, "test_packages", "test_executions"))


FLAKY_TESTS_SQL = f"""
SELECT package_id, function_name, test_name, params, expected, CAST(count(*) AS BIGINT) AS n_runs,
       CAST(count_if(res) AS BIGINT) AS n_passed
FROM ({_VERDICTS_SQL}) GROUP BY package_id, function_name, test_name, params, expected
HAVING count_if(res) > 0 AND count_if(NOT res) > 0
"""


def grading_turnaround(packages: DataFrame, executions: DataFrame) -> DataFrame:
    """Per submission with executions: cases run, last finish and milliseconds since submission."""
    per_sub = dedupe_executions(executions).groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_executed"), F.max("finished_at").alias("last_finished_at"))
    subs = packages.select("submission_id", F.col("packageId").alias("package_id"), "received_at")
    joined = subs.join(per_sub, "submission_id", "inner")
    micros = F.unix_micros("last_finished_at") - F.unix_micros("received_at")
    return joined.select("submission_id", "package_id", "received_at", "n_executed", "last_finished_at",
                         F.floor(micros / F.lit(1000)).cast("bigint").alias("turnaround_ms"))


def run_grading_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading_turnaround(*read_tables(spark, data_dir, "test_packages", "test_executions"))


GRADING_TURNAROUND_SQL = """
WITH e AS (
  SELECT submission_id, CAST(count(DISTINCT test_index) AS BIGINT) AS n_executed, max(finished_at) AS last_finished_at
  FROM test_executions GROUP BY submission_id
)
SELECT p.submission_id, p.packageId AS package_id, p.received_at, e.n_executed, e.last_finished_at,
       CAST(floor((epoch_us(e.last_finished_at) - epoch_us(p.received_at)) / 1000) AS BIGINT) AS turnaround_ms
FROM test_packages p JOIN e ON p.submission_id = e.submission_id
"""


# ---------------------------------------------------------------- latest status per package

STATUS_COLUMNS = ["package_id", "submission_id", "received_at", "n_cases", "n_passed", "all_passed",
                  "n_submissions"]


def submission_status(packages: DataFrame, executions: DataFrame) -> DataFrame:
    """One row per submission: its verdict counts, ready to merge into the status table."""
    verdicts = grade_packages(packages, executions)
    counts = verdicts.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_cases"), F.count_if("res").alias("n_passed"))
    subs = packages.select(F.col("packageId").alias("package_id"), "submission_id", "received_at")
    return subs.join(counts, "submission_id", "left").select(
        "package_id", "submission_id", "received_at",
        F.coalesce("n_cases", F.lit(0)).cast("bigint").alias("n_cases"),
        F.coalesce("n_passed", F.lit(0)).cast("bigint").alias("n_passed"),
        F.lit(1).cast("bigint").alias("n_submissions"))


def merge_latest_status(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge submission rows into the status table keyed by package id.

    New ids are inserted; an existing row is replaced only by a later submission
    (greater received_at, then greater submission_id); submission counts add up.
    The merge is associative and order-free, so any batching gives one result.
    """
    rows = incoming.select(*[c for c in STATUS_COLUMNS if c != "all_passed"])
    if current is not None:
        rows = current.select(*rows.columns).unionByName(rows)
    order = F.struct("received_at", "submission_id")
    latest = F.max_by(F.struct("submission_id", "received_at", "n_cases", "n_passed"), order)
    merged = rows.groupBy("package_id").agg(latest.alias("l"), F.sum("n_submissions").alias("n_submissions"))
    return merged.select(
        "package_id", "l.submission_id", "l.received_at", "l.n_cases", "l.n_passed",
        ((F.col("l.n_cases") > 0) & (F.col("l.n_passed") == F.col("l.n_cases"))).alias("all_passed"),
        F.col("n_submissions").cast("bigint").alias("n_submissions"))


def package_latest_status(packages: DataFrame, executions: DataFrame) -> DataFrame:
    """Status table built in one merge of every submission."""
    return merge_latest_status(None, submission_status(packages, executions))


PACKAGE_LATEST_STATUS_SQL = f"""
WITH v AS (SELECT submission_id, count(*) AS n, count_if(res) AS p FROM ({_VERDICTS_SQL}) GROUP BY submission_id),
s AS (
  SELECT t.packageId AS package_id, t.submission_id, t.received_at,
         CAST(coalesce(v.n, 0) AS BIGINT) AS n_cases, CAST(coalesce(v.p, 0) AS BIGINT) AS n_passed,
         row_number() OVER (PARTITION BY t.packageId ORDER BY t.received_at DESC, t.submission_id DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY t.packageId) AS BIGINT) AS n_submissions
  FROM test_packages t LEFT JOIN v ON t.submission_id = v.submission_id
)
SELECT package_id, submission_id, received_at, n_cases, n_passed, n_cases > 0 AND n_passed = n_cases AS all_passed,
       n_submissions
FROM s WHERE rn = 1
"""


def write_package_results(results: DataFrame, path: str) -> DataFrame:
    """Store the per-package documents as the table lookups are served from."""
    return materialize(results, path)


# ---------------------------------------------------------------- resubmissions

def package_resubmission_gaps(packages: DataFrame, executions: DataFrame) -> DataFrame:
    """Every submission with the previous submission of the same package id (by received_at, then
    submission_id): the time since it in whole milliseconds (rounded down) and whether the ordered list of
    pass/fail results changed.  A package's first submission has null previous fields.

    Results are summarised per submission first (bounded by one submission's cases);
    the previous submission is found with a balanced lag, so a package id that is
    resubmitted very often is not one task.
    """
    verdicts = grade_packages(packages, executions)
    signature = verdicts.groupBy("submission_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "res"))).alias("__r")).select(
        "submission_id", F.sha2(F.to_json(F.transform("__r", lambda x: x.getField("res"))), 256).alias("results"))
    subs = packages.select("submission_id", F.col("packageId").alias("package_id"), "received_at",
                           F.unix_micros("received_at").alias("__t"))
    keyed = subs.join(signature, "submission_id", "left").withColumn(
        "results", F.coalesce("results", F.sha2(F.lit("[]"), 256)))
    prev = previous_row(keyed, ["__t", "submission_id"], ["submission_id", "__t", "results"], group=["package_id"])
    return prev.select(
        "package_id", "submission_id", "received_at",
        F.col("prev_submission_id").alias("previous_submission_id"),
        F.floor((F.col("__t") - F.col("prev___t")) / F.lit(1000)).cast("bigint").alias("gap_ms"),
        F.when(F.col("prev_results").isNotNull(), F.col("results") != F.col("prev_results")).alias("results_changed"))


def run_package_resubmission_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return package_resubmission_gaps(*read_tables(spark, data_dir, "test_packages", "test_executions"))


PACKAGE_RESUBMISSION_GAPS_SQL = f"""
WITH v AS (
  SELECT submission_id, to_json(list(res ORDER BY seq))::VARCHAR AS r FROM ({_VERDICTS_SQL}) GROUP BY submission_id
), s AS (
  SELECT p.packageId AS package_id, p.submission_id, p.received_at, coalesce(v.r, '[]') AS r
  FROM test_packages p LEFT JOIN v ON p.submission_id = v.submission_id
), w AS (
  SELECT *, lag(submission_id) OVER o AS previous_submission_id, lag(received_at) OVER o AS prev_at,
         lag(r) OVER o AS prev_r
  FROM s WINDOW o AS (PARTITION BY package_id ORDER BY received_at, submission_id)
)
SELECT package_id, submission_id, received_at, previous_submission_id,
       CAST(floor((epoch_us(received_at) - epoch_us(prev_at)) / 1000) AS BIGINT) AS gap_ms,
       CASE WHEN prev_r IS NOT NULL THEN r <> prev_r END AS results_changed
FROM w
"""
