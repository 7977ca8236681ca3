"""Grading as submissions arrive on a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import grading
from tessera.session import prepare_session, run_folder
from tessera.sources.tables import read_table, read_table_stream
from tessera.streaming.runner import COMPACT_EVERY, keyed_batch_writer, list_subfolders, read_output, run_until_caught_up

VERDICT_SCHEMA = "submission_id BIGINT, package_id STRING, seq INT, test_name STRING, res BOOLEAN, descr STRING"
STATUS_SCHEMA = ("package_id STRING, submission_id BIGINT, received_at TIMESTAMP, n_cases BIGINT, n_passed BIGINT, "
                 "all_passed BOOLEAN, n_submissions BIGINT")
#: Parts of the status table, by a hash of the package id.
STATUS_BUCKETS = 64


def _executions_of(batch: DataFrame, executions: DataFrame) -> DataFrame:
    """The executions of a micro-batch's submissions alone."""
    return executions.join(batch.select("submission_id").distinct(), "submission_id", "left_semi")


def start_grading_stream(spark: SparkSession, data_dir: str, results_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Add verdicts to the results folder until the input is caught up.

    Each micro-batch is a folder of its own, which a replay after a failure writes
    again with the same rows, so a restart neither loses nor repeats a verdict.
    """
    prepare_session(spark)
    packages = read_table_stream(spark, data_dir, "test_packages", max_files_per_trigger)
    executions = read_table(spark, data_dir, "test_executions")
    write = keyed_batch_writer(results_path)

    def grade(batch: DataFrame, batch_id: int) -> None:
        write(grading.grade_packages(batch, _executions_of(batch, executions)), batch_id)

    run_until_caught_up(packages.writeStream.foreachBatch(grade), checkpoint)


def run_grading_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "grading_stream")
    start_grading_stream(spark, data_dir, f"{out}/verdicts", f"{out}/checkpoint")
    return read_output(spark, f"{out}/verdicts", VERDICT_SCHEMA)


def _bucket(package_id: str) -> Column:
    return F.pmod(F.xxhash64(package_id), F.lit(STATUS_BUCKETS)).cast("int")


def _newest_buckets(spark: SparkSession, table_path: str, before: int | None = None) -> dict[int, str]:
    """The folder that holds each bucket's current rows, of versions older than ``before``."""
    found: dict[int, str] = {}
    for version in reversed(list_subfolders(spark, table_path)):
        number = int(version.split("=")[1])
        if before is not None and number >= before:
            continue
        for name in list_subfolders(spark, f"{table_path}/{version}", committed=False):
            found.setdefault(int(name.split("=")[1]), f"{table_path}/{version}/{name}")
        if _is_whole(number):
            break
    return found


def _is_whole(version: int) -> bool:
    """Whether a version holds all buckets, so that older ones are no longer read."""
    return (version + 1) % COMPACT_EVERY == 0


def merge_status(incoming: DataFrame, table_path: str, batch_id: int) -> None:
    """Merge the status of some submissions into the table: only buckets that hold their packages are written anew.

    The new rows go to a version of their own, merged from older versions alone, so a
    replayed batch writes the same rows again.
    """
    spark = incoming.sparkSession
    incoming = incoming.withColumn("bucket", _bucket("package_id")).persist()
    try:
        current = _newest_buckets(spark, table_path, batch_id)
        touched = {r[0] for r in incoming.select("bucket").distinct().collect()}
        read = [path for bucket, path in current.items() if bucket in touched or _is_whole(batch_id)]
        stored = spark.read.schema(STATUS_SCHEMA).parquet(*read) if read else None
        merged = grading.merge_latest_status(stored, incoming.drop("bucket")).withColumn("bucket", _bucket("package_id"))
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table_path}/version={batch_id:020d}")
    finally:
        incoming.unpersist()


def start_latest_status_stream(spark: SparkSession, data_dir: str, table_path: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Merge each micro-batch's submissions into a table with one row per package id."""
    prepare_session(spark)
    packages = read_table_stream(spark, data_dir, "test_packages", max_files_per_trigger)
    executions = read_table(spark, data_dir, "test_executions")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_status(grading.submission_status(batch, _executions_of(batch, executions)), table_path, batch_id)

    run_until_caught_up(packages.writeStream.foreachBatch(merge), checkpoint)


def read_status_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current row of every package."""
    paths = _newest_buckets(spark, table_path).values()
    return spark.read.schema(STATUS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STATUS_SCHEMA)


def run_latest_status_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "package_latest_status")
    start_latest_status_stream(spark, data_dir, f"{out}/status", f"{out}/checkpoint")
    return read_status_table(spark, f"{out}/status")
