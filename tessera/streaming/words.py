"""Word frequencies kept current while text lines arrive on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.text import count_by_key, tokenize
from tessera.session import prepare_session, run_folder
from tessera.sources.tables import read_table_stream
from tessera.streaming.runner import keyed_batch_writer, latest_per_key, run_until_caught_up


def word_count_stream(lines_stream: DataFrame) -> DataFrame:
    """Running count per word; the per-word totals live in the query's state store."""
    return count_by_key(tokenize(lines_stream), "word")


def start_word_count_stream(lines_stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Update mode: each micro-batch writes the words whose totals changed, keyed by batch id."""
    writer = word_count_stream(lines_stream).writeStream.outputMode("update").foreachBatch(
        keyed_batch_writer(table_path, ["word"]))
    run_until_caught_up(writer, checkpoint)


def read_word_counts(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """Current totals: the latest written count of every word."""
    return latest_per_key(spark, table_path, ["word"], schema)


def run_word_count_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    prepare_session(spark)
    out = out_dir or run_folder(spark, "word_count_stream")
    lines = read_table_stream(spark, data_dir, "corpus_lines", max_files_per_trigger)
    start_word_count_stream(lines, f"{out}/counts", f"{out}/checkpoint")
    return read_word_counts(spark, f"{out}/counts", word_count_stream(lines).schema)
