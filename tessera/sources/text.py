"""Plain-text folders read as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().toString().rstrip("/")


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line (column ``text``); a line ends at \\n, \\r\\n or a lone \\r."""
    return spark.read.text(path).withColumnRenamed("value", "text")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` (recursively) as (file_name, text) rows, one per line.

    ``file_name`` is the file's path relative to ``folder``.  No row stands for the
    newline that ends a file.
    """
    root = _qualified(spark, folder) + "/"
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    path = F.col("_metadata.file_path")
    # Hadoop and the file listing may spell the same local folder file:/ or file:///.
    norm = F.regexp_replace(path, "^file:/+", "file:/")
    prefix = F.regexp_replace(F.lit(root), "^file:/+", "file:/")
    relative = F.when(norm.startswith(prefix), F.substring(norm, F.length(prefix) + 1, 1 << 30)).otherwise(path)
    # The metadata path is a URI: undo its percent-escapes, keeping any literal "+".
    name = F.url_decode(F.regexp_replace(relative, r"\+", "%2B"))
    return lines.select(name.alias("file_name"), F.col("value").alias("text"))
