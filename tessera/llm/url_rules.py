"""Judge URLs by allow and block rules with a sort-merge range join.

A rule names a host, with all its subdomains, and the start of a path.  With the
host's labels reversed, everything that a rule covers under one host is one interval
of keys.  Intervals of the same host are nested or apart, so a sorted sweep over
their ends, holding a stack of the rules that are open, cuts the key range into
pieces that each have one innermost rule; a URL belongs to the piece it sorts into.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.lookup import bounded_broadcast
from tessera.session import reliable_checkpoint

#: URLs of one sweep.  A domain with more is dealt over several, each with all the rules of the domain.
SWEEP_URLS = 100_000
#: Above every character of a path, in the order in which Spark compares strings.
LAST = "\U0010ffff"


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def rule_pieces(rules: DataFrame) -> DataFrame:
    """(host, key, rule, verdict): from ``key`` on, up to the host's next piece, ``rule`` is the innermost.

    The sweep's stack is kept by depth: a rule that opens goes on top, and when one
    ends, the rule that was last opened at the depth below it is innermost again.
    """
    distinct = rules.where("host is not null and path is not null").groupBy("host", "path").agg(
        F.min("verdict").alias("verdict"))
    named = distinct.select(
        _reversed_host(F.col("host")).alias("host"), "path", F.struct(
            F.concat("host", "path").alias("rule"), "verdict").alias("found"))
    opens = named.select("host", F.col("path").alias("key"), F.lit(1).alias("step"), (-F.length("path")).alias("tie"), "found")
    ends = named.select("host", F.concat("path", F.lit(LAST)).alias("key"), F.lit(-1).alias("step"),
                        F.length("path").alias("tie"), F.lit(None).cast(named.schema["found"].dataType).alias("found"))
    sweep = Window.partitionBy("host").orderBy("key", "step", "tie").rowsBetween(Window.unboundedPreceding, 0)
    levels = opens.unionByName(ends).withColumn("depth", F.sum("step").over(sweep))
    on_top = Window.partitionBy("host", "depth").orderBy("key", "step", "tie").rowsBetween(Window.unboundedPreceding, 0)
    return levels.withColumn("found", F.when(F.col("depth") > 0, F.last("found", ignorenulls=True).over(on_top))).select(
        "host", "key", "step", "tie", "found")


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """(url, host, path, rule, verdict) for every distinct URL.

    ``rules`` holds (host, path, verdict).  The longest rule, host and path together,
    wins; of equally long ones, that of the longer host.  A URL without a rule, a null
    or malformed one included, gets ``default`` and a null rule.
    """
    seen = urls.select(F.col(url).alias("url")).distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    pieces = rule_pieces(rules)
    labels = F.split(F.col("host"), r"\.")
    # A rule may name the host itself or any domain above it: one key for each.
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(F.reverse(labels), 1, n), "."))
    keys = seen.where("host <> ''").select("url", F.explode(above).alias("host"), F.col("path").alias("key"))
    keys = keys.join(bounded_broadcast(pieces.select("host").distinct()), "host", "left_semi")
    # One row per domain that has both rules and URLs.
    sweeps = bounded_broadcast(reliable_checkpoint(keys.groupBy("host").agg(
        F.ceil(F.count(F.lit(1)) / SWEEP_URLS).cast("int").alias("sweeps"))))
    keys = keys.join(sweeps, "host").select(
        "host", "key", F.lit(2).alias("step"), F.lit(0).alias("tie"), F.lit(None).cast(pieces.schema["found"].dataType).alias("found"),
        "url", F.pmod(F.xxhash64("url"), F.col("sweeps")).cast("int").alias("sweep"))
    dealt = pieces.join(sweeps, "host").select(*pieces.columns, F.lit(None).cast("string").alias("url"), F.explode(
        F.sequence(F.lit(0), F.col("sweeps") - 1)).alias("sweep"))
    # A piece without a rule must hide the one before it, so pieces are told from URLs by a wrapper that is never null.
    order = Window.partitionBy("host", "sweep").orderBy("key", "step", "tie").rowsBetween(Window.unboundedPreceding, 0)
    swept = keys.unionByName(dealt).withColumn(
        "piece", F.last(F.when(F.col("step") < 2, F.struct("found")), ignorenulls=True).over(order))
    matches = swept.where("step = 2 and piece.found is not null").select("url", "host", "piece.found.*")
    best = matches.groupBy("url").agg(
        F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.length("host"))).alias("best"))
    return seen.join(best.withColumnRenamed("url", "b_url"), F.col("url") == F.col("b_url"), "left").select(
        "url", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page; repeated and null ids and URLs keep their rows."""
    judged = judge_urls(pages, rules, default).withColumnRenamed("url", "j_url")
    return pages.select("page_id", "url").join(judged, F.col("url").eqNullSafe(F.col("j_url")), "left").select(
        "page_id", "host", "path", "rule", "verdict")
