"""Score documents by their text and by the sites that they come from.

Text statistics are cut into classes, and how often good and bad labelled documents
fall into each gives every document a log-likelihood ratio.  Sites are judged by
their documents: a host's rate of good documents is drawn towards the rate of all
documents, and a section's towards its host's, the more so the fewer documents there
are.  How strongly is learned from how much the sites differ (empirical Bayes).  A
document is left out of the rates that it is judged by, so its text counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.lookup import bounded_broadcast
from tessera.session import reliable_checkpoint

CLASSES = 8


def text_statistics(text: Column) -> dict[str, Column]:
    """Shares between 0 and 1 that tell running text from lists, shouting, symbols and repetition."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"[\s]+")
    return {
        "symbols": (F.length(text) - F.length(F.translate(text, "#$%&*|!<>{}[]_=+~^\\", ""))) * 5 / size,
        "capitals": (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))) * 2 / size,
        "distinct": F.size(F.array_distinct(words)) / F.sqrt(F.size(words) * 100.0),
        "length": F.log10(size) / 6,
    }


def _class(share: Column) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(CLASSES - 1), F.floor(share * CLASSES))).cast("int")


def _logit(p: Column) -> Column:
    return F.log(p) - F.log(1 - p)


def _expected(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), log_odds))))


def _with_rates(rows: DataFrame, keys: list[str], prior: Column, name: str) -> DataFrame:
    """Add the rate of good documents among the others of a row's site, and the number of all of them.

    The rate is drawn to ``prior`` as by ``strength`` documents at that rate; a document
    that is alone in its site gets ``prior`` itself.

    The strength comes from the spread of the sites' rates: what exceeds the spread
    that chance would give is how much sites really differ.
    """
    sites = reliable_checkpoint(rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("good"), F.avg(prior).alias("prior")))
    off = F.col("good") / F.col("n") - F.col("prior")
    chance = F.col("prior") * (1 - F.col("prior"))
    row = sites.agg(F.sum(F.col("n") * off * off).alias("spread"), F.sum(chance).alias("chance"),
                    F.sum(F.col("n") * chance).alias("most")).first()
    share = min(1.0, max(1e-3, ((row["spread"] or 0.0) - (row["chance"] or 0.0)) / max(row["most"] or 0.0, 1e-9)))
    strength = 1 / share
    known = bounded_broadcast(sites.select(*[F.col(k).alias(f"s_{k}") for k in keys], F.col("n").alias(f"{name}_docs"), "good"))
    same = [rows[k].eqNullSafe(known[f"s_{k}"]) for k in keys]
    others = (F.col("good") - F.col("p") + strength * prior) / (F.col(f"{name}_docs") - 1 + strength)
    return rows.join(known, same, "left").withColumn(f"{name}_rate", others).drop("good", *[f"s_{k}" for k in keys])


def score_quality(docs: DataFrame, labels: DataFrame, host: str, section: str, least: float = 0.5) -> DataFrame:
    """(doc_id, host_docs, host_rate, section_docs, section_rate, quality, keep) for every document.

    ``labels`` holds (doc_id, quality), 1 for good; of several labels the lower counts.
    ``quality`` is the probability that a document is good, ``keep`` whether it reaches
    ``least``.  Null texts count as empty, null hosts and sections as sites of their own.
    Without labels of both kinds the texts give no evidence and quality is one half.
    """
    statistics = text_statistics(F.col("text"))
    rows = reliable_checkpoint(docs.select(
        "doc_id", F.col(host).alias("host"), F.col(section).alias("section"),
        *[_class(x).alias(name) for name, x in statistics.items()]))
    known = labels.where("quality is not null").groupBy(F.col("doc_id").alias("l_id")).agg(F.min("quality").alias("good"))
    cells = rows.join(known, F.col("doc_id") == F.col("l_id")).select("good", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(name).alias("class")) for name in statistics])).alias("cell"))
    # One row per statistic and class, whatever the number of documents.
    counts = cells.groupBy("cell.name", "cell.class").agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).collect()
    totals = {k: sum(r[k] for r in counts) / len(statistics) for k in ("good", "bad")}
    learned = totals["good"] > 0 and totals["bad"] > 0
    evidence = F.lit(0.0)
    for name in statistics if learned else ():
        ratio = F.lit(0.0)
        for r in (r for r in counts if r["name"] == name):
            value = F.log(F.lit((r["good"] + 0.5) / (totals["good"] + 1) * (totals["bad"] + 1) / (r["bad"] + 0.5)))
            ratio = F.when(F.col(name) == r["class"], value).otherwise(ratio)
        evidence = evidence + ratio
    everywhere = totals["good"] / (totals["good"] + totals["bad"]) if learned else 0.5
    scored = rows.select("doc_id", "host", "section", evidence.alias("evidence")).withColumn(
        "p", _expected(F.col("evidence") + _logit(F.lit(everywhere))))
    by_host = _with_rates(scored, ["host"], F.lit(everywhere), "host")
    by_section = _with_rates(by_host, ["host", "section"], F.col("host_rate"), "section")
    rate = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("section_rate")))
    quality = _expected(F.col("evidence") + _logit(rate))
    return by_section.select("doc_id", "host_docs", "host_rate", "section_docs", "section_rate",
                             quality.alias("quality"), (quality >= least).alias("keep"))


def run_site_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a source is a host, and its pages in one language are a section."""
    return score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         spark.read.parquet(f"{sf_dir}/labels.parquet"), host="source", section="lang")
