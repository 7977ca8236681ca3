"""Mine phrases of two to four words that occur together more often than their parts suggest.

The corpus is a weighted de Bruijn graph: its nodes are runs of three words, and an
edge of four words leads from its first three to its last three.  Only edges are
counted in the texts, with the shorter walks that are left where a piece of text ends.
A node occurs as often as edges leave it and walks end in it, and the same holds for
the shorter runs, so all their counts follow from the flow.  Where one edge leads into
a node and one leads out, and nothing begins or ends there, the edges are joined to a
path.

Edges that hold a rare run of words cannot be part of a phrase.  A first pass counts
words and pairs by their hashes, a second one the longer runs of frequent pairs, and
walks end before a rare run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.key_filter import PACKED, KeyFilter, build_filter, frequent_keys, pack_counts
from tessera.llm.text_arrays import LOWER, mix, slices, text_bytes, word_hashes
from tessera.operators.lookup import bounded_broadcast
from tessera.session import reliable_checkpoint

LONGEST = 4
#: These bytes end a piece of text; a space and a tab only part words.
ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
PARTS_WORDS = ENDS_PIECE | np.isin(np.arange(256), [0x20, 0x09])
UNKNOWN = "und"
#: Text that a task holds as words at a time; the arrays over it take some 50 times as much memory.
SLICE_BYTES = 2 << 20
#: Parts in which a language's best phrases are found before they are ranked together.
PARTS = 64


@cache
def _seed(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.sha1(lang.encode()).digest()[:8], "little"))


class _Words:
    """The words of some texts: where each lies, its piece of text, its language and a hash of both."""

    def __init__(self, part: pa.RecordBatch):
        data, offsets = text_bytes(part.column("text"))
        self.data = LOWER[data]
        inside = np.concatenate([[False], ~PARTS_WORDS[self.data], [False]])
        border = np.zeros(len(data) + 1, np.int64)
        np.add.at(border, offsets, 1)
        at_border = border > 0
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | at_border[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | at_border[1:])) + 1
        pieces = np.cumsum(border[:-1] + ENDS_PIECE[self.data])
        self.piece = pieces[self.starts]
        langs = part.column("lang").fill_null(UNKNOWN).dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        text = np.searchsorted(offsets, self.starts, "right") - 1
        self.lang = langs.indices.to_numpy(zero_copy_only=False)[text]
        seeds = np.array([_seed(name) for name in self.langs], np.uint64)
        self.hashes = mix(word_hashes(self.data, self.starts, self.ends) ^ seeds[self.lang])

    def pairs(self) -> np.ndarray:
        """A hash of each word and the next one."""
        return mix(self.hashes[:-1] * np.uint64(3) + self.hashes[1:])

    def followed(self) -> np.ndarray:
        """Whether the next word is in the same piece."""
        return self.piece[:-1] == self.piece[1:]

    def extend(self, short: KeyFilter, long: KeyFilter | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length up to ``LONGEST``, where runs of that many words begin that may be frequent, and their hashes."""
        goes_on = np.zeros(len(self.starts), bool)
        goes_on[:-1] = self.followed() & short.may_hold(self.pairs())
        on = np.flatnonzero(short.may_hold(self.hashes))
        keys = self.hashes[on]
        yield 1, on, keys
        for k in range(2, LONGEST + 1):
            further = goes_on[on + k - 2]
            on = on[further]
            keys = mix(keys[further] * np.uint64(5) + self.hashes[on + k - 1])
            if long is not None and k > 2:
                held = long.may_hold(keys)
                on, keys = on[held], keys[held]
            yield k, on, keys

    def runs(self, first: np.ndarray, length: np.ndarray) -> pa.StringArray:
        """The ``length`` words from each word in ``first`` on, with a space between them."""
        ends = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int64)
        held = self.data[~PARTS_WORDS[self.data]]
        texts = pa.Array.from_buffers(pa.large_string(), len(self.starts), [None, pa.py_buffer(ends), pa.py_buffer(held)]).cast(pa.string())
        offsets = np.concatenate([[0], np.cumsum(length)])
        places = np.repeat(first - offsets[:-1], length) + np.arange(offsets[-1])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), texts.take(pa.array(places))), " ")


def _count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            words = _Words(part)
            yield np.unique(np.concatenate([words.hashes, words.pairs()[words.followed()]]), return_counts=True)


def _count_long(batches: Iterator[pa.RecordBatch], short: KeyFilter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            found = [keys for k, _, keys in _Words(part).extend(short) if k > 2]
            yield np.unique(np.concatenate(found), return_counts=True)


def _walk(batches: Iterator[pa.RecordBatch], short: KeyFilter, long: KeyFilter) -> Iterator[pa.RecordBatch]:
    """From every word, the words as far as they may be frequent together, ``LONGEST`` at most, each such walk with its
    count; and the number of all words, as the count of null."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            words = _Words(part)
            length, key = np.ones(len(words.starts), np.int64), words.hashes.copy()
            for k, on, keys in words.extend(short, long):
                if k == 1:
                    begins = on
                length[on], key[on] = k, keys
            _, first, counts = np.unique(key[begins], return_index=True, return_counts=True)
            at = begins[first]
            totals = np.bincount(words.lang, minlength=len(words.langs))
            langs = pa.array(words.langs, pa.string())
            yield pa.RecordBatch.from_arrays([
                langs.take(pa.array(words.lang[at])), words.runs(at, length[at]), pa.array(counts, pa.int64())], ["lang", "words", "n"])
            yield pa.RecordBatch.from_arrays([
                langs, pa.nulls(len(langs), pa.string()), pa.array(totals, pa.int64())], ["lang", "words", "n"])


def count_walks(docs: DataFrame, min_count: int) -> DataFrame:
    """(lang, words, n): edges and shorter walks, parted by spaces, with their counts, and for null words the number of all words."""
    texts = docs.select("text", "lang")
    context = texts.sparkSession.sparkContext

    def keep(packed: DataFrame) -> Broadcast:
        return context.broadcast(build_filter(reliable_checkpoint(frequent_keys(packed, min_count).select("key"))))
    short = keep(texts.mapInArrow(lambda batches: pack_counts(_count_short(batches)), PACKED))
    long = keep(texts.mapInArrow(lambda batches: pack_counts(_count_long(batches, short.value)), PACKED))
    walks = texts.mapInArrow(lambda batches: _walk(batches, short.value, long.value), "lang string, words string, n long")
    return walks.groupBy("lang", "words").agg(F.sum("n").alias("n"))


def node_flow(walks: DataFrame) -> DataFrame:
    """(lang, words, n) of every run of one to four words: what leaves it and what ends in it."""
    size = F.size(F.split("words", " "))
    starts = F.transform(F.sequence(F.lit(1), size), lambda k: F.call_function("substring_index", "words", F.lit(" "), k))
    return walks.where("words is not null").select("lang", F.explode(starts).alias("words"), "n").groupBy("lang", "words").agg(
        F.sum("n").alias("n")).withColumn("words", F.split("words", " "))


def compact_paths(runs: DataFrame) -> DataFrame:
    """(lang, words, n): edges joined to paths wherever all that reaches a node comes by one edge and leaves by one.

    Every occurrence of a path's first edge runs through the whole path, so no path is
    longer than a piece of text.  Each round doubles how far an edge sees ahead.
    """
    edges = runs.where(F.size("words") == LONGEST)
    enter = edges.select("lang", F.slice("words", 2, LONGEST - 1).alias("node"), "n", F.col("words").alias("edge"))
    leave = edges.select("lang", F.slice("words", 1, LONGEST - 1).alias("node"), "n", F.col("words").alias("next"))
    nodes = runs.where(F.size("words") == LONGEST - 1).select("lang", F.col("words").alias("node"), "n")
    links = nodes.join(enter, ["lang", "node", "n"]).join(leave, ["lang", "node", "n"]).select("lang", "edge", "next")
    ahead = reliable_checkpoint(edges.select("lang", F.col("words").alias("edge"), "n").join(links, ["lang", "edge"], "left").select(
        "lang", "edge", "n", F.col("next"), F.when(F.col("next").isNotNull(), 1).otherwise(0).alias("steps")))
    while True:
        far = ahead.where("next is not null").select(
            "lang", F.col("edge").alias("next"), F.col("next").alias("far"), F.col("steps").alias("more"))
        ahead = reliable_checkpoint(ahead.join(far, ["lang", "next"], "left").select(
            "lang", "edge", "n", F.coalesce("far", "next").alias("next"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("far").isNotNull().alias("moved")))
        if not ahead.where("moved").limit(1).count():
            break
        ahead = ahead.drop("moved")
    parts = F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("at"), "edge")))
    joined = F.concat(F.get("parts", 0).edge, F.transform(F.slice("parts", 2, F.size("parts")), lambda p: F.element_at(p.edge, -1)))
    return ahead.groupBy("lang", "n", F.coalesce("next", "edge").alias("last")).agg(parts.alias("parts")).select(
        "lang", joined.alias("words"), "n")


def _best_cut(runs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add a phrase's lowest score over all cuts into two parts, with both parts' counts."""
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("first"),
                       F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    counts = bounded_broadcast(runs.where(F.size("words") < LONGEST))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(part), F.col("n").alias(count)), ["lang", part])
    # Numbers of 38 digits: the products may have more than 64 bits.
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    return cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "words", "a", "cut.l", "cut.r", "cut.score")


def _uncovered(runs: DataFrame, phrases: DataFrame, cover_percent: int) -> DataFrame:
    """The phrases that lie in no longer one which occurs nearly as often."""
    def inside(words: Column) -> Column:
        sizes = F.sequence(F.lit(2), F.size(words) - 1)
        return F.array_distinct(F.flatten(F.transform(sizes, lambda s: F.transform(
            F.sequence(F.lit(1), F.size(words) - s + 1), lambda at: F.slice(words, at, s)))))
    longer = runs.where(F.size("words") > 2).select("lang", F.explode(inside(F.col("words"))).alias("words"), "n").groupBy(
        "lang", "words").agg(F.max("n").alias("longer"))
    wide = "cast({} as decimal(20,0)) * {}"
    return phrases.join(longer, ["lang", "words"], "left").where(
        f"longer is null or {wide.format('longer', 100)} < {wide.format('n', cover_percent)}").drop("longer")


def collocations(docs: DataFrame, min_count: int = 30, cover_percent: int = 80, best: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``best`` phrases that occur ``min_count`` times or more.

    A-Z count as lower case, phrases end at punctuation and line ends, a null language is
    ``und`` and a null text empty.  A phrase is cut in two where that gives the lowest
    score, 2,000,000 times its count ``a`` over the sum of the parts' counts ``l`` and
    ``r``; ``n`` is the number of words in the language.  Phrases inside a longer one that
    has at least ``cover_percent`` of their count are left out.
    """
    walks = reliable_checkpoint(count_walks(docs, min_count))
    runs = reliable_checkpoint(node_flow(walks).where(F.col("n") >= min_count))
    # A node inside a path occurs as often as the edge around it, so it is covered.
    size = F.size("words")
    inner = compact_paths(runs).where(size > LONGEST).select("lang", F.explode(F.transform(
        F.sequence(F.lit(2), size - LONGEST + 1), lambda at: F.slice("words", at, LONGEST - 1))).alias("words")).distinct()
    phrases = runs.where(size > 1).join(inner, ["lang", "words"], "left_anti")
    scored = _best_cut(runs, _uncovered(runs, phrases, cover_percent)).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "l", "r", "score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    totals = bounded_broadcast(walks.where("words is null").select("lang", "n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 best phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
