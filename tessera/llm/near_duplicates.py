"""Link near-duplicate documents by the Jaccard similarity of their word n-grams.

Texts that may be similar are gathered into groups by keys that similar texts share
almost surely.  A group is cut into tiles by set size, since sets of very different
size cannot be similar.  Within a tile, each set has a small bitmap; the bits in
which two bitmaps differ bound the sets' overlap from above, and only pairs that pass
have their sorted arrays intersected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.text_arrays import LOWER, mix, slices, text_bytes, word_hashes, word_spans
from tessera.operators.graph import connected_components
from tessera.session import reliable_checkpoint

#: Hashes joined to one key.  With more, fewer unlike texts meet, and more keys are needed.
KEY_ROWS = 4
#: Chance that two texts exactly at the threshold share no key.
MISS = 1e-11
BITMAP_BITS = 512
#: N-grams that one task holds at a time; larger tiles are compared in blocks.
TILE_GRAMS = 2_000_000


def gram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes in order, one text after the other, and where each begins.

    A text with fewer words has all of them as its one n-gram; one without words has none.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, bounds = word_spans(data, offsets)
    hashes = np.concatenate([word_hashes(data, starts, ends), np.zeros(words, np.uint64)])
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(bounds[1:], counts) - np.arange(len(text))
    factors = mix(np.arange(1, words + 1, dtype=np.uint64))
    grams = np.zeros(len(text), np.uint64)
    for k in range(words):
        grams += np.where(left > k, hashes[k:len(text) + k] * factors[k] + np.uint64(1), np.uint64(0))
    whole = (left >= words) | (np.arange(len(text)) == np.repeat(bounds[:-1], counts))
    grams, text = mix(grams[whole]), text[whole]
    begin = np.searchsorted(text, np.arange(len(counts) + 1))
    for a, b in zip(begin[:-1], begin[1:]):
        grams[a:b].sort()
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[fresh], np.searchsorted(text[fresh], np.arange(len(counts) + 1))


def key_count(percent: int) -> int:
    """Keys per text so that a pair at the threshold is missed with probability ``MISS`` at most."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** KEY_ROWS)) if percent < 100 else 1


def _summaries(batches: Iterator[pa.RecordBatch], words: int, keys: int) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, keys * KEY_ROWS + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)
    for batch in batches:
        for part in slices(batch, "text", 2 << 20):
            grams, bounds = gram_sets(part.column("text"), words)
            full = np.flatnonzero(np.diff(bounds))
            found = np.zeros((len(part), keys), np.uint64)
            total = np.zeros(len(part), np.uint64)
            if len(full):
                at = bounds[full]
                total[full] = np.add.reduceat(mix(grams), at)
                for k in range(keys):
                    key = np.full(len(full), k, np.uint64)
                    for f in factors[k * KEY_ROWS:(k + 1) * KEY_ROWS]:
                        key = mix(key + np.minimum.reduceat(grams * f, at))
                    found[full, k] = key
            n = np.diff(bounds)
            total = mix(total + n.astype(np.uint64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * keys, pa.int32()),
                                             pa.array(found.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row"), pa.array(n, pa.int64()), pa.array(total.view(np.int64)), lists],
                ["doc_id", "row", "n", "set", "keys"])


def _bitmaps(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, which of the bitmap's places hold an odd number of its members."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places = owner * BITMAP_BITS + (grams & np.uint64(BITMAP_BITS - 1)).astype(np.int64)
    odd = (np.bincount(places, minlength=(len(bounds) - 1) * BITMAP_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.uint64).reshape(len(bounds) - 1, BITMAP_BITS // 64)


def tile_links(grams: np.ndarray, bounds: np.ndarray, percent: int, may_link) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later ones that it links with.  Sets come in order of size.

    ``may_link(i, later)`` tells which of the later sets this tile answers for.
    """
    sizes = np.diff(bounds)
    bitmaps = _bitmaps(grams, bounds)
    member, ranks = np.unique(grams, return_inverse=True)
    marked = np.zeros(len(member), bool)
    for i in range(len(sizes) - 1):
        later = np.arange(i + 1, np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        later = later[may_link(i, later)]
        apart = np.bitwise_count(bitmaps[later] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        later = later[(100 + percent) * apart <= (100 - percent) * (sizes[later] + sizes[i])]
        if not len(later):
            continue
        own = ranks[bounds[i]:bounds[i + 1]]
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[ranks[bounds[j]:bounds[j + 1]]]) for j in later])
        marked[own] = False
        linked = later[100 * shared >= percent * (sizes[later] + sizes[i] - shared)]
        if len(linked):
            yield i, linked


def _find(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _link_tiles(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Links of all tiles in a group of rows: each linked set, another of its class, and how many rows it links with."""
    rows = table.to_pandas(types_mapper=None, strings_to_categorical=False)
    out: dict[str, list] = {"set": [], "root": [], "links": []}
    for _, tile in rows.groupby("tile", sort=False):
        tile = tile.drop_duplicates("set").sort_values(["n", "set"])
        if len(tile) < 2:
            continue
        grams, bounds = gram_sets(pa.array(tile["text"], pa.large_string()), words)
        newest, block, cross = (tile[c].to_numpy() for c in ("in_band", "block", "cross"))
        copies, names = tile["copies"].to_numpy(), tile["set"].to_numpy()

        def may_link(i, later):
            return newest[later] & ((block[later] != block[i]) | ~cross[i])

        parent, links = list(range(len(tile))), np.zeros(len(tile), np.int64)
        for i, linked in tile_links(grams, bounds, percent, may_link):
            links[i] += copies[linked].sum()
            links[linked] += copies[i]
            for j in linked.tolist():
                parent[_find(parent, j)] = _find(parent, i)
        for i in np.flatnonzero(links).tolist():
            out["set"].append(int(names[i]))
            out["root"].append(int(names[_find(parent, i)]))
            out["links"].append(int(links[i]))
    return pa.table(out, pa.schema({"set": pa.int64(), "root": pa.int64(), "links": pa.int64()}))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for every row of (doc_id, text).

    Two documents link when their sets of ``words``-word n-grams overlap in ``percent``
    of their union or more; A-Z count as lower case and white space parts words.  A
    component's id is the smallest document id that links lead to.  Documents without
    words, null texts included, stand alone under their own ids.  Equal texts link
    whatever their ids; rows that repeat an id count one by one.
    """
    keys = key_count(percent)
    row = F.xxhash64("doc_id", "text")
    sets = reliable_checkpoint(docs.select("doc_id", row.alias("row"), "text").mapInArrow(
        lambda batches: _summaries(batches, words, keys),
        T.StructType([docs.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in ("row", "n", "set")],
                      T.StructField("keys", T.ArrayType(T.LongType()))])))
    classes = reliable_checkpoint(sets.where("n > 0").groupBy("set").agg(
        F.min("doc_id").alias("first_id"), F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"),
        F.first("n").alias("n"), F.first("keys").alias("keys")))

    keyed = classes.select("set", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set").alias("lead"), F.max("set").alias("last")).where("lead < last")
    near = keyed.join(shared, "key").where("set <> lead").select("set", "lead").distinct()
    groups = connected_components(near, "set", "lead")

    band = F.floor(F.log(F.col("n")) / math.log(100 / min(percent, 99))).cast("int")
    members = classes.join(groups, F.col("set") == F.col("node")).select(
        "set", "row", "copies", "n", "component", band.alias("band"))
    banded = reliable_checkpoint(members.select("*", F.explode(F.array("band", F.col("band") + 1)).alias("tile_band")))
    tiles = banded.groupBy("component", "tile_band").agg(
        F.sum("n").alias("grams"), F.count(F.lit(1)).alias("sets"), F.max(F.col("band") == F.col("tile_band")).alias("own"))
    tiles = reliable_checkpoint(tiles.where("sets > 1 and own").select(
        "component", "tile_band", F.ceil(F.col("grams") / TILE_GRAMS).cast("int").alias("blocks"), "grams"))
    # Small tiles share tasks; a large one is compared block by block, every pair of blocks in a task of its own.
    tasks = math.ceil((tiles.where("blocks = 1").agg(F.sum("grams")).first()[0] or 0) / TILE_GRAMS) + 1
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    dealt = banded.join(tiles.drop("grams"), ["component", "tile_band"]).withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.xxhash64("component", "tile_band", F.least("block", "other"), F.greatest("block", "other"))
    work = F.when(F.col("blocks") > 1, tile).otherwise(F.pmod(tile, F.lit(tasks)))
    dealt = dealt.select("row", "set", "n", "copies", "block", (F.col("block") != F.col("other")).alias("cross"),
                         (F.col("band") == F.col("tile_band")).alias("in_band"), tile.alias("tile"), work.alias("work"))
    texts = docs.select(row.alias("row"), "text")
    links = reliable_checkpoint(texts.join(dealt, "row").groupBy("work").applyInArrow(
        lambda table: _link_tiles(table, words, percent), "set long, root long, links long"))

    joined = connected_components(links.where("set <> root"), "set", "root").withColumnRenamed("component", "joined")
    counts = links.groupBy(F.col("set").alias("l_set")).agg(F.sum("links").alias("links"))
    classed = classes.join(joined, F.col("set") == F.col("node"), "left").join(
        counts, F.col("set") == F.col("l_set"), "left").select(
        "set", "first_id", "copies", "links", F.coalesce("joined", "set").alias("joined"))
    firsts = classed.groupBy("joined").agg(F.min("first_id").alias("component_id"))
    by_set = classed.join(firsts, "joined").select(
        "set", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = sets.select("doc_id", "n", F.when(F.col("n") > 0, F.col("set")).alias("own_set"))
    return out.join(by_set, F.col("own_set") == F.col("set"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of documents whose three-word n-grams agree to nine tenths."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, words=3, percent=90)
