"""Identify a document's languages as a mixture.

Each language is a table of byte n-gram frequencies learned from labelled text.  A
document's words are taken to come from several languages in unknown proportions,
which expectation-maximisation estimates from the words' likelihoods; of the nested
sets of its most likely languages, the one with the best penalised likelihood counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.text_arrays import segment_sums, slices, text_bytes

GRAM, TABLE_BITS = 4, 16
#: Letters and bytes of non-ASCII characters are kept; all else parts words.
_FOLD = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122)), np.arange(256), 32).astype(np.uint8)
UNKNOWN = "und"
FIELDS = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
          T.StructField("languages", T.ArrayType(T.StringType())), T.StructField("shares", T.ArrayType(T.DoubleType()))]


def _grams(data: np.ndarray) -> np.ndarray:
    """For each position, the table place of the n-gram that begins there, blanks standing in after the end."""
    padded = np.concatenate([_FOLD[data], np.full(GRAM - 1, 32, np.uint8)]).astype(np.uint32)
    code = padded[:len(data)].copy()
    for k in range(1, GRAM):
        code = code * np.uint32(0x01000193) + padded[k:len(data) + k]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            data, offsets = text_bytes(part.column("text"))
            grams, languages = _grams(data), part.column("lang").to_pylist()
            row_language = np.array(languages, object)
            for language in set(languages):
                rows = np.flatnonzero(row_language == language)
                own = np.concatenate([grams[offsets[r]:offsets[r + 1]] for r in rows])
                counts[language] = counts.get(language, 0) + np.bincount(own, minlength=1 << TABLE_BITS)
    for language, n in counts.items():
        places = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(places), pa.string()),
                                          "gram": pa.array(places, pa.int32()), "n": pa.array(n[places], pa.int64())})


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Names and log likelihoods, an n-gram to a row, from every row of (text, lang) that has both.

    The table that reaches Spark's driver has a fixed number of rows and one column per language.
    """
    rows = labelled.where("text is not null and lang is not null").select(F.lower("text").alias("text"), "lang")
    counted = rows.mapInArrow(_count_grams, "lang string, gram int, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toPandas()
    names = sorted(counted["lang"].unique())
    table = np.zeros((1 << TABLE_BITS, len(names)))
    for k, name in enumerate(names):
        own = counted[counted["lang"] == name]
        table[own["gram"], k] = own["n"]
    return names, np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table))).astype(np.float32)


def _word_likelihoods(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihood of each word by language, and where each text's words begin.

    Neighbouring n-grams share all but one of their letters, so a word's sum is divided by their length.
    """
    letters = _FOLD[data] != 32
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], letters[:-1]]) if len(data) else letters
    starts = np.flatnonzero(letters & (~before | edge[:-1]))
    words = np.empty((len(starts), table.shape[1]), np.float32)
    step = max(1, (1 << 17) // table.shape[1])
    grams = _grams(data)
    for a in range(0, len(starts), step):
        own = starts[a:a + step]
        end = starts[a + step] if a + step < len(starts) else len(data)
        values = table[grams[own[0]:end]]
        values[~letters[own[0]:end]] = 0
        words[a:a + step] = np.add.reduceat(values, own - own[0], axis=0)
    return words / GRAM, np.searchsorted(starts, offsets)


def _fit(words: np.ndarray, bounds: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log likelihood that they give."""
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    highest = words.max(axis=1, keepdims=True)
    likely = np.exp(words - highest)
    shares = (allowed / allowed.sum(axis=1, keepdims=True)).astype(np.float32)
    for _ in range(rounds):
        parts = likely * shares[text]
        parts /= np.maximum(parts.sum(axis=1, keepdims=True), 1e-30)
        shares = segment_sums(parts, bounds) / np.maximum(lengths, 1)[:, None]
    per_word = np.log(np.maximum((likely * shares[text]).sum(axis=1), 1e-30)) + highest[:, 0]
    return shares, segment_sums(per_word.astype(np.float64), bounds)


def mixtures(words: np.ndarray, bounds: np.ndarray, penalty: float, rounds: int = 10,
             least_share: float = 0.03) -> tuple[np.ndarray, np.ndarray]:
    """Shares of all languages in each text, and of the chosen set alone.

    The sets hold a text's one, two, three, ... languages with the largest shares; each
    further language must raise the log likelihood by ``penalty`` times the logarithm of
    the number of words.
    """
    whole, _ = _fit(words, bounds, np.ones((len(bounds) - 1, words.shape[1]), np.float32), rounds)
    rank = np.argsort(np.argsort(-whole, axis=1, kind="stable"), axis=1, kind="stable")
    lengths = np.diff(bounds)
    chosen = (rank == 0).astype(np.float32)
    top = np.repeat(whole.argmax(axis=1), lengths)
    best = segment_sums(words[np.arange(len(words)), top].astype(np.float64), bounds)
    open_rows = np.flatnonzero((lengths > 1) & ((whole >= least_share).sum(axis=1) > 1))
    for size in range(2, words.shape[1] + 1):
        open_rows = open_rows[(whole[open_rows] >= least_share).sum(axis=1) >= size]
        if not len(open_rows):
            break
        own = np.concatenate([np.arange(bounds[r], bounds[r + 1]) for r in open_rows])
        own_bounds = np.concatenate([[0], np.cumsum(lengths[open_rows])])
        shares, value = _fit(words[own], own_bounds, (rank[open_rows] < size).astype(np.float32), rounds)
        value -= penalty * (size - 1) * np.log(lengths[open_rows])
        better = value > best[open_rows]
        chosen[open_rows[better]], best[open_rows[better]] = shares[better], value[better]
    return whole, chosen


def predict_languages(docs: DataFrame, names: list[str], table: np.ndarray, penalty: float = 2.0,
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, then the main language, its share of the words, and the set of languages with shares.

    A text that is null, empty or without letters, and any text if nothing was learned, is
    ``und`` with score 0 and no languages.
    """
    schema = T.StructType([*[docs.schema[c] for c in keep], *FIELDS])
    most = max(1 << 16, (4 << 20) // max(1, len(names)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text", most):
                data, offsets = text_bytes(part.column("__text"))
                readable = part.column("__letters").to_numpy(zero_copy_only=False).astype(bool)
                out = [(UNKNOWN, 0.0, [], [])] * len(part)
                if names and readable.any():
                    words, bounds = _word_likelihoods(data, offsets, table)
                    if len(words):
                        whole, chosen = mixtures(words, bounds, penalty)
                    else:
                        whole = chosen = np.full((len(part), len(names)), 1 / len(names))
                    top = chosen.argmax(axis=1)
                    for r in np.flatnonzero(readable):
                        found = np.flatnonzero(chosen[r] > 0)
                        found = found[np.argsort(-chosen[r][found], kind="stable")]
                        out[r] = (names[top[r]], float(min(1.0, whole[r, top[r]])), [names[k] for k in found],
                                  [float(s) for s in chosen[r][found]])
                columns = [part.column(c) for c in keep] + [
                    pa.array([x[k] for x in out], kind) for k, kind in enumerate(
                        (pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64())))]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "lang_pred", "score", "languages", "shares"])

    text = docs.select(*keep, F.lower("text").alias("__text"), has_letter(F.col("text")).alias("__letters"))
    return text.mapInArrow(predict, schema)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from learning: one fold by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def run_language_mixtures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    names, table = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, names, table).withColumn("held_out", held_out(F.col("doc_id"))).select(
        "doc_id", "held_out", "lang_pred", "score", "languages", "shares")
