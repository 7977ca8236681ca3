"""Store documents as token ids in compressed, checksummed blocks, and read them back.

A store is a Parquet folder in ascending order of document ids.  A row holds whole
documents: their ids and lengths, and their tokens in blocks of the range coder.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.range_coder import BLOCK_TOKENS, LANES, decode_blocks, encode_blocks
from tessera.llm.text_arrays import slices, text_bytes, word_hashes, word_spans
from tessera.operators.lookup import bounded_broadcast
from tessera.session import run_folder

#: Distinct words whose tokens a worker remembers before it starts anew; about 30 bytes each.
REMEMBERED_WORDS = 4_000_000
_IS_MARK = np.isin(np.arange(256), list(string.punctuation.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class _Vocabulary:
    """Tokens of the words met so far: sorted hashes, and where each word's tokens lie in the pool."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.pool = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes that are not known yet."""
        if not len(self.hashes):
            return np.arange(len(hashes))
        return np.flatnonzero(self.hashes.take(np.searchsorted(self.hashes, hashes), mode="clip") != hashes)

    def word_tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``tokens``, but for many short words, which cost less as parts of one text."""
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = found.ids
        return np.fromiter(ids, np.uint32, len(ids)), np.bincount(np.fromiter(found.word_ids, np.int64, len(ids)), minlength=len(words))

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = self.word_tokens(words)
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, len(self.pool) + np.cumsum(sizes) - sizes)
        self.sizes, self.hashes = np.insert(self.sizes, at, sizes), np.insert(self.hashes, at, hashes)
        self.pool = np.concatenate([self.pool, ids])


_vocabulary = cache(_Vocabulary)


def _without_marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                   bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with a mark after their last letter cut off as a word of its own, so that "end." and "end," are both "end"."""
    cut = np.flatnonzero(_IS_MARK[data[ends - 1]] & _IS_LETTER[data[ends - 2]] & (ends - starts > 1))
    marks = ends[cut] - 1
    return np.insert(starts, cut + 1, marks), np.insert(ends, cut, marks), bounds + np.searchsorted(cut, bounds)


def tokenize(texts: pa.Array, definition: str, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts, one after the other, and how many each text has.

    ``by_word`` is for tokenizers that treat every word between white space alone, and a
    punctuation mark that ends a word after a letter too: each distinct word or mark is
    then tokenized once.
    """
    known = _vocabulary(definition)
    if not by_word:
        return known.tokens([t or "" for t in texts.to_pylist()])
    data, offsets = text_bytes(texts)
    starts, ends, bounds = _without_marks(data, *word_spans(data, offsets))
    found = pa.array(word_hashes(data, starts, ends)).dictionary_encode()
    word, hashes = found.indices.to_numpy(), found.dictionary.to_numpy()
    # Words are numbered as they first appear, so each number's first place is where the highest so far rises.
    first = np.flatnonzero(np.diff(np.maximum.accumulate(word), prepend=-1))
    order = np.argsort(hashes)
    hashes, first = hashes[order], first[order]
    if len(known.hashes) > REMEMBERED_WORDS:
        known.forget()
    new = known.missing(hashes)
    if len(new):
        raw = data.tobytes()
        spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
        known.learn(hashes[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
    place = np.empty(len(order), np.int64)
    place[order] = np.searchsorted(known.hashes, hashes)
    length = known.sizes[place][word]
    end = np.concatenate([[0], np.cumsum(length)])
    ids = known.pool[np.repeat(known.starts[place][word] - end[:-1], length) + np.arange(end[-1])]
    return ids, end[bounds[1:]] - end[bounds[:-1]]


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(counts), end_id)


def _encode(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, by_word: bool,
            schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    names, lengths, tokens, frame = [], [], [], 0

    def row():
        order, blocks = encode_blocks(np.concatenate(tokens))
        return pa.RecordBatch.from_pylist([{
            "part": TaskContext.get().partitionId(), "frame": frame, "doc_ids": names, "lengths": lengths,
            "tokens": sum(lengths), "order": order, "blocks": blocks}], schema)

    for batch in batches:
        for part in slices(batch, "text", 8 << 20):
            ids, counts = tokenize(part.column("text"), definition, by_word)
            if lengths and sum(lengths) + len(ids) + len(counts) > BLOCK_TOKENS * LANES:
                yield row()
                names, lengths, tokens, frame = [], [], [], frame + 1
            tokens.append(_with_end(ids, counts, end_id))
            names += part.column("doc_id").to_pylist()
            lengths += (counts + 1).tolist()
    if lengths:
        yield row()


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False) -> None:
    """Tokenize (doc_id, text), end each document with ``end_id``, and write the store ``path``.

    Null and empty texts are their end token alone.  Null ids come first; rows that repeat
    an id are documents of their own, in no promised order among themselves.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("frame", T.IntegerType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
        T.StructField("lengths", T.ArrayType(T.IntegerType())), T.StructField("tokens", T.LongType()),
        T.StructField("order", T.BinaryType()), T.StructField("blocks", T.ArrayType(T.BinaryType()))])
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: _encode(batches, definition, end_id, by_word, arrow), schema).write.parquet(path)


def _decode(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1)
            ids = decode_blocks(row.column("order")[0].as_py(), row.column("blocks")[0].as_py())
            lengths = row.column("lengths").flatten().to_numpy()
            ends = np.cumsum(lengths, dtype=np.int64)
            starts = ends - lengths + row.column("before")[0].as_py()
            data = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
                None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int64)), pa.py_buffer(ids)])
            for a in range(0, len(lengths), 1000):
                part = slice(a, a + 1000)
                yield pa.RecordBatch.from_arrays([
                    row.column("doc_ids").flatten()[part], pa.array(starts[part], pa.int64()),
                    pa.array(lengths[part], pa.int64()), data[part].cast(pa.binary())], schema=schema)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in a store.

    ``start`` counts the tokens before the document, ``ids`` holds its ids as little-endian
    32-bit numbers.  A damaged block is an error.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    stored = spark.read.parquet(path)
    before = Window.orderBy("part", "frame").rowsBetween(Window.unboundedPreceding, -1)
    # One short row for every few million tokens.
    places = stored.select("part", "frame", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    schema = T.StructType([
        T.StructField("doc_id", stored.schema["doc_ids"].dataType.elementType), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    arrow = to_arrow_schema(schema)
    return stored.join(bounded_broadcast(places), ["part", "frame"]).select(
        "doc_ids", "lengths", "order", "blocks", "before").mapInArrow(lambda batches: _decode(batches, arrow), schema)


def store_and_read(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents to a new store in the session's shared folder and return (doc_id, start, n_tokens,
    ids_crc32) as read back from it."""
    spark = docs.sparkSession
    path = run_folder(spark, "tokens")
    write_tokens(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                 end_id=2, by_word=True)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize and store all documents, and read them back."""
    return store_and_read(spark.read.parquet(f"{sf_dir}/documents.parquet"))
