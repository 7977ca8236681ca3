"""Remove every byte that lies in a passage which an earlier document already holds.

All strings of ``length`` bytes are compared, wherever they begin.  Each of them has a
key, the smallest hash of the 16 bytes at any place in it, so equal strings have equal
keys, and neighbouring strings mostly share theirs and travel together as one passage.
Only strings whose key is found in several documents are sent on, and only if their
largest hash goes with it in several documents too.  Where all passages of a key are
equal, as inside long repeats, a hash stands for their bytes.  The other passages of
equal keys meet in one shard, whose suffix array and common prefixes tell which
strings are equal; a string is covered if a document with a smaller id holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.key_filter import PACKED, KeyFilter, build_filter, differing_keys, frequent_keys, pack_counts, pack_values
from tessera.llm.suffix_array import permuted_common_prefixes, suffix_array
from tessera.llm.text_arrays import mix, slices, text_bytes, word_hashes
from tessera.session import reliable_checkpoint

HASHED = 16
SLICE_BYTES = SHARD_BYTES = 4 << 20
#: Strings of one key that travel together at most.
LONGEST_RUN = 256
#: A key found in more documents is split: each of its strings is then its own key.
HOT_DOCUMENTS = 200_000
_SPAN = np.int64(1 << 32)


def _eights(data: np.ndarray, length: int) -> np.ndarray:
    """The eight bytes from each place on as one number, zeros after the end."""
    return np.ndarray(len(data) + length, "<u8", np.concatenate([data, np.zeros(length + 8, np.uint8)]), strides=(1,))


def _hash_strings(eights: np.ndarray, at: np.ndarray | slice, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on."""
    found = mix(eights[at])
    for k in [*range(8, length - 7, 8), *([length - 8] if length % 8 else [])]:
        shifted = slice(at.start + k, at.stop + k) if isinstance(at, slice) else at + k
        found = mix(found * np.uint64(3) + eights[shifted])
    return found


def _over_windows(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of the ``width`` values from each place on."""
    seen = 1
    while 2 * seen <= width:
        values, seen = choose(values[:-seen], values[seen:]), 2 * seen
    return choose(values[:seen - width], values[width - seen:]) if seen < width else values


def _strings(data: np.ndarray, offsets: np.ndarray, length: int, hot: KeyFilter | None = None,
             shared: KeyFilter | None = None) -> tuple[np.ndarray, ...]:
    """For each place, and one after the last, whether a string that counts begins there; the strings' keys; and, given
    ``shared``, the hashes of their least and greatest hash together.

    Given ``shared``, only strings with these keys count.  Those with a key in ``hot`` each have a key of their own.
    """
    full = np.flatnonzero(np.diff(offsets))
    whole = np.ones(len(data) + 1, bool)
    whole[-1] = False
    tails = offsets[full + 1][:, None] - np.arange(1, length)
    whole[np.maximum(tails, offsets[full][:, None])] = False
    eights = _eights(data, length)
    hashes, width = _hash_strings(eights, slice(0, len(data) + length - HASHED), HASHED), length - HASHED + 1
    # The smallest hashes are small numbers; spread again, they fill a filter evenly.
    keys = mix(_over_windows(np.minimum, hashes, width))
    if shared is None:
        return whole, keys, keys
    whole[:-1] &= shared.may_hold(keys)
    if hot is not None:
        split = np.flatnonzero(whole[:-1] & hot.may_hold(keys))
        keys[split] = _hash_strings(eights, split, length)
    return whole, keys, mix(keys * np.uint64(3) + _over_windows(np.maximum, hashes, width))


def _passages(whole: np.ndarray, keys: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, end and key of all passages; those of one text overlap by ``length`` - 1 bytes."""
    opens = whole[:-1].copy()
    opens[1:] &= ~whole[:-2] | (keys[1:] != keys[:-1])
    closes = whole[:-1] & (~whole[1:] | np.append(keys[1:] != keys[:-1], True))
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    cuts = -(-(ends - starts) // LONGEST_RUN)
    number = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    starts, ends = np.repeat(starts, cuts) + number * LONGEST_RUN, np.repeat(ends, cuts)
    return starts, np.minimum(ends, starts + LONGEST_RUN) + length - 1, keys[starts]


def _count_keys(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of passages and the number of texts that hold each."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            data, offsets = text_bytes(part.column("text"))
            whole, keys, _ = _strings(data, offsets, length)
            starts, _, keys = _passages(whole, keys, length)
            text = np.searchsorted(offsets, starts, "right").astype(np.uint64)
            _, first = np.unique(mix(keys ^ mix(text)), return_index=True)
            yield np.unique(keys[first], return_counts=True)


def _find_values(batches: Iterator[pa.RecordBatch], length: int, *filters: KeyFilter | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of passages with a hash of the bytes, and pairs of least and greatest hash with the id of the document."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            data, offsets = text_bytes(part.column("text"))
            whole, keys, pairs = _strings(data, offsets, length, *filters)
            starts, ends, keys = _passages(whole, keys, length)
            yield keys, word_hashes(data, starts, ends)
            starts, _, pairs = _passages(whole, pairs, length)
            yield pairs, part.column("order").to_numpy().view(np.uint64)[np.searchsorted(offsets, starts, "right") - 1]


def _cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges' bytes one after the other, and the offsets at which they begin."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])], offsets


def _later(contents: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which passages an earlier document holds in full, and one passage of each content from its earliest document."""
    by_content = np.lexsort((order, contents))
    held = contents[by_content]
    opens = np.append(True, held[1:] != held[:-1])[:len(held)]
    first = by_content[opens]
    later = np.empty(len(order), bool)
    later[by_content] = order[by_content] > order[first][np.cumsum(opens) - 1]
    return later, first


def _find_passages(batches: Iterator[pa.RecordBatch], length: int, filters: tuple[KeyFilter | None, ...], differing: KeyFilter,
                   schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Passages that several documents may hold.

    Those whose key has no other content come without their bytes, with the hash of them as their key.  Of those that
    one slice holds in full more than once, the later ones are covered at once and have neither bytes nor order.
    """
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            data, offsets = text_bytes(part.column("text"))
            whole, keys, pairs = _strings(data, offsets, length, *filters)
            whole[:-1] &= differing.may_hold(pairs)
            starts, ends, keys = _passages(whole, keys, length)
            text = np.searchsorted(offsets, starts, "right") - 1
            order, document = (part.column(c).to_numpy()[text] for c in ("order", "document"))
            contents = word_hashes(data, starts, ends)
            later, _ = _later(contents, order)
            begin, end, unclear = starts - offsets[text], ends - offsets[text], differing.may_hold(keys)
            sent = ~later & unclear
            held, at = _cut_out(data, starts[sent], ends[sent])
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[sent].view(np.int64)), pa.array(order[sent]), pa.array(document[sent]),
                pa.array(begin[sent]), pa.nulls(len(at) - 1, pa.int64()),
                pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(held)]).cast(pa.binary()),
            ], schema=schema)
            clear = ~later & ~unclear
            yield pa.RecordBatch.from_arrays([
                pa.array(contents[clear].view(np.int64)), pa.array(order[clear]), pa.array(document[clear]),
                pa.array(begin[clear]), pa.array(end[clear]), pa.nulls(int(clear.sum()), pa.binary())], schema=schema)
            # Covered passages of a text that touch are one span.
            on = np.flatnonzero(later)
            begins = np.append(True, (text[on][1:] != text[on][:-1]) | (starts[on][1:] > ends[on][:-1]))[:len(on)]
            first, last = on[begins], on[np.append(begins[1:], True)[:len(on)]]
            none = pa.nulls(len(first), pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array(document[first]), none, pa.array(document[first]), pa.array(begin[first]),
                pa.array(end[last]), pa.nulls(len(first), pa.binary())], schema=schema)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key in tables of about ``SHARD_BYTES``, all rows of a key in one."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(b.nbytes for b in pending) >= SHARD_BYTES:
            table = pa.Table.from_batches(pending)
            keys = table.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
                pending = table.slice(cut).combine_chunks().to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _covered_strings(data: np.ndarray, offsets: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place, whether a whole string begins there that a passage of an earlier document holds too."""
    sorted_places = suffix_array(data, length)
    shared = permuted_common_prefixes(data, sorted_places, length)[sorted_places]
    passage = np.searchsorted(offsets, sorted_places, "right") - 1
    whole = sorted_places + length <= offsets[passage + 1]
    own = np.where(whole, order[passage], np.iinfo(np.int64).max)
    opens = np.flatnonzero(shared < length)
    earliest = np.repeat(np.minimum.reduceat(own, opens), np.diff(opens, append=len(own)))
    covered = np.zeros(len(data), bool)
    covered[sorted_places] = whole & (own > earliest)
    return covered


def _find_covered(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(document, span) for every part of a passage that is covered, a span being its start and end in one number."""
    for table in _shards(batches):
        short = table.column("passage").is_null()
        hashed, table = table.filter(short), table.filter(pc.invert(short))
        document, start, end, keys = (hashed.column(c).to_numpy() for c in ("document", "start", "end", "key"))
        covered = hashed.column("order").is_null().to_numpy().copy()
        equal = np.flatnonzero(~covered)
        covered[equal] = _later(keys[equal], hashed.column("order").drop_null().to_numpy())[0]
        yield pa.RecordBatch.from_arrays([pa.array(document[covered]), pa.array(
            start[covered] * _SPAN + end[covered])], ["document", "span"])
        if not len(table):
            continue
        document, start, keys, order = (table.column(c).to_numpy() for c in ("document", "start", "key", "order"))
        data, offsets = text_bytes(table.column("passage").combine_chunks())
        contents = word_hashes(data, offsets[:-1], offsets[1:])
        later, first = _later(contents, order)
        sizes = np.diff(offsets)
        yield pa.RecordBatch.from_arrays([pa.array(document[later]), pa.array(start[later] * _SPAN + start[later] + sizes[later])],
                                         ["document", "span"])
        # What is left can only be covered by passages of the same key with other contents.
        _, group, contents_of_key = np.unique(keys[first], return_inverse=True, return_counts=True)
        mixed = np.sort(first[contents_of_key[group] > 1])
        if not len(mixed):
            continue
        held, at = _cut_out(data, offsets[mixed], offsets[mixed + 1])
        covered = _covered_strings(held, at, order[mixed], length)
        opens = np.flatnonzero(covered & ~np.append(False, covered[:-1]))
        closes = np.flatnonzero(covered & ~np.append(covered[1:], False)) + length
        passage = np.searchsorted(at, opens, "right") - 1
        # Passages of equal content from the earliest document share the verdict: a document may hold one twice.
        equal = np.flatnonzero(~later)
        equal = equal[np.argsort(contents[equal], kind="stable")]
        left = np.searchsorted(contents[equal], contents[mixed[passage]], "left")
        times = np.searchsorted(contents[equal], contents[mixed[passage]], "right") - left
        owner = equal[np.repeat(left, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
        begin, end = (np.repeat(x - at[passage], times) for x in (opens, closes))
        yield pa.RecordBatch.from_arrays([pa.array(document[owner]), pa.array((start[owner] + begin) * _SPAN + start[owner] + end)],
                                         ["document", "span"])


def _document() -> Column:
    return F.xxhash64("doc_id", "text")


def possible_repeats(docs: DataFrame, length: int = 50, hot_documents: int = HOT_DOCUMENTS) -> DataFrame:
    """Passages that several documents may hold, with their bytes only where a hash cannot tell whether they do."""
    context = docs.sparkSession.sparkContext
    keys = reliable_checkpoint(frequent_keys(docs.select("text").mapInArrow(lambda batches: pack_counts(_count_keys(batches, length)), PACKED), 2))
    shared = context.broadcast(build_filter(keys))
    crowded = keys.where(F.col("n") > hot_documents)
    hot = context.broadcast(build_filter(crowded) if crowded.limit(1).count() else None)
    fields = "key long, order long, document long, start long, end long, passage binary"
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(fields))
    # A null id comes before all others.
    rows = docs.select("text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("order"), _document().alias("document"))
    values = rows.select("text", "order").mapInArrow(lambda batches: pack_values(_find_values(batches, length, hot.value, shared.value)), PACKED)
    differing = context.broadcast(build_filter(reliable_checkpoint(differing_keys(values))))
    return rows.mapInArrow(lambda batches: _find_passages(
        batches, length, (hot.value, shared.value), differing.value, schema), fields)


def repeated_spans(docs: DataFrame, length: int = 50, hot_documents: int = HOT_DOCUMENTS) -> DataFrame:
    """(document, span): byte ranges of texts that hold only strings of ``length`` bytes which also begin in a document
    with a smaller id.  Ranges may overlap; ``document`` is the hash of id and text."""
    return possible_repeats(docs, length, hot_documents).repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _find_covered(batches, length), "document long, span long")


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bytes in compressed form, and their number."""
    codec = pa.Codec("zstd")
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            data, offsets = text_bytes(part.column("text"))
            packed = [codec.compress(data[a:b], asbytes=True) if b > a else b"" for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("document"), pa.array(np.diff(offsets)),
                                              pa.array(packed, pa.binary())], ["doc_id", "document", "size", "packed"])


def _decompress(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with about ``SLICE_BYTES`` of text, their texts' bytes and offsets."""
    codec, offsets = pa.Codec("zstd"), np.concatenate([[0], np.cumsum(batch.column("size").to_numpy())])
    number = offsets[:-1] // SLICE_BYTES
    opens = np.flatnonzero(np.append(True, number[1:] != number[:-1])[:len(batch)])
    for a, b in zip(opens, np.append(opens[1:], len(batch))):
        part = batch.slice(a, b - a)
        texts = [codec.decompress(held, size, asbytes=True) if size else b""
                 for held, size in zip(part.column("packed").to_pylist(), part.column("size").to_pylist())]
        yield part, np.frombuffer(b"".join(texts), np.uint8), offsets[a:b + 1] - offsets[a]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in _decompress(batch):
            spans = part.column("spans")
            found, text = spans.flatten().to_numpy(), np.repeat(np.arange(len(part)), spans.value_lengths().fill_null(0).to_numpy())
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, offsets[text] + found // _SPAN, 1)
            np.add.at(depth, offsets[text] + found % _SPAN, -1)
            gone = np.cumsum(depth)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            opens[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
            removed, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
            kept = pa.Array.from_buffers(pa.large_binary(), len(part), [
                None, pa.py_buffer((offsets - removed).astype(np.int64)), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(runs)),
                kept.cast(pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 50, hot_documents: int = HOT_DOCUMENTS) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row, ``kept`` being the UTF-8 bytes that are left.

    A null text is empty.  Documents with equal ids are not earlier than one another, a
    null id is earlier than all others, and a passage that only one document repeats stays.
    """
    spans = repeated_spans(docs, length, hot_documents).groupBy("document").agg(F.collect_list("span").alias("spans"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", _document().alias("document")).mapInArrow(
        _compress, f"doc_id {id_type}, document long, size long, packed binary")
    return texts.join(spans, "document", "left").select("doc_id", "size", "packed", "spans").mapInArrow(
        _remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def run_passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all passages of 50 bytes or more that an earlier document holds; a digest of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, length=50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
