"""Order-independent document fingerprints that can be added to and subtracted from.

Each paragraph is hashed to a wide vector of zeros and ones, and a document's
fingerprint is the sum of its paragraphs' vectors and their number, every sum modulo
a power of two.  Adding or taking away a paragraph changes the fingerprint by that
paragraph's vector alone, equal collections of paragraphs have equal fingerprints,
and how far two fingerprints lie apart estimates how many paragraphs differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A piece of text with what ends it: a line break, punctuation before white space, or a sign that ends sentences or
#: clauses without white space in its script.
PARAGRAPH_END = r"(?<=[\n。！？｡．，、；：।॥؟۔؛،።၊။។])|(?<=[.,:;!?|%$&*#]\s)"
#: Pieces with more characters are cut further.
LONGEST = 128
#: Parts of a long piece's UTF-8 bytes.  Each ends with a character whose last byte is one of some, so that the same
#: text is cut alike wherever it stands, or after 128 bytes if there is none.
_ENDS = "".join(f"\\x{byte:02X}" for byte in range(256) if byte % 16 in (6, 7))
LONG_PARTS = rf"(?s).{{24,127}}?[{_ENDS}](?![\x80-\xBF])|.{{1,128}}(?![\x80-\xBF])"
#: Three counters of 21 bits share a number; the highest bit of each takes its carry and is cleared.
COUNTER_BITS, COUNTERS = 21, 3
ONES = sum(1 << COUNTER_BITS * k for k in range(COUNTERS))
SUM_BITS = COUNTER_BITS - 1
KEEP = ONES * ((1 << SUM_BITS) - 1)
MODULUS = 1 << SUM_BITS


def _vector(paragraph_hash: Column, shift: int) -> Column:
    """Bits ``shift``, ``shift + 21`` and ``shift + 42`` of the hash, one in each counter."""
    return F.shiftrightunsigned(paragraph_hash, shift).bitwiseAND(F.lit(ONES))


def _sum_hashes(hashes: Column) -> Column:
    def total(shift: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda held, h: (held + _vector(h, shift)).bitwiseAND(F.lit(KEEP)))
    return F.array(*[total(shift) for shift in range(COUNTER_BITS)], F.size(hashes).cast("long").bitwiseAND(F.lit(MODULUS - 1)))


def _cut_long(pieces: Column) -> Column:
    """The pieces, long ones replaced by their parts."""
    def is_long(piece):
        return F.length(piece) > LONGEST

    def parts(piece):
        # One character for each byte.
        return F.regexp_extract_all(F.decode(piece.cast("binary"), "ISO-8859-1"), F.lit(LONG_PARTS), 0)

    def cut(held):
        return F.when(F.exists(held, is_long), F.flatten(F.transform(
            held, lambda p: F.when(is_long(p), parts(p)).otherwise(F.array(p))))).otherwise(held)
    # As an array's only member, the list of pieces is computed once.
    return F.get(F.transform(F.array(pieces), cut), 0)


def paragraph_hashes(text: Column) -> Column:
    """One hash for each paragraph of the text, or part of a long one; a null or empty text has none."""
    pieces = F.array_remove(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), "")
    return F.transform(_cut_long(pieces), lambda p: F.xxhash64(p))


def fingerprint(hashes: Column) -> Column:
    """The fingerprint of a document from its paragraphs' hashes: packed sums, then their number."""
    return _sum_hashes(hashes)


def text_fingerprint(text: str) -> Column:
    """The fingerprint of a column of texts."""
    # As an array's only member, the list of hashes is computed once for all sums.
    return F.get(F.transform(F.array(paragraph_hashes(F.col(text))), fingerprint), 0)


def add(a: Column, b: Column) -> Column:
    """The fingerprint of both collections of paragraphs together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(KEEP)))


def subtract(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    borrow = ONES << SUM_BITS
    return F.zip_with(a, b, lambda x, y: ((x.bitwiseOR(F.lit(borrow)) - y)).bitwiseAND(F.lit(KEEP)))


def to_text(value: Column) -> Column:
    """A fingerprint in hexadecimal digits, 16 for each number."""
    return F.array_join(F.transform(value, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def _spread(sums: Column, count: Column) -> Column:
    """Mean square over the vector's places of (ones - zeros), which estimates the number of paragraphs."""
    def square(x, k):
        ones = F.shiftright(x, COUNTER_BITS * k).bitwiseAND(F.lit(MODULUS - 1))
        signed = ones * 2 - count
        # A difference of fingerprints is taken modulo the power: the nearest value is meant.
        nearest = F.pmod(signed + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2
        return (nearest * nearest).cast("double")
    total = F.aggregate(F.slice(sums, 1, COUNTER_BITS), F.lit(0.0),
                        lambda acc, x: acc + sum((square(x, k) for k in range(1, COUNTERS)), square(x, 0)))
    return total / (COUNTER_BITS * COUNTERS)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of paragraphs that two documents have in common, from their fingerprints alone: 0 to 1.

    Equal fingerprints give 1, two empty documents included; a document without
    paragraphs and one that has some give 0.
    """
    def size(x):
        return _spread(x, F.element_at(x, -1))
    apart = size(subtract(a, b))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(
        F.lit(1.0), 1 - apart / F.greatest(size(a) + size(b), F.lit(1.0)))))


def compare_versions(rows: DataFrame) -> DataFrame:
    """Tell how alike each text's fingerprint ``own`` is to that of the text ``edited`` and to the fingerprint ``other``.

    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next); null texts count as empty.
    """
    found = rows.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
                        "own", text_fingerprint("edited").alias("changed"), "other")
    return found.select("doc_id", "n_chars", "edited_sha256", to_text(F.col("own")).alias("fingerprint"),
                        to_text(F.col("changed")).alias("edited_fingerprint"),
                        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                        likeness(F.col("own"), F.col("other")).alias("near_next"))
