"""Find benchmark passages in documents with spaced seeds.

A seed hashes the words of a short window at the positions that its mask marks, so a
word changed at an ignored position still gives the same hash.  Documents and
benchmark items meet on equal hashes; the words around each meeting are then compared
one by one, and a passage counts if enough of them agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.lookup import bounded_broadcast
from tessera.session import reliable_checkpoint

#: A mask, and the fewest and most words of the items that it is for.  If 7 in 10 words of an item, or of 20 in a row,
#: are left as they were, some mask falls on equal words, whichever the changed ones are.  Masks with 3 marked words
#: would do for long items too, but common phrases would then meet far more often.
#: Shorter items must occur whole.
MASKS = (*[("1" * n, n, n) for n in range(1, 7)], ("111", 7, 11), ("1101", 7, 11), ("1011", 7, 11),
         ("1111", 12, None), ("11011", 12, None), ("110101", 12, None))
#: So few words are common in any text: an item of no more is found only as a whole document.
WHOLE_TEXT = 2
#: Characters of scripts that put no spaces between words.  The range before them is quicker to rule out.
UNSPACED = r"[\x{E00}-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"


def benchmark_words(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits; in scripts without spaces, each character with its marks."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    parted = F.when(lower.rlike(UNSPACED), F.regexp_replace(lower, rf"({UNSPACED}\p{{M}}*)", " $1 ")).otherwise(lower)
    return F.array_remove(F.split(parted, r"[^\p{L}\p{M}\p{N}]+"), "")


def _is_for(fewest: int, most: int | None) -> Column:
    return F.size("words").between(fewest, most or (1 << 31) - 1)


def _seeds(rows: DataFrame, masks: dict[str, Column]) -> DataFrame:
    """One row per window start and mask: the columns of ``rows`` without ``words``, ``at`` and ``seed``.

    A mask is used in the rows that meet its condition.
    """
    others = [c for c in rows.columns if c != "words"]
    starts = rows.where(F.size("words") > 0).select("*", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("at"))
    hashes = []
    for mask, used in masks.items():
        marked = [F.get("words", F.col("at") + i) for i, m in enumerate(mask) if m == "1"]
        fits = F.col("at") + len(mask) <= F.size("words")
        hashes.append(F.when(fits & used, F.xxhash64(F.lit(mask), *marked)))
    return starts.select(*others, "at", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def contaminated(docs: DataFrame, benchmark: DataFrame, masks: tuple[tuple[str, int, int | None], ...] = MASKS,
                 window: int = 20, min_agreement: float = 0.7) -> DataFrame:
    """(doc_id, item_id, agreement, doc_word, item_word): the best meeting of each document and benchmark item.

    Where both share a seed, the item's words are held against the document's at the same
    distance.  Of some ``window`` words in a row, or of all words of a shorter item, at
    least ``min_agreement`` must be equal; the first equal one is given.  Items of 3 to 6
    words must occur whole, and those of 1 or 2 be the whole document.  Texts without words,
    null texts included, meet nothing.  Repeated rows give one row, and a null id is kept as
    an id.
    """
    items = reliable_checkpoint(benchmark.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", benchmark_words(F.col("text")).alias("words")).distinct())
    # Documents are searched only for masks that some item uses.
    uses = items.agg(*[F.max(_is_for(fewest, most)) for _, fewest, most in masks]).first()
    masks = [m for m, used in zip(masks, uses) if used] or masks[:1]
    of_items: dict[str, Column] = {}
    for mask, fewest, most in masks:
        of_items[mask] = of_items.get(mask, F.lit(False)) | _is_for(fewest, most)
    index = _seeds(items.select("item", "words"), of_items).select("item", F.col("at").alias("item_at"), "seed")
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("document"), "text")
    words = rows.select("document", benchmark_words(F.col("text")).alias("words"))
    seeds = _seeds(words, {mask: F.lit(len(mask) > WHOLE_TEXT) | (F.size("words") == len(mask)) for mask in of_items})
    # Seeds at the same distance belong to one meeting.
    meetings = reliable_checkpoint(
        seeds.join(bounded_broadcast(index), "seed").groupBy("document", "item", (F.col("at") - F.col("item_at")).alias("ahead"))
        .agg(F.min("item_at").alias("first"), F.max("item_at").alias("last")))

    suspects = rows.join(meetings.select("document").distinct(), "document", "left_semi").dropDuplicates(
        ["document"]).select("document", "doc_id", benchmark_words(F.col("text")).alias("words"))
    wanted = bounded_broadcast(items.select("item", "item_id", F.col("words").alias("item_words")))
    near = F.sequence(F.greatest(F.lit(0), F.col("first") - window + 1),
                      F.least(F.size("item_words"), F.col("last") + window) - 1)
    equal = F.filter(near, lambda k: F.get("item_words", k) == F.get("words", F.col("ahead") + k))
    held = meetings.join(suspects, "document").join(wanted, "item").select(
        "doc_id", "item_id", "ahead", F.least(F.lit(window), F.size("item_words")).alias("of"), equal.alias("equal"))
    from_each = F.transform("equal", lambda k, i: F.struct(
        F.size(F.filter(F.slice("equal", i + 1, window), lambda other: other < k + window)).alias("n"), (-k).alias("item_word")))
    found = held.select("doc_id", "item_id", "ahead", "of", F.array_max(from_each).alias("most")).select(
        "doc_id", "item_id", (F.col("most.n") / F.col("of")).alias("agreement"),
        (-F.col("most.item_word")).alias("item_word"), (F.col("ahead") - F.col("most.item_word")).alias("doc_word"))
    best = F.max(F.struct("agreement", (-F.col("doc_word")).alias("at"), (-F.col("item_word")).alias("item_at"))).alias("best")
    return found.where(F.col("agreement") >= min_agreement).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.agreement", (-F.col("best.at")).alias("doc_word"),
        (-F.col("best.item_at")).alias("item_word"))


def run_benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage's item and how much of it agrees."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
