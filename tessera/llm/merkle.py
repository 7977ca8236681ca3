"""A manifest that proves which documents a dataset holds: a Merkle tree over every source, and one over the sources.

Every run of three neighbouring nodes is named by the hash of their names, up to a
single root.  The manifest stores records from a digest to the nodes several levels
below it, so it is addressed by content alone.  A proof for a document is found by
descending from the root: at every record the digits of the document's rank choose
the child to follow, and the nodes beside the path are kept.  Whoever knows the root
can hash a document upwards along these nodes and see whether it is the one that was
listed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.lookup import bounded_broadcast
from tessera.session import reliable_checkpoint, run_folder

RUN = 3
#: Levels between a record's digest and its children, so a record has up to 729 of them.
LEVELS = 6
WIDTH = RUN ** LEVELS
#: Stands for the node itself among its neighbours in a proof's step.
SELF = "*"


def value_digest(*values: Column) -> Column:
    """Hash of the values, each as its UTF-8 length, a colon and its text; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def with_ranks(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``rank`` (from 0) of each row in its group and the group's ``size``; nulls come first, equal rows in any order.

    Rows are range-partitioned, so a large group is spread over many tasks and only
    counts per partition are summed in order.
    """
    placed = reliable_checkpoint(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    every = Window.partitionBy("g")
    parts = placed.groupBy(F.col(group).alias("g"), F.col("part").alias("p")).agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    shifts = parts.select("g", "p", (F.sum("n").over(every.orderBy("p")) - F.col("n") - F.col("first")).alias("shift"),
                          F.sum("n").over(every).alias("size"))
    return placed.join(bounded_broadcast(shifts), F.col(group).eqNullSafe(F.col("g")) & (F.col("part") == F.col("p"))).withColumn(
        "rank", F.col("row") + F.col("shift")).drop("part", "row", "g", "p", "shift")


def _height(size: Column) -> Column:
    """Levels above ``size`` leaves until a single node is left."""
    return reduce(lambda a, b: a + b, [(size > F.lit(RUN ** k)).cast("int") for k in range(39)])


def _all_levels(children: Column, levels: Column) -> Column:
    """The children, and above them the nodes of each level up to the record's own digest."""
    def parents(nodes):
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(RUN))
        return F.transform(starts, lambda s: F.sha2(F.array_join(F.slice(nodes, s, RUN), ""), 256))
    steps = F.when(levels > 0, F.sequence(F.lit(1), levels)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.array(children), lambda held, _: F.concat(held, F.array(parents(F.element_at(held, -1)))))


def _steps(nodes: Column, place: Column) -> Column:
    """For each level below the top, the run that the node at ``place`` belongs to, itself as ``SELF``."""
    def step(level, depth):
        at = F.floor(place / F.pow(F.lit(RUN), depth)).cast("int")
        within = at % RUN
        return F.concat(F.array_join(F.slice(level, at - within + 1, within), ""), F.lit(SELF),
                        F.array_join(F.slice(level, at + 2, F.lit(RUN - 1) - within), ""))
    return F.transform(F.slice(nodes, 1, F.size(nodes) - 1), step)


def _grow(nodes: DataFrame, path: str) -> DataFrame:
    """Write the records of all trees over (tree, height, rank, digest) into ``path``; returns (tree, digest) of their tops."""
    height, tops = F.col("height"), []
    tallest = nodes.agg(F.max(height)).first()[0] or 0
    for base in range(0, max(tallest, 1), LEVELS):
        children = F.array_sort(F.collect_list(F.struct("rank", "digest")))
        records = nodes.groupBy("tree", "height", F.expr(f"rank div {WIDTH}").alias("at")).agg(children.digest.alias("children"))
        levels = F.least(height - base, F.lit(LEVELS))
        records.select("tree", "height", F.col("at").alias("rank"), levels.alias("levels"), "children", F.element_at(
            F.element_at(_all_levels(F.col("children"), levels), -1), 1).alias("digest")).write.parquet(f"{path}/base={base}")
        grown = nodes.sparkSession.read.parquet(f"{path}/base={base}").select("tree", "height", "rank", "digest")
        tops.append(grown.where(height <= base + LEVELS).select("tree", "digest"))
        nodes = grown.where(height > base + LEVELS)
    return reduce(DataFrame.unionByName, tops)


def write_manifest(leaves: DataFrame, path: str) -> None:
    """Write the manifest of (source, size, rank, leaf), as ``with_ranks`` numbers them, into the new folder ``path``.

    A null source is a source of its own and comes first.  Without leaves there is no root.
    """
    spark = leaves.sparkSession
    sources = leaves.select("source", "size").distinct().withColumn("every", F.lit(0))
    places = reliable_checkpoint(with_ranks(sources.withColumnRenamed("size", "leaves"), "every", ["source"]).select(
        F.col("source").alias("s"), F.col("rank").alias("tree"), _height(F.col("leaves")).alias("height"),
        _height(F.col("size")).alias("top_height")))
    nodes = leaves.join(bounded_broadcast(places), F.col("source").eqNullSafe(F.col("s"))).select(
        "tree", "height", "rank", F.col("leaf").alias("digest"))
    subroots = _grow(nodes, f"{path}/documents")
    subroots.join(places, "tree").select(
        F.col("s").alias("source"), "tree", "height", "top_height", F.col("digest").alias("subroot")).write.parquet(f"{path}/sources")
    listed = spark.read.parquet(f"{path}/sources")
    _grow(listed.select(F.lit(0).cast("long").alias("tree"), F.col("top_height").alias("height"), F.col("tree").alias("rank"),
                        F.col("subroot").alias("digest")), f"{path}/roots").select(F.col("digest").alias("root")).write.parquet(f"{path}/root")


def _descend(records: DataFrame, tops: DataFrame, asked: DataFrame) -> DataFrame:
    """From the tops (tree, digest, above) down to every node in ``asked`` (tree, height, rank, request).

    Returns (tree, request, digest, steps): the node found, and the runs beside the way
    from it up to the root.  Requests meet in the records that they share, so each
    record is opened once and no task gets all requests.
    """
    height = F.col("height")
    tallest = asked.agg(F.max(height)).first()[0] or 0
    wanted = []
    for base in range(0, max(tallest, 1), LEVELS):
        grouped = asked.groupBy("tree", "height", F.expr(f"rank div {WIDTH}").alias("at")).agg(
            F.collect_list(F.struct((F.col("rank") % WIDTH).cast("int").alias("place"), "rank", "request")).alias("asked"))
        wanted.append(grouped)
        asked = grouped.where(height > base + LEVELS).select(
            "tree", "height", F.col("at").alias("rank"), F.lit(None).cast("int").alias("request"))
    reached = None
    for base in reversed(range(0, max(tallest, 1), LEVELS)):
        here = wanted[base // LEVELS].withColumn("levels", F.least(height - base, F.lit(LEVELS)))
        ways = tops.select("tree", F.lit(0).cast("long").alias("at"), "digest", "above")
        starts = here.where(height <= base + LEVELS).join(ways, ["tree", "at"])
        if reached is not None:
            follow = reached.select("tree", F.col("rank").alias("at"), "digest", F.col("steps").alias("above"))
            starts = starts.unionByName(here.where(height > base + LEVELS).join(follow, ["tree", "at"]))
        def found(nodes):
            return F.transform("asked", lambda a: F.struct(
                a.rank.alias("rank"), a.request.alias("request"), F.get("children", a.place).alias("digest"),
                F.concat(_steps(nodes, a.place), F.col("above")).alias("steps")))
        # As an array's only member, a record's levels are hashed once for all its requests.
        levels = F.array(_all_levels(F.col("children"), F.col("levels")))
        reached = starts.join(records, ["digest", "levels"]).select(
            "tree", F.explode(F.flatten(F.transform(levels, found))).alias("found")).select("tree", "found.*")
    return reached


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Equal subtrees have equal records, of which one is enough."""
    return spark.read.parquet(path).select("digest", "levels", "children").dropDuplicates(["digest", "levels"])


def proofs(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """(request, digest, subroot, root, steps) for every row (source, rank, request) that the manifest lists.

    ``steps`` go from the leaf to the root.  A leaf should be asked for once; ``request``
    is any value that the caller wants back.
    """
    sources, root = spark.read.parquet(f"{path}/sources"), spark.read.parquet(f"{path}/root")
    no_steps = F.array().cast("array<string>")
    asked = requests.join(bounded_broadcast(sources.select(F.col("source").alias("s"), "tree", "height", "subroot")),
                          F.col("source").eqNullSafe(F.col("s"))).select("tree", "height", "rank", F.struct("request", "subroot").alias("request"))
    trees = _descend(_records(spark, f"{path}/roots"), root.select(F.lit(0).cast("long").alias("tree"), F.col("root").alias("digest"), no_steps.alias("above")),
                     sources.select(F.lit(0).cast("long").alias("tree"), F.col("top_height").alias("height"), F.col("tree").alias("rank"),
                                    F.col("tree").alias("request")))
    tops = reliable_checkpoint(trees.select(F.col("request").alias("tree"), "digest", F.col("steps").alias("above")))
    found = _descend(_records(spark, f"{path}/documents"), tops, asked)
    return found.crossJoin(F.broadcast(root.select("root"))).select("request.request", "digest", "request.subroot", "root", "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to along a proof's steps."""
    return F.aggregate(steps, leaf, lambda own, step: F.sha2(F.replace(step, F.lit(SELF), own), 256))


def siblings_digest(steps: Column) -> Column:
    """Hash of all nodes beside a proof's way, from the leaf to the root."""
    return F.sha2(F.replace(F.array_join(steps, ""), F.lit(SELF), F.lit("")), 256)


def verify_documents(docs: DataFrame, received: Column) -> DataFrame:
    """List all documents in a new manifest and check the texts ``received`` against it.

    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) per row.
    Any column may be null; repeated rows are leaves of their own.
    """
    spark = docs.sparkSession
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = with_ranks(docs.select("doc_id", "source", value_digest(*fields, F.col("text")).alias("leaf"),
                                    value_digest(*fields, received).alias("received")), "source", ["doc_id", "leaf"])
    leaves = reliable_checkpoint(leaves)
    path = run_folder(spark, "manifest")
    write_manifest(leaves.select("source", "size", "rank", "leaf"), path)
    found = proofs(spark, path, leaves.select("source", "rank", F.struct("doc_id", "received").alias("request")))
    return found.select("request.*", "digest", "subroot", "root", siblings_digest(F.col("steps")).alias("proof_sha256"),
                        fold(F.col("request.received"), F.col("steps")).alias("folded_root")).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
