"""Iterative graph algorithms expressed as repeated DataFrame joins and aggregations.

Each round joins the current state with the edge table and aggregates it.  State is
checkpointed to the session's checkpoint folder every round, which bounds the plan's
lineage and lets a lost executor recompute from the last round instead of the first.
Rounds go on until the result is final.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.lookup import bounded_broadcast
from tessera.session import reliable_checkpoint as _checkpoint


def bfs_hops(edges: DataFrame, source, src: str = "src", dst: str = "dst") -> DataFrame:
    """Fewest edges from ``source`` to every reachable node: (node, hops).

    Breadth-first frontier expansion: each round joins the nodes reached in the
    previous round with the edges and keeps the nodes not reached before.  Only the
    new frontier is written; rounds stop when it is empty, so their number is the
    source's eccentricity.  The distinct edge table is broadcast when it is under the
    size bound.
    """
    spark = edges.sparkSession
    e = bounded_broadcast(_checkpoint(edges.select(F.col(src).alias("__a"), F.col(dst).alias("__b")).distinct()))
    frontier = reached = _checkpoint(spark.createDataFrame([(source, 0)], "node INT, hops INT"))
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        step = frontier.join(e, frontier["node"] == e["__a"]).select(F.col("__b").alias("node")).distinct()
        frontier = _checkpoint(step.join(reached, "node", "left_anti").select("node", F.lit(hops).alias("hops")))
        reached = reached.unionByName(frontier)
    return reached


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its undirected component: (node, component).

    Each round merges every node into whichever node up to two edges away comes first in
    an order drawn anew by hashing, and draws the edges between what the nodes merged
    into.  A star vanishes at once and a long chain at least halves on average, so the
    rounds grow with the logarithm of the graph at most; they end when no edge is left.
    Edges with a null end are left out.
    """
    a, b = F.col(src), F.col(dst)
    ends = [F.struct(x.alias("a"), y.alias("b")) for x, y in ((a, b), (b, a), (a, a), (b, b))]
    # Every node also has an edge to itself, in every round.
    pairs = _checkpoint(edges.where(a.isNotNull() & b.isNotNull()).select(F.inline(F.array(*ends))).distinct())
    labels = None
    for seed in itertools.count():
        near = pairs.groupBy("a").agg(F.min_by("b", F.xxhash64("b", F.lit(seed))).alias("near"))
        into = pairs.join(near.withColumnRenamed("a", "b"), "b").groupBy("a").agg(
            F.min_by("near", F.xxhash64("near", F.lit(seed))).alias("a_into"))
        # Written with the edges, so that labels and later rounds read the same choice.
        step = _checkpoint(pairs.join(into, "a").join(into.toDF("b", "b_into"), "b").select("a", "b", "a_into", "b_into"))
        moves = step.where("a = b").select(F.col("a").alias("label"), F.col("a_into").alias("into"))
        labels = moves.toDF("node", "label") if labels is None else labels.join(moves, "label").select(
            "node", F.col("into").alias("label"))
        if step.where("a_into <> b_into").isEmpty():
            break
        pairs = step.select(F.col("a_into").alias("a"), F.col("b_into").alias("b")).distinct()
    labels = _checkpoint(labels)
    return labels.join(labels.groupBy("label").agg(F.min("node").alias("component")), "label").select("node", "component")


def pagerank(weights: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             check_every: int = 5) -> DataFrame:
    """Weighted PageRank by power iteration: (node, rank), ranks summing to 1.

    ``weights`` holds (src, dst, w); ``nodes`` every node id (column ``node``).  A
    node with no outgoing weight spreads its rank evenly over all nodes.

    Each round computes ``b + d * P r`` with one join against the transition table
    (broadcast when under the size bound) and one aggregation.  The rank lost at
    nodes without outgoing weight is exactly what keeps the sum below 1, so adding
    ``(1 - sum) / N`` to every node spreads it in the same round; the sum comes from
    a one-row aggregate.  Each round is checkpointed, and every ``check_every``
    rounds the largest relative change of the last round is compared with ``tol``.
    Each round shrinks the error by ``damping``; if the change has not come under
    ``tol`` after twice the rounds that this needs, the job fails.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    ids = nodes.select(F.col("node").cast("bigint").alias("node"))
    w = weights.select(F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst"), "w")
    out_w = w.groupBy("src").agg(F.sum("w").alias("out_weight"))
    # The transition table is fixed for all rounds; under the size bound it is broadcast instead of shuffled.
    matrix = bounded_broadcast(_checkpoint(
        w.join(out_w, "src").select("src", "dst", (damping * F.col("w") / F.col("out_weight")).alias("p"))))
    base = _checkpoint(ids.select("node", F.lit((1.0 - damping) / n).alias("x")))
    ranks = _checkpoint(ids.select("node", F.lit(1.0 / n).alias("rank")))

    def step(r: DataFrame) -> DataFrame:
        flow = r.join(matrix, r["node"] == matrix["src"]).select(
            F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("x"))
        partial = base.unionByName(flow).groupBy("node").agg(F.sum("x").alias("rank"))
        total = partial.agg(F.sum("rank").alias("total")).select(
            F.lit(1).alias("__one"), ((F.lit(1.0) - F.col("total")) / n).alias("spread"))
        # ``total`` is a global aggregate: exactly one row.
        return (partial.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
                .select("node", (F.col("rank") + F.col("spread")).alias("rank")))

    enough = 2 * math.ceil(math.log(tol / n) / math.log(damping)) + check_every
    for done in range(1, enough + 1):
        previous, ranks = ranks, _checkpoint(step(ranks))
        if done % check_every == 0:
            delta = ranks.join(previous.withColumnRenamed("rank", "old"), "node").agg(
                F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
            if delta is None or delta < tol:
                return ranks
    raise RuntimeError(f"PageRank has not settled to {tol} after {enough} rounds")
