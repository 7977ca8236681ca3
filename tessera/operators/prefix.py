"""Running sums in a global order without sending a whole group to one task.

A window ``partitionBy(group).orderBy(order)`` puts every row of a group in one
task, which fails when one group holds a large share of the data.  Here each
group's order range is first cut into ``pieces`` ranges of roughly equal size
(approximate quantiles of the order key); running sums are computed inside each
piece in parallel, and every piece then adds the total of the pieces before it
(a second window over only ``pieces`` rows per group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.lookup import bounded_broadcast
from tessera.session import reliable_checkpoint

#: Rows that a piece is to hold, if one group holds all of them.
PIECE_ROWS = 250_000


def _pieces(data: DataFrame) -> int:
    return min(1024, max(64, data.count() // PIECE_ROWS))


def running_sum(df: DataFrame, order: str | list[str], values: list[str], group: list[str] | None = None,
                pieces: int | None = None, accuracy: int = 1_000, prefix: str = "run_",
                checkpoint_input: bool = True) -> DataFrame:
    """Add ``<prefix><value>``: the sum of ``value`` over the rows of the same group up to and
    including this row, in ascending ``order`` (one or more columns, the first numeric).

    Rows with equal ``order`` are summed in an arbitrary order among themselves.  The input is read three
    times (quantiles, pieces, piece totals), so by default it is checkpointed once
    rather than recomputed from its sources each time.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    order = order_cols[0]
    g = list(group or [])
    keys = g if g else ["__all"]
    data = df if g else df.withColumn("__all", F.lit(0))
    if checkpoint_input:
        data = reliable_checkpoint(data)
    pieces = pieces or _pieces(data)
    probs = [i / pieces for i in range(1, pieces)]
    bounds = data.groupBy(*keys).agg(F.percentile_approx(order, probs, accuracy).alias("__bounds"))
    cut = data.join(bounded_broadcast(bounds), keys).withColumn(
        "__piece", F.size(F.filter("__bounds", lambda b: b < F.col(order)))).drop("__bounds")
    within = Window.partitionBy(*keys, "__piece").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = cut.select("*", *[F.sum(v).over(within).alias(f"__local_{v}") for v in values])
    totals = cut.groupBy(*keys, "__piece").agg(*[F.sum(v).alias(f"__total_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "__piece", *[
        F.coalesce(F.sum(f"__total_{v}").over(before), F.lit(0)).alias(f"__offset_{v}") for v in values])
    out = local.join(offsets, [*keys, "__piece"]).withColumns({
        f"{prefix}{v}": F.col(f"__offset_{v}") + F.col(f"__local_{v}") for v in values})
    drop = ["__piece", *[f"__local_{v}" for v in values], *[f"__offset_{v}" for v in values]]
    if not g:
        drop.append("__all")
    return out.drop(*drop)


def previous_row(df: DataFrame, order: str | list[str], columns: list[str], group: list[str] | None = None,
                 pieces: int | None = None, accuracy: int = 1_000, prefix: str = "prev_",
                 checkpoint_input: bool = True) -> DataFrame:
    """Add ``<prefix><column>``: the values of the row just before this one in its group, by ``order``.

    The first row of a group gets nulls.  As in ``running_sum``, each group's order
    range is cut into balanced pieces (by the first, numeric, order column); ``lag``
    runs inside each piece, and the first row of a piece takes the last row of the
    nearest earlier piece that is not empty.  The order columns together must be unique
    within a group.  The input is read several times, so by default it is
    checkpointed once.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    order = order_cols[0]
    g = list(group or [])
    keys = g if g else ["__all"]
    data = df if g else df.withColumn("__all", F.lit(0))
    if checkpoint_input:
        data = reliable_checkpoint(data)
    pieces = pieces or _pieces(data)
    probs = [i / pieces for i in range(1, pieces)]
    bounds = data.groupBy(*keys).agg(F.percentile_approx(order, probs, accuracy).alias("__bounds"))
    cut = data.join(bounded_broadcast(bounds), keys).withColumn(
        "__piece", F.size(F.filter("__bounds", lambda b: b < F.col(order)))).drop("__bounds")
    within = Window.partitionBy(*keys, "__piece").orderBy(*order_cols)
    lagged = cut.select("*", *[F.lag(c).over(within).alias(f"__lag_{c}") for c in columns],
                        F.row_number().over(within).alias("__pos"))
    last = cut.groupBy(*keys, "__piece").agg(F.max_by(F.struct(*columns), F.struct(*order_cols)).alias("__last"))
    earlier = Window.partitionBy(*keys).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*keys, "__piece", F.last("__last", ignorenulls=True).over(earlier).alias("__carry"))
    out = lagged.join(carried, [*keys, "__piece"]).withColumns({
        f"{prefix}{c}": F.when(F.col("__pos") == 1, F.col(f"__carry.{c}")).otherwise(F.col(f"__lag_{c}"))
        for c in columns})
    drop = ["__piece", "__pos", "__carry", *[f"__lag_{c}" for c in columns]]
    if not g:
        drop.append("__all")
    return out.drop(*drop)
