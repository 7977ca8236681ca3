"""Flight-record operators: flags, route and airport aggregates, delay bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORIGIN = "origin_airport_id"
DEST = "dest_airport_id"
DELAY = "arr_delay_new"
CANCELLED = "cancelled"


def effective_delay(delay: str = DELAY) -> Column:
    """The delay with null and NaN read as 0."""
    return F.coalesce(F.nanvl(F.col(delay), F.lit(0.0)), F.lit(0.0))


def is_cancelled(cancelled: str = CANCELLED) -> Column:
    return F.col(cancelled) > 0.5


def is_late(delay: str = DELAY, cancelled: str = CANCELLED) -> Column:
    """Late: a positive delay (the threshold is 0) on a flight that was not cancelled."""
    return (effective_delay(delay) > 0) & ~is_cancelled(cancelled)


def flag_flights(df: DataFrame, delay: str = DELAY, cancelled: str = CANCELLED) -> DataFrame:
    """Add ``d`` (delay, null/NaN as 0), ``is_cancelled`` and ``is_late``; the two flags never overlap."""
    return df.withColumns({
        "d": effective_delay(delay),
        "is_cancelled": is_cancelled(cancelled),
        "is_late": is_late(delay, cancelled),
    })


def punctuality_aggs() -> list[Column]:
    """Flight, late and cancelled counts and the largest delay (never below 0) of a group."""
    return [
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("is_late")).alias("n_late"),
        F.count_if(F.col("is_cancelled")).alias("n_cancelled"),
        F.greatest(F.max("d"), F.lit(0.0)).alias("max_delay"),
    ]


def route_stats(flagged: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per directed route (or any key list): counts and max delay over all flights."""
    return flagged.groupBy(*(keys or [ORIGIN, DEST])).agg(*punctuality_aggs())


def share(part: str, whole: str = "n_flights") -> Column:
    """100 * part / whole as a double, multiplying first."""
    return (F.col(part) * 100).cast("double") / F.col(whole)


def route_percentages(stats: DataFrame) -> DataFrame:
    return stats.withColumns({
        "pct_late": share("n_late"),
        "pct_cancelled": share("n_cancelled"),
        "pct_disrupted": (F.col("n_late") + F.col("n_cancelled")) * 100.0 / F.col("n_flights"),
    })


def filter_delayed(df: DataFrame, delay: str = DELAY) -> DataFrame:
    """Rows with a positive delay; null, NaN, zero and negative delays drop out.

    ``delay > 0`` on the bare column is pushed into the parquet scan.
    """
    return df.where((F.col(delay) > 0) & ~F.isnan(F.col(delay)))


def delay_stats(delayed: DataFrame, keys: list[str], delay: str = DELAY) -> DataFrame:
    """Count, min, max and mean delay per key."""
    return delayed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_delayed"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
        F.avg(delay).alias("mean_delay"),
    )


def airport_roles(df: DataFrame) -> DataFrame:
    """Per airport id, rows using it as origin and as destination, pre-aggregated before any join."""
    per_route = df.groupBy(ORIGIN, DEST).agg(F.count(F.lit(1)).alias("n"))
    roles = per_route.select(F.explode(F.array(
        F.struct(F.col(ORIGIN).alias("airport_id"), F.col("n").alias("dep"), F.lit(0).cast("bigint").alias("arr")),
        F.struct(F.col(DEST).alias("airport_id"), F.lit(0).cast("bigint").alias("dep"), F.col("n").alias("arr")),
    )).alias("r")).select("r.*")
    return roles.groupBy("airport_id").agg(F.sum("dep").alias("departures"), F.sum("arr").alias("arrivals"))


DELAY_BANDS = ["0", "1-15", "16-60", "61-180", "181+"]


def delay_band(delay: str = DELAY) -> Column:
    """Minute band of a delay: 0 or less, up to 15, up to 60, up to 180, above 180."""
    d = F.col(delay)
    return (F.when(d <= 0, "0").when(d <= 15, "1-15").when(d <= 60, "16-60")
            .when(d <= 180, "61-180").otherwise("181+"))


def row_digest(columns: list[str]) -> tuple[Column, Column]:
    """128 bits in two numbers that tell rows apart by all ``columns``; null equals null and NaN equals NaN.

    Among a billion different rows, two share a digest with a chance below 1e-20.
    """
    # A hash passes over nulls, so their places are hashed too.
    parts = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.xxhash64(*parts), F.xxhash64(F.lit(1), *reversed(parts))
