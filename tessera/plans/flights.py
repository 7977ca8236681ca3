"""Airline punctuality jobs over the on-time records and the airport lookup.

Each job has a DataFrame form (inputs in, result out) and a ``run_*`` form that
reads the tables from a data folder.  Aggregations run before any join, so the
airport lookup only ever meets one row per route or airport, and the lookup is
broadcast only after its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import half_up_1dp, with_java_float_text
from tessera.operators import flights as fl
from tessera.operators.lookup import attach_names, bounded_broadcast, dedupe_lookup, join_known
from tessera.session import run_folder
from tessera.sources.sinks import materialize, shard_sorted, write_key_value_text, write_lines
from tessera.sources.tables import read_tables

ORIGIN, DEST, DELAY = fl.ORIGIN, fl.DEST, fl.DELAY

# Route report labels: max delay, percent late, percent cancelled, percent late or cancelled.
ROUTE_REPORT_LABELS = (
    "Максимальное время опоздания",
    "Процент опоздания",
    "Процент отмен",
    "Процент опозданий и отмен",
)
# Destination report prefixes.
DELAY_REPORT_KEY_PREFIX = "Airport name: "
DELAY_REPORT_VALUE_LABELS = ("Min", "Max", "Mean")


# ---------------------------------------------------------------- lookup

def airport_lookup_dedup(airport_codes: DataFrame) -> DataFrame:
    """One description per code: the greatest by code point, exactly as stored."""
    return dedupe_lookup(airport_codes, "code", "description", strip_quotes=False)


def run_airport_lookup_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    (codes,) = read_tables(spark, data_dir, "airport_codes")
    return airport_lookup_dedup(codes)


AIRPORT_LOOKUP_DEDUP_SQL = """
SELECT code, max(description) AS description FROM airport_codes GROUP BY code
"""


def airport_names(airport_codes: DataFrame) -> DataFrame:
    """The lookup used by the reports: greatest description per code, double quotes removed."""
    return dedupe_lookup(airport_codes, "code", "description", strip_quotes=True)


# ---------------------------------------------------------------- route punctuality

def route_punctuality(ontime: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Punctuality per directed route, named from the lookup, with the report line.

    Plan: project four columns -> partial aggregate -> exchange on the route ->
    final aggregate -> two broadcast lookups of the deduplicated dimension.
    """
    flagged = fl.flag_flights(ontime.select(ORIGIN, DEST, DELAY, fl.CANCELLED))
    stats = fl.route_percentages(fl.route_stats(flagged))
    named = attach_names(stats, airport_names(airport_codes),
                         [(ORIGIN, "origin_name"), (DEST, "dest_name")])
    a, b, c, e = ROUTE_REPORT_LABELS
    report = F.concat(
        F.lit("(("), F.coalesce("origin_name", F.lit("null")), F.lit(","),
        F.coalesce("dest_name", F.lit("null")), F.lit("),"),
        F.lit(f"{a}: "), half_up_1dp("max_delay"),
        F.lit(f", {b}: "), half_up_1dp("pct_late"),
        F.lit(f", {c}: "), half_up_1dp("pct_cancelled"),
        F.lit(f", {e}: "), half_up_1dp("pct_disrupted"),
        F.lit(")"),
    )
    return named.select(
        ORIGIN, DEST, "origin_name", "dest_name", "n_flights", "n_late", "n_cancelled",
        "max_delay", "pct_late", "pct_cancelled", "pct_disrupted", report.alias("report"))


def run_route_punctuality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the route report, write its lines as text under ``out_dir/report``, return the rows."""
    ontime, codes = read_tables(spark, data_dir, "ontime", "airport_codes")
    out = out_dir or run_folder(spark, "route_punctuality")
    result = materialize(route_punctuality(ontime, codes), f"{out}/result")
    write_lines(result, "report", f"{out}/report")
    return result


def _half_up_sql(k: str, n: str) -> str:
    # 100*k/n at one decimal, half up, in exact integer arithmetic.
    return f"printf('%.1f', ((2000 * {k} + {n}) // (2 * {n})) / 10)"


ROUTE_PUNCTUALITY_SQL = f"""
WITH lookup AS (
  SELECT code, replace(max(description), '"', '') AS description FROM airport_codes GROUP BY code
), f AS (
  SELECT origin_airport_id, dest_airport_id,
         CASE WHEN arr_delay_new IS NULL OR isnan(arr_delay_new) THEN 0.0 ELSE arr_delay_new END AS d,
         cancelled > 0.5 AS is_c
  FROM ontime
), s AS (
  SELECT origin_airport_id, dest_airport_id, CAST(count(*) AS BIGINT) AS n_flights,
         CAST(count_if(d > 0 AND NOT is_c) AS BIGINT) AS n_late,
         CAST(count_if(is_c) AS BIGINT) AS n_cancelled,
         greatest(max(d), 0.0) AS max_delay
  FROM f GROUP BY origin_airport_id, dest_airport_id
)
SELECT s.origin_airport_id, s.dest_airport_id, o.description AS origin_name, t.description AS dest_name,
       n_flights, n_late, n_cancelled, max_delay,
       CAST(100 * n_late AS DOUBLE) / n_flights AS pct_late,
       CAST(100 * n_cancelled AS DOUBLE) / n_flights AS pct_cancelled,
       CAST(100 * (n_late + n_cancelled) AS DOUBLE) / n_flights AS pct_disrupted,
       '((' || coalesce(o.description, 'null') || ',' || coalesce(t.description, 'null') || '),'
         || '{ROUTE_REPORT_LABELS[0]}: '
         || printf('%.1f', round(CAST(CAST(max_delay AS VARCHAR) AS DECIMAL(18, 6)), 1))
         || ', {ROUTE_REPORT_LABELS[1]}: ' || {_half_up_sql('n_late', 'n_flights')}
         || ', {ROUTE_REPORT_LABELS[2]}: ' || {_half_up_sql('n_cancelled', 'n_flights')}
         || ', {ROUTE_REPORT_LABELS[3]}: ' || {_half_up_sql('(n_late + n_cancelled)', 'n_flights')}
         || ')' AS report
FROM s LEFT JOIN lookup o ON s.origin_airport_id = o.code
       LEFT JOIN lookup t ON s.dest_airport_id = t.code
"""


ROUTE_PUNCTUALITY_STREAM_SQL = f"""
SELECT origin_airport_id, dest_airport_id, origin_name, dest_name, n_flights, n_late, n_cancelled, max_delay,
       pct_late, pct_cancelled, pct_disrupted
FROM ({ROUTE_PUNCTUALITY_SQL})
"""


# ---------------------------------------------------------------- destination / origin delays

def _airport_delays(ontime: DataFrame, airport_codes: DataFrame, id_col: str,
                    extra_keys: list[str] | None = None) -> DataFrame:
    keys = (extra_keys or []) + [id_col]
    delayed = fl.filter_delayed(ontime)
    if extra_keys and "month" in extra_keys:
        delayed = delayed.withColumn("month", F.month("fl_date"))
    stats = fl.delay_stats(delayed.select(*keys, DELAY), keys)
    return join_known(stats, airport_names(airport_codes), id_col)


def destination_delays(ontime: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Min, max and mean positive delay per known destination, with report key and value.

    Aggregating before the join is exact because the lookup key is unique.
    """
    stats = _airport_delays(ontime, airport_codes, DEST)
    texts = with_java_float_text(stats, {"__min": "min_delay", "__max": "max_delay", "__mean": "mean_delay"})
    lo, hi, mean = DELAY_REPORT_VALUE_LABELS
    return texts.select(
        DEST, "description", "n_delayed", "min_delay", "max_delay", "mean_delay",
        F.concat(F.lit(DELAY_REPORT_KEY_PREFIX), F.col("description")).alias("report_key"),
        F.concat(F.lit(f"{lo}: "), F.col("__min"), F.lit(f", {hi}: "), F.col("__max"),
                 F.lit(f", {mean}: "), F.col("__mean")).alias("report_value"),
    )


def write_destination_report(result: DataFrame, path: str) -> None:
    """Two files: code modulo 2, each sorted by code; refuses an existing folder."""
    laid = shard_sorted(result, DEST, 2, F.pmod(F.col(DEST), F.lit(2)))
    write_key_value_text(laid, "report_key", "report_value", path)


def run_destination_delays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    ontime, codes = read_tables(spark, data_dir, "ontime", "airport_codes")
    out = out_dir or run_folder(spark, "destination_delays")
    result = materialize(destination_delays(ontime, codes), f"{out}/result")
    write_destination_report(result, f"{out}/report")
    return result


def _delay_stats_sql(id_col: str, month: bool = False) -> str:
    m_sel = "month(fl_date) AS month, " if month else ""
    m_grp = "month(fl_date), " if month else ""
    return f"""
WITH lookup AS (
  SELECT code, replace(max(description), '"', '') AS description FROM airport_codes GROUP BY code
)
SELECT {m_sel}{id_col}, l.description, CAST(count(*) AS BIGINT) AS n_delayed,
       min(arr_delay_new) AS min_delay, max(arr_delay_new) AS max_delay, avg(arr_delay_new) AS mean_delay
FROM ontime JOIN lookup l ON {id_col} = l.code
WHERE arr_delay_new > 0 AND NOT isnan(arr_delay_new)
GROUP BY {m_grp}{id_col}, l.description
"""


DESTINATION_DELAYS_SQL = f"""
SELECT *, 'Airport name: ' || description AS report_key,
       'Min: ' || CAST(CAST(min_delay AS FLOAT) AS VARCHAR) || ', Max: ' || CAST(CAST(max_delay AS FLOAT) AS VARCHAR)
       || ', Mean: ' || CAST(CAST(mean_delay AS FLOAT) AS VARCHAR) AS report_value
FROM ({_delay_stats_sql('dest_airport_id')})
"""


def origin_delays(ontime: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Origin view of the destination report: min, max, mean positive delay per known origin."""
    return _airport_delays(ontime, airport_codes, ORIGIN).select(
        ORIGIN, "description", "n_delayed", "min_delay", "max_delay", "mean_delay")


def run_origin_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return origin_delays(*read_tables(spark, data_dir, "ontime", "airport_codes"))


ORIGIN_DELAYS_SQL = _delay_stats_sql("origin_airport_id")


def monthly_destination_delays(ontime: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Destination delay statistics per calendar month of the flight date."""
    return _airport_delays(ontime, airport_codes, DEST, ["month"]).select(
        F.col("month").cast("int").alias("month"), DEST, "description", "n_delayed",
        "min_delay", "max_delay", "mean_delay")


def run_monthly_destination_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_destination_delays(*read_tables(spark, data_dir, "ontime", "airport_codes"))


MONTHLY_DESTINATION_DELAYS_SQL = _delay_stats_sql("dest_airport_id", month=True)


# ---------------------------------------------------------------- data quality

def ontime_quality_report(ontime: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Per flight date, counts of repeated rows, blank/NaN/negative delays, cancelled
    flights with a delay, and rows naming an airport id missing from the lookup.

    Rows are first grouped by date and a digest of all columns (nulls and NaNs group
    together), which both finds exact repeats and shrinks the data.  The checks that a row
    fails follow from its columns, so they are weighted by the group size.
    """
    codes = bounded_broadcast(airport_codes.select(F.col("code")).where(F.col("code").isNotNull()).distinct())
    o = codes.select(F.col("code").alias("__o"), F.lit(True).alias("__o_known"))
    d = codes.select(F.col("code").alias("__d"), F.lit(True).alias("__d_known"))
    delay, cancelled = F.col(DELAY), F.col(fl.CANCELLED)
    checks = {
        "n_blank_delay": delay.isNull() & (cancelled <= 0.5),
        "n_nan_delay": F.isnan(delay),
        "n_negative_delay": delay < 0,
        "n_cancelled_with_delay": (cancelled > 0.5) & (delay > 0) & ~F.isnan(delay),
        "n_unknown_airport": F.col("__o_known").isNull() | F.col("__d_known").isNull(),
    }
    # One bit for each check.
    failed = sum((F.when(check, 1 << k).otherwise(0) for k, check in enumerate(checks.values())), F.lit(0))
    rows = ontime.withColumns(dict(zip(("__digest", "__digest2"), fl.row_digest(ontime.columns))))
    rows = rows.join(o, rows[ORIGIN] == o["__o"], "left").join(d, rows[DEST] == d["__d"], "left")
    groups = rows.select("fl_date", "__digest", "__digest2", failed.alias("failed")).groupBy(
        "fl_date", "__digest", "__digest2", "failed").agg(F.count(F.lit(1)).alias("c"))
    weight = F.col("c")
    return groups.groupBy("fl_date").agg(
        F.sum(weight).cast("bigint").alias("n_rows"),
        F.sum(weight - 1).cast("bigint").alias("n_repeats"),
        *[F.sum(F.when(F.col("failed").bitwiseAND(1 << k) != 0, weight).otherwise(F.lit(0))).cast("bigint").alias(name)
          for k, name in enumerate(checks)])


def run_ontime_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ontime_quality_report(*read_tables(spark, data_dir, "ontime", "airport_codes"))


ONTIME_QUALITY_REPORT_SQL = """
WITH codes AS (SELECT DISTINCT code FROM airport_codes WHERE code IS NOT NULL),
g AS (SELECT *, count(*) AS c FROM ontime GROUP BY ALL),
f AS (
  SELECT g.*, o.code IS NULL OR d.code IS NULL AS unknown
  FROM g LEFT JOIN codes o ON g.origin_airport_id = o.code LEFT JOIN codes d ON g.dest_airport_id = d.code
)
SELECT fl_date, CAST(sum(c) AS BIGINT) AS n_rows, CAST(sum(c - 1) AS BIGINT) AS n_repeats,
       CAST(sum(CASE WHEN arr_delay_new IS NULL AND cancelled <= 0.5 THEN c ELSE 0 END) AS BIGINT) AS n_blank_delay,
       CAST(sum(CASE WHEN isnan(arr_delay_new) THEN c ELSE 0 END) AS BIGINT) AS n_nan_delay,
       CAST(sum(CASE WHEN arr_delay_new < 0 THEN c ELSE 0 END) AS BIGINT) AS n_negative_delay,
       CAST(sum(CASE WHEN cancelled > 0.5 AND arr_delay_new > 0 AND NOT isnan(arr_delay_new) THEN c ELSE 0 END)
            AS BIGINT) AS n_cancelled_with_delay,
       CAST(sum(CASE WHEN unknown THEN c ELSE 0 END) AS BIGINT) AS n_unknown_airport
FROM f GROUP BY fl_date
"""


def unknown_airport_ids(ontime: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Airport ids used by flights but absent from the lookup, with origin and destination use."""
    roles = fl.airport_roles(ontime.select(ORIGIN, DEST))
    codes = bounded_broadcast(airport_codes.select("code").distinct())
    unknown = roles.join(codes, roles["airport_id"] == codes["code"], "left_anti")
    return unknown.select(F.col("airport_id").cast("int"), F.col("departures").alias("n_as_origin"),
                          F.col("arrivals").alias("n_as_dest"))


def run_unknown_airport_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_airport_ids(*read_tables(spark, data_dir, "ontime", "airport_codes"))


UNKNOWN_AIRPORT_IDS_SQL = """
WITH u AS (
  SELECT origin_airport_id AS airport_id, 1 AS o, 0 AS d FROM ontime
  UNION ALL SELECT dest_airport_id, 0, 1 FROM ontime
)
SELECT airport_id, CAST(sum(o) AS BIGINT) AS n_as_origin, CAST(sum(d) AS BIGINT) AS n_as_dest
FROM u WHERE airport_id NOT IN (SELECT code FROM airport_codes WHERE code IS NOT NULL)
GROUP BY airport_id
"""


# ---------------------------------------------------------------- carriers, days, months

def carrier_punctuality(ontime: DataFrame) -> DataFrame:
    """Per carrier: flights, late and cancelled shares, and mean delay of flown, known delays."""
    flagged = fl.flag_flights(ontime.select("unique_carrier", DELAY, fl.CANCELLED))
    usable = ~F.col("is_cancelled") & F.col(DELAY).isNotNull() & ~F.isnan(F.col(DELAY))
    stats = flagged.groupBy("unique_carrier").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if("is_late").alias("n_late"),
        F.count_if("is_cancelled").alias("n_cancelled"),
        F.avg(F.when(usable, F.col(DELAY))).alias("mean_delay"),
    )
    return stats.select("unique_carrier", "n_flights", "n_late", "n_cancelled",
                        fl.share("n_late").alias("pct_late"), fl.share("n_cancelled").alias("pct_cancelled"),
                        "mean_delay")


def run_carrier_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_punctuality(*read_tables(spark, data_dir, "ontime"))


_FLAGS_SQL = """
SELECT *, CASE WHEN arr_delay_new IS NULL OR isnan(arr_delay_new) THEN 0.0 ELSE arr_delay_new END AS d,
       cancelled > 0.5 AS is_c
FROM ontime
"""

CARRIER_PUNCTUALITY_SQL = f"""
WITH f AS ({_FLAGS_SQL}), s AS (
  SELECT unique_carrier, CAST(count(*) AS BIGINT) AS n_flights,
         CAST(count_if(d > 0 AND NOT is_c) AS BIGINT) AS n_late, CAST(count_if(is_c) AS BIGINT) AS n_cancelled,
         avg(CASE WHEN NOT is_c AND arr_delay_new IS NOT NULL AND NOT isnan(arr_delay_new) THEN arr_delay_new END)
           AS mean_delay
  FROM f GROUP BY unique_carrier
)
SELECT unique_carrier, n_flights, n_late, n_cancelled, CAST(100 * n_late AS DOUBLE) / n_flights AS pct_late,
       CAST(100 * n_cancelled AS DOUBLE) / n_flights AS pct_cancelled, mean_delay
FROM s
"""


def daily_route_punctuality(ontime: DataFrame) -> DataFrame:
    """Route punctuality per flight date."""
    flagged = fl.flag_flights(ontime.select("fl_date", ORIGIN, DEST, DELAY, fl.CANCELLED))
    stats = fl.route_stats(flagged, ["fl_date", ORIGIN, DEST])
    return stats.select("fl_date", ORIGIN, DEST, "n_flights", "n_late", "n_cancelled", "max_delay",
                        fl.share("n_late").alias("pct_late"))


def run_daily_route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_route_punctuality(*read_tables(spark, data_dir, "ontime"))


DAILY_ROUTE_PUNCTUALITY_SQL = f"""
WITH f AS ({_FLAGS_SQL})
SELECT fl_date, origin_airport_id, dest_airport_id, CAST(count(*) AS BIGINT) AS n_flights,
       CAST(count_if(d > 0 AND NOT is_c) AS BIGINT) AS n_late, CAST(count_if(is_c) AS BIGINT) AS n_cancelled,
       greatest(max(d), 0.0) AS max_delay,
       CAST(100 * count_if(d > 0 AND NOT is_c) AS DOUBLE) / count(*) AS pct_late
FROM f GROUP BY fl_date, origin_airport_id, dest_airport_id
"""


def worst_routes_top10(ontime: DataFrame, min_flights: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` routes with at least ``min_flights`` flights and the highest late share.

    The ordered limit runs as a per-partition top-k merged once, never a global sort.
    """
    flagged = fl.flag_flights(ontime.select(ORIGIN, DEST, DELAY, fl.CANCELLED))
    stats = (flagged.groupBy(ORIGIN, DEST)
             .agg(F.count(F.lit(1)).alias("n_flights"), F.count_if("is_late").alias("n_late"))
             .where(F.col("n_flights") >= min_flights)
             .withColumn("pct_late", fl.share("n_late")))
    order = [F.col("pct_late").desc(), F.col("n_flights").desc(), F.col(ORIGIN).asc(), F.col(DEST).asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      ORIGIN, DEST, "n_flights", "n_late", "pct_late")


def run_worst_routes_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return worst_routes_top10(*read_tables(spark, data_dir, "ontime"))


WORST_ROUTES_TOP10_SQL = f"""
WITH f AS ({_FLAGS_SQL}), s AS (
  SELECT origin_airport_id, dest_airport_id, CAST(count(*) AS BIGINT) AS n_flights,
         CAST(count_if(d > 0 AND NOT is_c) AS BIGINT) AS n_late
  FROM f GROUP BY origin_airport_id, dest_airport_id HAVING count(*) >= 100
), r AS (
  SELECT *, CAST(100 * n_late AS DOUBLE) / n_flights AS pct_late FROM s
)
SELECT CAST(row_number() OVER (ORDER BY pct_late DESC, n_flights DESC, origin_airport_id, dest_airport_id) AS INT)
         AS rank, origin_airport_id, dest_airport_id, n_flights, n_late, pct_late
FROM r ORDER BY rank LIMIT 10
"""


def cancellation_reasons_monthly(ontime: DataFrame) -> DataFrame:
    """Cancelled flights per month and cancellation code, with the code's share of the month."""
    counts = (ontime.where(F.col(fl.CANCELLED) > 0.5)
              .groupBy(F.month("fl_date").cast("int").alias("month"), "cancellation_code")
              .agg(F.count(F.lit(1)).alias("n_cancelled")))
    month_total = F.sum("n_cancelled").over(Window.partitionBy("month"))
    return counts.select("month", "cancellation_code", "n_cancelled",
                         (F.col("n_cancelled") * 100).cast("double") / month_total).toDF(
        "month", "cancellation_code", "n_cancelled", "share")


def run_cancellation_reasons_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellation_reasons_monthly(*read_tables(spark, data_dir, "ontime"))


CANCELLATION_REASONS_MONTHLY_SQL = """
WITH c AS (
  SELECT CAST(month(fl_date) AS INT) AS month, cancellation_code, CAST(count(*) AS BIGINT) AS n_cancelled
  FROM ontime WHERE cancelled > 0.5 GROUP BY 1, 2
)
SELECT month, cancellation_code, n_cancelled,
       CAST(100 * n_cancelled AS DOUBLE) / sum(n_cancelled) OVER (PARTITION BY month) AS share
FROM c
"""


def destination_delay_histogram(ontime: DataFrame) -> DataFrame:
    """Five delay bands per destination, zero counts included, over flown flights with a known delay.

    All five counts come from one aggregation pass, then unpivot to rows.
    """
    flown = ontime.where((F.col(fl.CANCELLED) <= 0.5) & F.col(DELAY).isNotNull() & ~F.isnan(F.col(DELAY)))
    band = fl.delay_band()
    wide = flown.select(DEST, band.alias("band")).groupBy(DEST).agg(
        *[F.count_if(F.col("band") == b).alias(f"b{i}") for i, b in enumerate(fl.DELAY_BANDS)])
    pairs = ", ".join(f"'{b}', b{i}" for i, b in enumerate(fl.DELAY_BANDS))
    return wide.select(DEST, F.expr(f"stack({len(fl.DELAY_BANDS)}, {pairs}) AS (band, n_flights)"))


def run_destination_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return destination_delay_histogram(*read_tables(spark, data_dir, "ontime"))


DESTINATION_DELAY_HISTOGRAM_SQL = """
WITH f AS (
  SELECT dest_airport_id,
         CASE WHEN arr_delay_new <= 0 THEN '0' WHEN arr_delay_new <= 15 THEN '1-15'
              WHEN arr_delay_new <= 60 THEN '16-60' WHEN arr_delay_new <= 180 THEN '61-180' ELSE '181+' END AS band
  FROM ontime WHERE cancelled <= 0.5 AND arr_delay_new IS NOT NULL AND NOT isnan(arr_delay_new)
), d AS (SELECT DISTINCT dest_airport_id FROM f),
b AS (SELECT * FROM (VALUES ('0'), ('1-15'), ('16-60'), ('61-180'), ('181+')) t(band))
SELECT d.dest_airport_id, b.band, CAST(count(f.band) AS BIGINT) AS n_flights
FROM d CROSS JOIN b LEFT JOIN f ON f.dest_airport_id = d.dest_airport_id AND f.band = b.band
GROUP BY d.dest_airport_id, b.band
"""


def airport_traffic_rank(ontime: DataFrame) -> DataFrame:
    """Departures, arrivals, total and dense-free rank (1 + airports with a larger total)."""
    roles = fl.airport_roles(ontime.select(ORIGIN, DEST)).withColumn(
        "total", F.col("departures") + F.col("arrivals"))
    # Airports are counted per total first: the global order then runs over distinct totals, not airports.
    larger = Window.orderBy(F.col("total").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = roles.groupBy("total").agg(F.count(F.lit(1)).alias("n")).select(
        "total", (F.coalesce(F.sum("n").over(larger), F.lit(0)) + 1).cast("int").alias("traffic_rank"))
    return roles.join(ranks, "total").select(
        F.col("airport_id").cast("int"), "departures", "arrivals", "total", "traffic_rank")


def run_airport_traffic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_traffic_rank(*read_tables(spark, data_dir, "ontime"))


AIRPORT_TRAFFIC_RANK_SQL = """
WITH u AS (
  SELECT origin_airport_id AS airport_id, 1 AS o, 0 AS d FROM ontime
  UNION ALL SELECT dest_airport_id, 0, 1 FROM ontime
), s AS (
  SELECT airport_id, CAST(sum(o) AS BIGINT) AS departures, CAST(sum(d) AS BIGINT) AS arrivals,
         CAST(sum(o) + sum(d) AS BIGINT) AS total
  FROM u GROUP BY airport_id
)
SELECT *, CAST(rank() OVER (ORDER BY total DESC) AS INT) AS traffic_rank FROM s
"""


def rolling_7day_late_rate(ontime: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day late rate per destination, on each date it has flights.

    Rows are first reduced to one per (destination, date); the range window then
    runs over those daily rows, so a busy destination costs one row per day.
    """
    daily = (fl.flag_flights(ontime.select(DEST, "fl_date", DELAY, fl.CANCELLED))
             .groupBy(DEST, "fl_date")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_late").alias("late")))
    w = Window.partitionBy(DEST).orderBy(F.unix_date("fl_date")).rangeBetween(-6, 0)
    return daily.select(DEST, "fl_date", F.sum("n").over(w).alias("n_flights_7d"),
                        F.sum("late").over(w).alias("n_late_7d")).withColumn(
        "pct_late_7d", fl.share("n_late_7d", "n_flights_7d"))


def run_rolling_7day_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_7day_late_rate(*read_tables(spark, data_dir, "ontime"))


ROLLING_7DAY_LATE_RATE_SQL = f"""
WITH f AS ({_FLAGS_SQL}), daily AS (
  SELECT dest_airport_id, fl_date, count(*) AS n, count_if(d > 0 AND NOT is_c) AS late
  FROM f GROUP BY dest_airport_id, fl_date
), w AS (
  SELECT dest_airport_id, fl_date,
         CAST(sum(n) OVER (PARTITION BY dest_airport_id ORDER BY fl_date
              RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS n_flights_7d,
         CAST(sum(late) OVER (PARTITION BY dest_airport_id ORDER BY fl_date
              RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS n_late_7d
  FROM daily
)
SELECT *, CAST(100 * n_late_7d AS DOUBLE) / n_flights_7d AS pct_late_7d FROM w
"""


# ---------------------------------------------------------------- approximate summaries

def route_delay_quantiles_approx(ontime: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per route of flown flights.

    ``percentile_approx`` keeps a bounded sketch per route (rank error about
    1/accuracy, i.e. 0.1% of the route's rows), merged map-side before the shuffle.
    """
    flown = ontime.where((F.col(fl.CANCELLED) <= 0.5) & F.col(DELAY).isNotNull() & ~F.isnan(F.col(DELAY)))
    q = flown.groupBy(ORIGIN, DEST).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(DELAY, [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(ORIGIN, DEST, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def run_route_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delay_quantiles_approx(*read_tables(spark, data_dir, "ontime"))


def distinct_tails_per_carrier_approx(ontime: DataFrame, lg_nominal_entries: int = 12) -> DataFrame:
    """Approximate distinct aircraft per carrier and month, with exact row counts.

    A theta sketch is exact while a group holds fewer than 2^lg_nominal_entries
    distinct values and estimates beyond that with a bounded, mergeable sketch.
    Values are prefixed with one character so that an empty tail number counts.
    """
    keyed = ontime.select("unique_carrier", F.month("fl_date").cast("int").alias("month"),
                          F.concat(F.lit("#"), F.col("tail_num")).alias("tail"))
    return keyed.groupBy("unique_carrier", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("tail", lg_nominal_entries)).cast("bigint").alias("n_tails_est"))


def run_distinct_tails_per_carrier_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_tails_per_carrier_approx(*read_tables(spark, data_dir, "ontime"))


# ---------------------------------------------------------------- carrier shares of routes

def carrier_route_share(ontime: DataFrame) -> DataFrame:
    """Each carrier's flights on every directed route and its share of the route's flights.

    Counts are aggregated per (route, carrier) first; the route total is a window
    over those few rows per route, so a busy route is never one task of raw flights.
    """
    per_carrier = ontime.groupBy(ORIGIN, DEST, "unique_carrier").agg(F.count(F.lit(1)).alias("n_flights"))
    route_total = F.sum("n_flights").over(Window.partitionBy(ORIGIN, DEST))
    return per_carrier.select(ORIGIN, DEST, "unique_carrier", "n_flights",
                              ((F.col("n_flights") * 100).cast("double") / route_total).alias("share"))


def run_carrier_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_route_share(*read_tables(spark, data_dir, "ontime"))


CARRIER_ROUTE_SHARE_SQL = """
WITH c AS (
  SELECT origin_airport_id, dest_airport_id, unique_carrier, CAST(count(*) AS BIGINT) AS n_flights
  FROM ontime GROUP BY 1, 2, 3
)
SELECT *, CAST(100 * n_flights AS DOUBLE) / sum(n_flights) OVER (PARTITION BY origin_airport_id, dest_airport_id)
       AS share
FROM c
"""


def carrier_daily_cancellation_spikes(ontime: DataFrame) -> DataFrame:
    """Days on which a carrier cancels more than three times the share of its 28 days before.

    Flights are first counted per carrier and date; the window then runs over those
    rows, and shares are compared as whole numbers, so exactly three times is no spike.
    """
    daily = ontime.groupBy("unique_carrier", "fl_date").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_if(F.col(fl.CANCELLED) > 0.5).alias("n_cancelled"))
    before = Window.partitionBy("unique_carrier").orderBy(F.unix_date("fl_date")).rangeBetween(-28, -1)
    trailing = daily.select("*", F.sum("n_flights").over(before).alias("n"), F.sum("n_cancelled").over(before).alias("c"))
    spikes = trailing.where(F.col("n_cancelled") * F.col("n") > 3 * F.col("c") * F.col("n_flights"))
    return spikes.select("unique_carrier", "fl_date", "n_flights", "n_cancelled",
                         (100 * F.col("n_cancelled") / F.col("n_flights")).alias("pct_cancelled"),
                         (100 * F.col("c") / F.col("n")).alias("pct_cancelled_28d"))


def run_carrier_daily_cancellation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_daily_cancellation_spikes(*read_tables(spark, data_dir, "ontime"))


CARRIER_DAILY_CANCELLATION_SPIKES_SQL = """
WITH d AS (
  SELECT unique_carrier, fl_date, count(*) AS n_flights, count_if(cancelled > 0.5) AS n_cancelled
  FROM ontime GROUP BY unique_carrier, fl_date
), w AS (
  SELECT a.*, sum(b.n_flights) AS n, sum(b.n_cancelled) AS c
  FROM d a JOIN d b ON a.unique_carrier = b.unique_carrier AND b.fl_date BETWEEN a.fl_date - 28 AND a.fl_date - 1
  GROUP BY ALL
)
SELECT unique_carrier, fl_date, CAST(n_flights AS BIGINT) AS n_flights, CAST(n_cancelled AS BIGINT) AS n_cancelled,
       100.0 * n_cancelled / n_flights AS pct_cancelled, CAST(100 * c AS DOUBLE) / n AS pct_cancelled_28d
FROM w WHERE n_cancelled * n > 3 * c * n_flights
"""
