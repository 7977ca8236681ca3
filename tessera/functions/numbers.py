"""Number rendering for report text, built from JVM-side string expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TAIL = 1 << 20  # substring length meaning "to the end of the string"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_java_float_text(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add text columns rendering numbers as Java prints a 32-bit float.

    ``columns`` maps each new column to the numeric column it renders.  The value is
    rounded to a float; the digits are the shortest decimal that reads back as the
    same float (of two equally close, the one ending in an even digit), with at
    least one fractional digit.  Magnitudes in [0.001, 10^7) are written plainly,
    others as mantissa, ``E`` and exponent (``1.0E7``, ``5.0E-4``).

    The shortest digits are found by trying 1 to 9 significant digits and keeping
    the first that round-trips, so the result does not depend on the JDK's own
    float printing.  ``%e`` rounds half up; rounding a value a hair below gives the
    other neighbour, and where the two differ the value is an exact tie.  The work
    is split over several projections, written as SQL expressions, so that each
    generated expression stays small and the plan is built in a few calls.
    """
    names, tries = list(columns), range(1, 10)

    def c(name: str, part: str) -> str:
        return f"`__{name}_{part}`"

    def d(n: str) -> str:
        return f"CAST({c(n, 'f')} AS DOUBLE)"

    def up(n: str, p: int) -> str:
        return c(n, f"up{p}")

    def down(n: str, p: int) -> str:
        return c(n, f"down{p}")

    def pick(n: str, p: int) -> str:
        return c(n, f"pick{p}")

    stages = [
        [f"CAST(`{src}` AS FLOAT) AS {c(n, 'f')}" for n, src in columns.items()],
        [x for n in names for p in tries for x in (
            f"format_string('%.{p - 1}e', {d(n)}) AS {up(n, p)}",
            f"format_string('%.{p - 1}e', {d(n)} - abs({d(n)}) * 1e-13D) AS {down(n, p)}")],
        [f"CASE WHEN {up(n, p)} = {down(n, p)} OR substr(substring_index({up(n, p)}, 'e', 1), -1, 1)"
         f" IN ('0', '2', '4', '6', '8') THEN {up(n, p)} ELSE {down(n, p)} END AS {pick(n, p)}"
         for n in names for p in tries],
        ["coalesce(" + ", ".join(f"CASE WHEN CAST({pick(n, p)} AS FLOAT) = {c(n, 'f')} THEN {pick(n, p)} END"
                                 for p in tries) + f") AS {c(n, 'sci')}" for n in names],
        [x for n in names for x in (
            f"coalesce(nullif(regexp_replace(regexp_replace(substring_index({c(n, 'sci')}, 'e', 1), '[-.]', ''),"
            f" '0+$', ''), ''), '0') AS {c(n, 'digits')}",
            f"CAST(substring_index({c(n, 'sci')}, 'e', -1) AS INT) AS {c(n, 'exp')}")],
        [f"{_render_sql(d(n), c(n, 'digits'), c(n, 'exp'))} AS `{n}`" for n in names],
    ]
    out = df
    for exprs in stages:
        out = out.selectExpr("*", *exprs)
    temp = [f"__{n}_{part}" for n in names for part in
            ["f", "sci", "digits", "exp"] + [f"{k}{p}" for k in ("up", "down", "pick") for p in tries]]
    return out.drop(*temp)


def _render_sql(d: str, g: str, e: str) -> str:
    """SQL for the final text from the value ``d``, its significant digits ``g`` and exponent ``e``."""
    plain = (f"CASE WHEN {e} >= 0 THEN concat("
             f"CASE WHEN length({g}) <= {e} + 1 THEN rpad({g}, {e} + 1, '0') ELSE substring({g}, 1, {e} + 1) END, "
             f"'.', CASE WHEN length({g}) <= {e} + 1 THEN '0' ELSE substring({g}, {e} + 2) END) "
             f"ELSE concat('0.', repeat('0', -{e} - 1), {g}) END")
    scientific = (f"concat(substring({g}, 1, 1), '.', CASE WHEN substring({g}, 2) = '' THEN '0' "
                  f"ELSE substring({g}, 2) END, 'E', CAST({e} AS STRING))")
    return (f"CASE WHEN isnan({d}) THEN 'NaN' "
            f"WHEN {d} = CAST('Infinity' AS DOUBLE) THEN 'Infinity' "
            f"WHEN {d} = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' "
            f"WHEN {d} = 0 THEN CASE WHEN CAST({d} AS STRING) LIKE '-%' THEN '-0.0' ELSE '0.0' END "
            f"ELSE concat(CASE WHEN {d} < 0 THEN '-' ELSE '' END, "
            f"CASE WHEN abs({d}) >= 0.001D AND abs({d}) < 10000000D THEN {plain} ELSE {scientific} END) END")


def half_up_1dp(value) -> Column:
    """One decimal, rounding half up from the shortest decimal form of the double (Java ``%.1f``)."""
    return F.format_string("%.1f", _col(value).cast("double"))


def half_even_2dp(value) -> Column:
    """Two decimals, rounded from the exact binary value with ties to even, no digit grouping.

    ``format_number`` with a DecimalFormat pattern rounds the exact binary value;
    ``bround`` would round its shortest decimal form instead.
    """
    return F.call_function("format_number", _col(value).cast("double"), F.lit("#0.00"))
