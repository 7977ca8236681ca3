"""Query-string parameters of request URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def query_string(uri) -> Column:
    """The part of a URI after its first '?', or '' when there is none."""
    u = _col(uri)
    return F.when(F.instr(u, "?") > 0, F.substring(u, F.instr(u, "?") + 1, 1 << 30)).otherwise(F.lit(""))


def query_params(uri) -> Column:
    """Array of (name, value) structs, in order, percent-decoded.

    Parameters are split at '&'; each at its first '=', with a missing '=' giving
    the value ''.  Names stay case-sensitive.  Undecodable escapes give null.
    """
    parts = F.split(query_string(uri), "&")

    def to_pair(p: Column) -> Column:
        has_eq = F.instr(p, "=") > 0
        name = F.when(has_eq, F.substring_index(p, "=", 1)).otherwise(p)
        value = F.when(has_eq, F.substring(p, F.instr(p, "=") + 1, 1 << 30)).otherwise(F.lit(""))
        return F.struct(F.try_url_decode(name).alias("name"), F.try_url_decode(value).alias("value"))

    return F.transform(parts, to_pair)


def last_param(params: Column, name: str) -> Column:
    """Value of the last parameter with exactly this name, or null if absent."""
    matching = F.filter(params, lambda p: p.getField("name") == F.lit(name))
    return F.when(F.size(matching) > 0, F.element_at(matching, -1).getField("value"))
