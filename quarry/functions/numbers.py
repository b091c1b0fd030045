"""Numeric parsing and banding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c, to: str = "double") -> Column:
    """Currency text such as '$1,250.00' to a number: strip '$', ',' and spaces; NULL when
    the rest is not a number."""
    cleaned = F.regexp_replace(_col(c), r"[$, ]", "")
    return cleaned.try_cast(to)


def parse_percent(c) -> Column:
    """'65%' gives 0.65; other text is read as a number as is ('65' gives 65.0, '0.65'
    gives 0.65); anything else is NULL."""
    col = _col(c)
    pct = F.regexp_extract(col, r"^([0-9]+(?:\.[0-9]+)?)%$", 1)
    return F.when(col.rlike(r"^[0-9]+(\.[0-9]+)?%$"), pct.try_cast("double") / 100.0) \
        .otherwise(col.try_cast("double"))


def parse_int_percent(c) -> Column:
    """Text with '%' removed and trimmed, read as an integer; NULL if it is not one."""
    return F.trim(F.regexp_replace(_col(c), "%", "")).try_cast("int")


def band(c, edges: list, labels: list) -> Column:
    """Label of the band holding ``c``: ``labels[i]`` for ``edges[i-1] <= c < edges[i]``,
    the first label below ``edges[0]`` and the last at or above ``edges[-1]``.
    NULL stays NULL."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    col = _col(c)
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels[:-1]):
        expr = expr.when(col < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def row_score(cols, how: str = "sum") -> Column:
    """Sum or mean across columns; any NULL gives NULL."""
    total = None
    for c in cols:
        total = _col(c) if total is None else total + _col(c)
    return total if how == "sum" else total / F.lit(len(cols))


def round_half_away(c, scale: int = 2, to: str = "decimal(18,2)") -> Column:
    """Round halves away from zero (Spark's ``round`` on decimals) and cast."""
    return F.round(_col(c), scale).cast(to)


def exact_ratio(amount: Column, part: Column, whole: Column) -> Column:
    """amount * part / whole in cents, exact before its one rounding, halves away from zero; NULL when ``whole`` is 0.

    All three are decimals of at most two places; they are counted in whole hundredths.
    """
    def cents(c: Column) -> Column:
        return (c.cast("decimal(18,2)") * 100).cast("decimal(18,0)")

    product, base = cents(amount) * cents(part), F.abs(cents(whole))
    # Twice the product plus the base, over twice the base, rounds halves up.
    size = F.call_function("div", F.abs(product) * 2 + base, F.nullif(base * 2, F.lit(0)))
    sign = F.when((product < 0) == (whole < 0), 1).otherwise(-1)
    return (size.cast("decimal(18,0)") * sign / 100).cast("decimal(18,2)")
