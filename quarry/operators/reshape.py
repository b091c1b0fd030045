"""Reshaping: nested arrays to rows, wide month columns to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_members(df: DataFrame, keep: list[str], array_col: str, member_fields: list[str]) -> DataFrame:
    """One row per element of ``array_col`` (an array of structs) with the ``keep`` columns;
    rows whose array is NULL or empty give nothing (``explode``, not ``explode_outer``)."""
    out = df.select(*keep, F.explode(array_col).alias("_m"))
    return out.select(*keep, *[F.col("_m").getField(f).alias(f) for f in member_fields])


def unpivot_months(df: DataFrame, ids: list[str], month_columns: list[str], label: str = "month",
                   value: str = "amount") -> DataFrame:
    """Month columns to (label, value) rows, the column name kept as the label and NULL as 0."""
    long = df.unpivot(ids, month_columns, label, value)
    return long.withColumn(value, F.coalesce(F.col(value), F.lit(0).cast(long.schema[value].dataType)))


def collapse_records(array_col: str, rules: dict[str, str], count: str) -> list[Column]:
    """Columns that make one record of an array of structs, by a rule for each field.

    ``text`` joins the values with ', ', leaving out empty ones; ``first`` takes the first value; ``any`` is true if
    one value is. NULL values never count, and a field without others is NULL. ``count`` names the number of records.
    """
    records = F.filter(F.coalesce(F.col(array_col), F.array()), lambda r: r.isNotNull())

    def collapsed(field: str, rule: str) -> Column:
        values = F.filter(F.transform(records, lambda r: r[field]), lambda v: v.isNotNull())
        if rule == "text":
            value = F.array_join(F.filter(values, lambda v: v != ""), ", ")
        elif rule == "first":
            value = F.get(values, F.lit(0))
        elif rule == "any":
            value = F.array_contains(values, True)
        else:
            raise ValueError(f"unknown rule {rule!r}")
        return F.when(F.size(values) > 0, value).alias(field)

    return [*[collapsed(f, rule) for f, rule in rules.items()], F.size(records).alias(count)]
