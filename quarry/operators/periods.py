"""Join rows whose periods overlap, without comparing all pairs.

A period lies in one or two cells of the narrowest grid whose cells are at least as long as it. Grids widen eightfold from one to the
next. Two periods that overlap share a cell of the wider of their two grids, so it is enough to look there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of the narrowest grid, and the number of grids: an hour to over 100,000 years, for periods in microseconds.
FINEST, GRIDS = 3_600_000_000, 12
#: The end of a period that has none.
OPEN = 2**62


def _spread(df: DataFrame, start: str, end: str, wider: bool) -> DataFrame:
    """One row for each cell that a period touches in its own grid or, with ``wider``, in every wider one."""
    own = F.least(F.lit(GRIDS - 1), F.greatest(F.lit(0), F.ceil(F.log(8.0, (F.col(end) - F.col(start)) / F.lit(FINEST))))).cast("int")
    grids = F.sequence(own + 1, F.lit(GRIDS - 1)) if wider else F.array(own)
    grids = F.when(own < GRIDS - 1, grids) if wider else grids
    df = df.withColumn("_grid", F.explode(grids))
    return df.withColumn("_cell", F.explode(F.sequence(_cell(F.col(start)), _cell(F.col(end) - 1))))


def _cell(moment: Column) -> Column:
    # The widest grid is one cell, which takes in periods without an end.
    return F.when(F.col("_grid") == GRIDS - 1, F.lit(0)).otherwise(F.floor(moment / (F.lit(FINEST) * F.pow(F.lit(8.0), F.col("_grid"))))).cast("long")


def join_periods(left: DataFrame, right: DataFrame, keys: list[str], left_period: tuple[str, str], right_period: tuple[str, str]) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose periods overlap for longer than a moment, with ``overlap_start`` and ``overlap_end``.

    Periods are whole numbers [start, end), such as microseconds; an end that is NULL is open, and so is that of an overlap of two such periods.
    Periods that end before they have begun, or at once, and those without a start meet none. Apart from the keys, column names must differ.
    """
    def sound(df: DataFrame, start: str, end: str, names: tuple[str, str]) -> DataFrame:
        ended = F.coalesce(F.col(end), F.lit(OPEN))
        return df.withColumns({names[0]: F.col(start), names[1]: ended}).where(F.col(names[0]) < F.col(names[1]))

    left, right = sound(left, *left_period, ("_l0", "_l1")), sound(right, *right_period, ("_r0", "_r1"))
    on = [*keys, "_grid", "_cell"]
    pairs = _spread(left, "_l0", "_l1", False).join(_spread(right, "_r0", "_r1", False), on)
    pairs = pairs.unionByName(_spread(left, "_l0", "_l1", False).join(_spread(right, "_r0", "_r1", True), on))
    pairs = pairs.unionByName(_spread(left, "_l0", "_l1", True).join(_spread(right, "_r0", "_r1", False), on))
    start, end = F.greatest("_l0", "_r0"), F.least("_l1", "_r1")
    met = pairs.where((start < end) & (F.col("_cell") == _cell(start)))  # a pair may share two cells; the overlap begins in one
    return met.withColumns({"overlap_start": start, "overlap_end": F.when(end < OPEN, end)}).drop("_grid", "_cell", "_l0", "_l1", "_r0", "_r1")


def bridge_join(left: DataFrame, bridge: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str],
                left_period: tuple[str, str], bridge_period: tuple[str, str]) -> DataFrame:
    """Many-to-many join through links that hold for a period: each left row meets the right rows linked to it at some time in its own period."""
    return join_periods(left, bridge, left_keys, left_period, bridge_period).join(right, right_keys)
