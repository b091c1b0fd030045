"""Distributed column statistics and two-sample drift tests.

Everything is computed in "long" form, one row per (column, value or bin, side), so one grouped
aggregate serves all columns at once and no column's values are collected to one place. Only
the one-row-per-column results reach the driver, where p-values are evaluated (there is no
scipy; the distribution functions below are standard series).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def long_values(df: DataFrame, columns: list[str], side_col: str | None = None) -> DataFrame:
    """(column, side, value) rows for non-NULL values of ``columns`` (as double)."""
    side = F.col(side_col) if side_col else F.lit("all")
    stacked = df.select(side.alias("side"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("_c"))
    return stacked.select("_c.column", "side", "_c.value").where(F.col("value").isNotNull())


def running_sums(counts: DataFrame, groups: list[str], order: str, sums: list[str]) -> DataFrame:
    """Add ``run_<c>``, the sum of ``c`` over the group's rows up to this one, and ``all_<c>``, that over the whole group.

    ``counts`` has one row per group and ``order`` value. These are prefix sums over range partitions: each partition sums its
    own rows in order, and the totals of the group's earlier partitions (a table of groups x partitions) are added. No task
    holds more than one range partition, however large a group is.
    """
    spark = counts.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, *groups, order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    here = Window.partitionBy(*groups, "_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*groups, "_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    offsets = totals.select(*groups, "_pid",
                            *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}") for c in sums],
                            *[F.sum(f"_t_{c}").over(Window.partitionBy(*groups)).alias(f"all_{c}") for c in sums])
    local = ranged.select("*", *[F.sum(c).over(here).alias(f"_l_{c}") for c in sums])
    return local.join(offsets, [*groups, "_pid"]).select(
        *counts.columns, *[(F.col(f"_l_{c}") + F.col(f"_o_{c}")).alias(f"run_{c}") for c in sums], *[f"all_{c}" for c in sums])


def exact_quantiles(values: DataFrame, probs: list[float]) -> DataFrame:
    """Quantiles with linear interpolation between order statistics, per (column, side).

    Equal values are counted first, so a value that many rows share is one row in the running sums. A value then stands at
    the sorted positions from the count below it up to its own running count.
    """
    counts = values.groupBy("column", "side", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = running_sums(counts, ["column", "side"], "value", ["n"])

    def at(position):
        return F.max(F.when((position >= F.col("run_n") - F.col("n")) & (position < F.col("run_n")), F.col("value")))

    def interpolated(p):
        h = F.lit(float(p)) * (F.col("all_n") - 1)
        return F.struct(F.lit(float(p)).alias("p"), at(F.floor(h)).alias("lo"), at(F.ceil(h)).alias("hi"),
                        F.max(h - F.floor(h)).alias("part"))

    rows = placed.groupBy("column", "side").agg(F.array(*[interpolated(p) for p in probs]).alias("_q"))
    return (rows.select("column", "side", F.inline("_q"))
            .select("column", "side", "p", (F.col("lo") + F.col("part") * (F.col("hi") - F.col("lo"))).alias("q")))


def kolmogorov_sf(x: float) -> float:
    """P(K > x) for the asymptotic Kolmogorov distribution."""
    if x <= 0:
        return 1.0
    if x < 0.2:
        return 1.0
    total = 0.0
    for j in range(1, 200):
        term = (-1) ** (j - 1) * math.exp(-2.0 * j * j * x * x)
        total += term
        if abs(term) < 1e-16:
            break
    return max(0.0, min(1.0, 2.0 * total))


def chi2_sf(x: float, dof: int) -> float:
    """P(X > x) for chi-square with ``dof`` degrees of freedom.

    With h = x / 2 this is Q(dof / 2, h), where Q(1, h) = exp(-h), Q(1/2, h) = erfc(sqrt(h)) and
    Q(a + 1, h) = Q(a, h) + h^a exp(-h) / gamma(a + 1). All terms are positive, so nothing cancels.
    """
    if x <= 0:
        return 1.0
    h = x / 2
    a, q = (0.5, math.erfc(math.sqrt(h))) if dof % 2 else (1.0, math.exp(-h))
    while a < dof / 2:
        q += math.exp(a * math.log(h) - h - math.lgamma(a + 1))
        a += 1
    return min(q, 1.0)


def ks_test(values: DataFrame, side_a: str, side_b: str) -> DataFrame:
    """Two-sample KS statistic per column from running sums of per-value counts."""
    counts = values.groupBy("column", "value").agg(
        F.sum((F.col("side") == side_a).cast("long")).alias("a"),
        F.sum((F.col("side") == side_b).cast("long")).alias("b"))
    gap = F.abs(F.col("run_a") / F.col("all_a") - F.col("run_b") / F.col("all_b"))
    return running_sums(counts, ["column"], "value", ["a", "b"]).groupBy("column").agg(
        F.max(gap).alias("ks_stat"), F.first("all_a").alias("n_a"), F.first("all_b").alias("n_b"))


def js_distance(values: DataFrame, side_a: str, side_b: str, bins: int = 20) -> DataFrame:
    """Jensen-Shannon distance (base 2) per column on shared equal-width bins."""
    rng = values.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(width == 0, F.lit(0)).otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(bins - 1)))
    binned = values.join(F.broadcast(rng), "column").select("column", "side", b.cast("int").alias("bin"))
    counts = binned.groupBy("column", "bin").agg(
        F.sum((F.col("side") == side_a).cast("long")).alias("ca"),
        F.sum((F.col("side") == side_b).cast("long")).alias("cb"))
    tot = Window.partitionBy("column")
    shares = counts.select("column", (F.col("ca") / F.sum("ca").over(tot)).alias("p"),
                           (F.col("cb") / F.sum("cb").over(tot)).alias("q"))
    m = (F.col("p") + F.col("q")) / 2

    def kl(x):
        return F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))

    js = shares.groupBy("column").agg((0.5 * F.sum(kl(F.col("p"))) + 0.5 * F.sum(kl(F.col("q")))).alias("js"))
    return js.select("column", F.sqrt(F.greatest(F.col("js"), F.lit(0.0))).alias("distance"))


def chi2_counts(df: DataFrame, columns: list[str], side_col: str, side_a: str, side_b: str) -> DataFrame:
    """(column, value, count_a, count_b) for categorical columns, NULLs left out."""
    stacked = df.select(F.col(side_col).alias("side"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_c"))
    rows = stacked.select("_c.column", "side", "_c.value").where(F.col("value").isNotNull())
    return rows.groupBy("column", "value").agg(
        F.sum((F.col("side") == side_a).cast("long")).alias("ca"),
        F.sum((F.col("side") == side_b).cast("long")).alias("cb"))


def chi2_statistic(counts: DataFrame) -> DataFrame:
    """(column, chi2, dof): Pearson chi-square of each column's two rows of counts from :func:`chi2_counts`.

    Yates' correction applies when there is one degree of freedom. A column with fewer than two values gives 0 and 0. The terms
    are summed by Spark, so a column may have any number of values.
    """
    totals = counts.groupBy("column").agg(F.sum("ca").alias("na"), F.sum("cb").alias("nb"),
                                          (F.count(F.lit(1)) - 1).cast("int").alias("dof"))
    both = F.col("ca") + F.col("cb")

    def term(observed, row):
        expected = F.col(row) * both / (F.col("na") + F.col("nb"))
        gap = F.abs(F.col(observed) - expected)
        gap = F.when(F.col("dof") == 1, F.greatest(gap - 0.5, F.lit(0.0))).otherwise(gap)
        return F.when(expected > 0, gap * gap / expected).otherwise(0.0)

    chi2 = F.sum(F.when(F.col("dof") > 0, term("ca", "na") + term("cb", "nb")).otherwise(0.0))
    return counts.join(totals, "column").groupBy("column", "dof").agg(chi2.alias("chi2")).select("column", "chi2", "dof")
