"""Tiered matching of free-typed names against a directory, without comparing all pairs.

Tiers, first with a candidate wins: (1) equal keys, (2) a manual override table, (3) the directory
key contains the query key, (4) the query key contains the directory key, (5) the query's first
and last tokens are both whole tokens of the directory key.

Substring tiers cannot be hash-joined on the whole key, so they are blocked on character
n-grams: if ``a`` contains ``b`` then every n-gram of ``b`` is an n-gram of ``a``. Each contained
side is represented by its rarest n-gram (by directory frequency), the containing side is
exploded into all its n-grams, and the exact ``contains`` test runs only on pairs that share the
chosen gram. Keys shorter than ``n`` use their whole text as the gram, and the exploded side also
emits its shorter substrings so those still meet. The token tier joins on the first and last token
together, so that a common first name alone brings nobody together. Every tier is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _grams(key: Column, n: int = GRAM) -> Column:
    """All distinct substrings of ``key`` of length ``n``, or of length 1..n-1 too when
    ``short`` lookups must be served (the containing side)."""
    length = F.length(key)
    sizes = F.sequence(F.lit(1), F.least(F.lit(n), length))
    return F.array_distinct(F.flatten(F.transform(
        sizes, lambda s: F.transform(F.sequence(F.lit(1), length - s + 1),
                                     lambda i: F.substring(key, i, s)))))


def _full_grams(key: Column, n: int = GRAM) -> Column:
    """Distinct substrings of length exactly ``min(n, len(key))``."""
    size = F.least(F.lit(n), F.length(key))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(key) - size + 1),
                                        lambda i: F.substring(key, i, size)))


def _containment_pairs(inner: DataFrame, inner_key: str, outer: DataFrame, outer_key: str,
                       freq: DataFrame) -> DataFrame:
    """Pairs (inner_key, outer_key) with outer_key containing inner_key."""
    inner_grams = inner.select(inner_key, F.explode(_full_grams(F.col(inner_key))).alias("gram"))
    rarest = (inner_grams.join(freq, "gram", "left")
              .groupBy(inner_key)
              .agg(F.min_by("gram", F.struct(F.coalesce("df", F.lit(0)), "gram")).alias("gram")))
    outer_grams = outer.select(outer_key, F.explode(_grams(F.col(outer_key))).alias("gram"))
    pairs = rarest.join(outer_grams, "gram").where(F.col(outer_key).contains(F.col(inner_key)))
    return pairs.select(inner_key, outer_key)


def tiered_match(queries: DataFrame, query_key: str, directory: DataFrame, dir_key: str,
                 dir_label: str, overrides: DataFrame | None = None) -> DataFrame:
    """For each distinct query key: winning tier, the label of the smallest candidate key and
    the number of distinct candidate keys in that tier. No match gives tier NULL and 0.

    ``directory`` holds (dir_key, dir_label); ``overrides`` holds (query_key, dir_key).
    """
    q = queries.select(query_key).where(F.col(query_key).isNotNull()).distinct()
    d = directory.select(dir_key, dir_label).where(F.col(dir_key).isNotNull())
    keys = d.select(dir_key).distinct()
    freq = (keys.select(F.explode(_grams(F.col(dir_key))).alias("gram"))
            .groupBy("gram").agg(F.count(F.lit(1)).alias("df")))

    tiers = [q.join(keys, q[query_key] == keys[dir_key]).select(query_key, dir_key, F.lit(1).alias("tier"))]
    if overrides is not None:
        tiers.append(overrides.select(query_key, dir_key).join(q, query_key, "left_semi")
                     .withColumn("tier", F.lit(2)))
    tiers.append(_containment_pairs(q, query_key, keys, dir_key, freq).withColumn("tier", F.lit(3)))
    q_freq = (q.select(F.explode(_grams(F.col(query_key))).alias("gram"))
              .groupBy("gram").agg(F.count(F.lit(1)).alias("df")))
    tiers.append(_containment_pairs(keys, dir_key, q, query_key, q_freq).withColumn("tier", F.lit(4)))
    ends = q.select(query_key, F.split(query_key, " ").alias("t")).select(
        query_key, F.element_at("t", 1).alias("first"), F.element_at("t", -1).alias("last"))
    tokens = keys.select(dir_key, F.array_distinct(F.split(dir_key, " ")).alias("t"))
    token_pairs = tokens.select(dir_key, "t", F.explode("t").alias("first")).select(dir_key, "first", F.explode("t").alias("last"))
    tiers.append(ends.join(token_pairs, ["first", "last"]).select(query_key, dir_key, F.lit(5).alias("tier")))

    cands = tiers[0]
    for t in tiers[1:]:
        cands = cands.unionByName(t)
    cands = cands.distinct()
    best = cands.groupBy(query_key).agg(F.min("tier").alias("tier"))
    winners = cands.join(best, [query_key, "tier"])
    labels = d.groupBy(dir_key).agg(F.min(dir_label).alias(dir_label))
    summary = (winners.groupBy(query_key, "tier")
               .agg(F.min(dir_key).alias(dir_key), F.countDistinct(dir_key).alias("candidates")))
    summary = summary.join(labels, dir_key, "left")
    return (q.join(summary, query_key, "left")
            .select(query_key, F.col("tier").cast("int").alias("tier"), dir_label,
                    F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates")))
