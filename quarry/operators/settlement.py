"""Pass amounts on along chains of shares until they rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path

#: Shares below this are beyond a double's precision and end a chain.
NOTHING = 1e-15


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _chained(left: DataFrame, right: DataFrame) -> DataFrame:
    """Links (a, b, share) of ``left`` followed by those of ``right``."""
    return (left.join(right.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("share").alias("next")), "b")
            .groupBy("a", F.col("c").alias("b")).agg(F.sum(F.col("share") * F.col("next")).alias("share")).where(F.col("share") > NOTHING))


def _caught(links: DataFrame, keeps: DataFrame) -> DataFrame:
    """Nodes from which no way leads to one that keeps something. Ways double in length each time, until none finds a new end."""
    passing = links.join(keeps.select("a"), "a", "left_anti").select("a", "b")
    out = passing.join(keeps.select(F.col("a").alias("b")), "b", "left_semi").select("a").distinct()
    inner = _stored(passing.join(keeps.select(F.col("a").alias("b")), "b", "left_anti").distinct(), "ways")
    count = inner.count()
    ways = inner
    while count:
        longer = ways.join(ways.select(F.col("a").alias("b"), F.col("b").alias("c")), "b").select("a", F.col("c").alias("b"))
        ways = _stored(ways.unionByName(longer).distinct(), "ways")
        before, count = count, ways.count()
        if count == before:
            break
    free = out.unionByName(ways.join(out.select(F.col("a").alias("b")), "b", "left_semi").select("a")).distinct()
    return passing.select("a").distinct().join(free, "a", "left_anti")


def settle(flows: DataFrame) -> DataFrame:
    """(node, own, settled): amounts of ``flows`` (source, target, amount > 0) after all have been passed on.

    An amount whose target is its source stays there. Whatever arrives at a node is split as the node's own amounts are; a node
    without any keeps it. Amounts caught in a circle that keeps nothing settle nowhere. Links are joined with themselves, so
    that chains double in length each time and even circles that keep a thousandth take a dozen steps.
    """
    flows = flows.groupBy("source", "target").agg(F.sum("amount").cast("double").alias("amount"))
    own = flows.groupBy(F.col("source").alias("a")).agg(F.sum("amount").alias("own"))
    nodes = flows.select(F.explode(F.array("source", "target")).alias("a")).distinct().join(own, "a", "left")
    stay = flows.where("source = target").select(F.col("source").alias("a"), F.col("amount").alias("kept"))
    nodes = _stored(nodes.join(stay, "a", "left").select("a", F.coalesce("own", F.lit(0.0)).alias("own"),
                    F.when(F.col("own").isNull(), 1.0).otherwise(F.coalesce(F.col("kept") / F.col("own"), F.lit(0.0))).alias("keep")), "nodes")
    links = flows.where("source <> target").join(own.withColumnRenamed("a", "source"), "source")
    links = _stored(links.select(F.col("source").alias("a"), F.col("target").alias("b"), (F.col("amount") / F.col("own")).alias("share")), "links")
    caught = _stored(_caught(links, nodes.where("keep > 0")), "caught")
    links = links.join(caught, "a", "left_anti").join(caught.withColumnRenamed("a", "b"), "b", "left_anti").select("a", "b", "share")
    passed = nodes.select("a", F.col("own").alias("amount"))
    while not links.isEmpty():
        moved = passed.join(links, "a").select(F.col("b").alias("a"), (F.col("amount") * F.col("share")).alias("amount"))
        passed = _stored(passed.unionByName(moved).groupBy("a").agg(F.sum("amount").alias("amount")), "passed")
        links = _stored(_chained(links, links), "links")
    return nodes.join(passed, "a").select(F.col("a").alias("node"), "own", (F.col("amount") * F.col("keep")).alias("settled"))
