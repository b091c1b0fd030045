"""Connected components of an edge table, found by Spark joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder of the shared scratch space and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def row_key() -> Column:
    """A 64-bit key of a document's doc_id and text, either of which may be NULL."""
    return F.xxhash64("doc_id", F.col("doc_id").isNull(), "text")


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b), root being the smallest node of its component.

    Every round points each neighbour of a node at the smallest one around it, first from larger neighbours, then
    from smaller ones, until nothing changes. Rounds grow with the logarithm of the longest path. Groups are only
    ever reduced to a minimum, so a node of any degree is spread over tasks.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        after = stored(small.select("e.a", "e.b").where("a <> b").distinct(), "edges")
        # Stars whose centres are nobody's leaf are final.
        if after.join(after.select(F.col("b").alias("a")), "a", "left_semi").isEmpty() and after.groupBy("a").count().where("count > 1").isEmpty():
            break
        edges = after
    return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
