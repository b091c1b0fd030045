"""Remove boilerplate: lines that many sites share, but for the first copy of each.

The spread of a line is its number of distinct sites. HyperLogLog sketches estimate it in one grouping, whose partial
sketches merge; where an estimate lies too near the threshold to tell, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.sources.tables import read_table

#: Sites from which on a line is boilerplate.
SITES = 5
#: Sketches of 2**12 cells err by 1.6 %; six times that is taken as too near to tell.
CELLS_LOG2, MARGIN = 12, 0.1


def lines_of(docs: DataFrame, site: str) -> DataFrame:
    """(row, doc_id, place, site, line) for each line that is not blank; ``line`` is a hash that ignores outer white space."""
    lines = docs.select("row", "doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.posexplode(F.split("text", "\n")).alias("place", "text"))
    return lines.withColumn("text", F.regexp_replace("text", r"^\s+|\s+$", "")).where("text <> ''").select("row", "doc_id", "place", "site", F.xxhash64("text").alias("line"))


def widespread(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """(line, first) of all lines that stand on ``sites`` sites or more, with their first place."""
    first = F.min(F.struct("doc_id", "row", "place")).alias("first")
    # A line that occurs less often than that cannot be on so many sites.
    often = lines.groupBy("line").agg(F.count("*").alias("n"), first).where(F.col("n") >= sites)
    often = stored(often.select("line", "first"), "frequent-lines")
    spread = lines.join(often, "line", "left_semi").groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(CELLS_LOG2))).alias("spread"))
    spread = stored(spread.where(F.col("spread") >= sites * (1 - MARGIN) - 1), "line-spread")
    near = F.col("spread") <= sites * (1 + MARGIN) + 1
    exact = lines.join(spread.where(near), "line", "left_semi").select("line", "site").distinct().groupBy("line").count().where(F.col("count") >= sites)
    return often.join(spread.where(~near).select("line").unionByName(exact.select("line")), "line")


def without_boilerplate(docs: DataFrame, site: str = "source", sites: int = SITES) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, and a column naming the site): n_lines, n_removed and the text left.

    The first copy of a line, by doc_id and place, stays. Blank lines stay, too. NULL texts stay NULL and have no lines;
    a missing site counts as one of its own. Repeated rows are copies on one site. Other columns play no part.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.col(site).alias("site"))
    # The number of a row follows from its content, so that it is the same whenever the table is read.
    docs = docs.withColumn("row", F.xxhash64("doc_id", "site", "text"))
    lines = lines_of(docs, "site")
    found = widespread(lines, sites)
    again = lines.join(found, "line").where(F.struct("doc_id", "row", "place") != F.col("first"))
    removed = again.groupBy("row").agg(F.collect_set("place").alias("removed"))  # at most a text's own lines
    parts = F.split("text", "\n")
    # The one-element array has the text split once, not once for each line.
    rest = F.transform(F.array(parts), lambda p: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(p) - 1), "removed"), lambda i: p[i]), "\n"))[0]
    left = F.when(F.col("removed").isNull(), F.col("text")).otherwise(rest)
    return docs.join(removed, "row", "left").select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.size(parts)).cast("long").alias("n_lines"),
                                                    F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"), left.alias("text"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return without_boilerplate(read_table(spark, root, "documents"))
