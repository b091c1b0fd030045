"""Mix sources to target shares of words: whole passes over a source, then a subset of documents that fills the rest.

Documents are counted by exact size. For what whole passes leave open, each size gives its share of documents, and
bounded-knapsack dynamic programming fills the last words from those not yet taken. Seeded hashes then choose which
documents of a size are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import row_key, stored
from quarry.llm.words import SPACED, hashed_words, slices
from quarry.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
#: A source is repeated at most this often.
MOST_PASSES = 3
#: Documents of a source and size are chosen by whole ranges of their hashes, and one by one in the last range only.
RANGES = 4096
#: Words left to dynamic programming at most; the share of each size is taken before.
LAST_WORDS = 50_000


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in slices(whole)):
        size = np.diff(hashed_words(batch.column("text"), SPACED).first)
        yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names if c != "text"} | {"size": pa.array(size, pa.int64())})


def targets(sizes: np.ndarray, weights: np.ndarray, most: float = MOST_PASSES) -> np.ndarray:
    """Share the sum of all sizes by weight. What a source would get beyond ``most`` times its size goes to the others."""
    left, out = np.ones(len(sizes), bool), np.zeros(len(sizes))
    total = float(sizes.sum())
    while left.any():
        share = weights * left / weights[left].sum() * (total - out[~left].sum())
        over = left & (share > most * sizes)
        if not over.any():
            out[left] = share[left]
            break
        out[over] = most * sizes[over]
        left &= ~over
    return out


def fill(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come as near to ``budget`` as can be, from below.

    Each size first gives the same share of its documents, short of the budget by a few of the largest ones. The rest
    is a bounded knapsack over the words still open.
    """
    total = int(sizes @ counts)
    if budget >= total:
        return counts.copy()
    taken = (counts * max(0.0, (budget - LAST_WORDS / 2) / total)).astype(np.int64) if total else counts * 0
    # Rounding down leaves up to one document of each size open; large ones are put back in first.
    for k in np.argsort(-sizes, kind="stable"):
        more = min(int(counts[k] - taken[k]), int((budget - sizes @ taken - LAST_WORDS // 2) // sizes[k]) if sizes[k] else 0)
        taken[k] += max(0, more)
    open_words = int(budget - sizes @ taken)
    reached = np.full(open_words + 1, -1, np.int64)  # the size that last led to a sum
    used = np.zeros(open_words + 1, np.int64)
    reached[0] = len(sizes)
    for k in np.flatnonzero((sizes > 0) & (sizes <= open_words) & (counts > taken)):
        if reached[open_words] >= 0:
            break
        free, size = int(counts[k] - taken[k]), int(sizes[k])
        used[:] = 0
        for at in range(size, open_words + 1, size):  # a block of sums at a time: each looks back by one document
            end = min(at + size, open_words + 1)
            now, before = slice(at, end), slice(at - size, end - size)
            new = (reached[now] < 0) & (reached[before] >= 0) & (used[before] < free)
            used[now] = np.where(new, used[before] + 1, 0)
            reached[now] = np.where(new, k, reached[now])
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at > 0:
        taken[reached[at]] += 1
        at -= int(sizes[reached[at]])
    return taken


def _take(group: pd.DataFrame) -> pd.DataFrame:
    """For each size of a source: whole passes over it, and how many documents are taken once more."""
    group = group.sort_values("size", ignore_index=True)
    sizes, counts = group["size"].to_numpy(), group["n"].to_numpy()
    total, target = int(sizes @ counts), round(float(group["target"][0]))
    passes = target // total if total else 0
    return group.assign(passes=passes, more=fill(sizes, counts, target - passes * total) if total else 0)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0, known: DataFrame | None = None) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, source): its size in words, its source's size and target, and
    ``copies``, how often the mix takes the document.

    Sources in the order of their code points, NULL last, have the given weights in turn. Empty and NULL texts have no
    words and are taken as often as their source as a whole. Repeated rows are separate documents, ties between equal
    hashes among them broken by doc_id. Other columns play no part. ``known``: sizes from ``document_sizes``, if at hand.
    """
    sized = known if known is not None else document_sizes(docs)
    columns = [*sized.columns, "source_size", "target"]
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = sized.withColumns({"order": order, "part": F.pmod(F.shiftright(order, 20), F.lit(RANGES)).cast("int")})
    counts = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    sources = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).toPandas()
    sources = pd.concat([sources[sources["source"].notna()].sort_values("source"), sources[sources["source"].isna()]], ignore_index=True)
    own = np.array([weights[i % len(weights)] for i in range(len(sources))])
    sources["target"] = targets(sources["source_size"].to_numpy(np.float64), own) if len(sources) else []
    spark = docs.sparkSession
    goals = spark.createDataFrame([(None if pd.isna(s) else s, int(n), float(t)) for s, n, t in sources.itertuples(index=False)], "source string, source_size long, target double")

    alike = lambda a, b, *keys: [a[k].eqNullSafe(b[k]) for k in keys]
    plan = counts.join(goals, alike(counts, goals, "source")).select(counts["source"], "size", "n", "source_size", "target")
    plan = plan.repartition(min(2 * len(sources) + 1, 10_000), "source")  # by number, since small sources take as long as large ones
    plan = stored(plan.groupBy("source").applyInPandas(_take, plan.schema.simpleString()[7:-1].replace(":", " ") + ", passes long, more long"), "plan")

    # Whole ranges of hashes are taken as long as they fit; the range in which the count runs out is ranked.
    ranges = sized.groupBy("source", "size", "part").agg(F.count("*").alias("here"))
    ranges = ranges.groupBy("source", "size").agg(F.array_sort(F.collect_list(F.struct("part", "here"))).alias("ranges"))  # at most RANGES of them
    cut = plan.join(ranges, alike(plan, ranges, "source", "size")).select(
        plan["source"].alias("s"), plan["size"].alias("z"), "source_size", "target", "passes", F.expr(
            "aggregate(ranges, named_struct('last', -1, 'left', more), (a, r) -> if(a.last < 0 and r.here > a.left, named_struct('last', r.part, 'left', a.left),"
            " if(a.last < 0, named_struct('last', -1, 'left', a.left - r.here), a)))").alias("cut"))
    chosen = sized.join(cut, sized["source"].eqNullSafe(cut["s"]) & (sized["size"] == cut["z"]))
    whole = (F.col("cut.last") < 0) | (F.col("part") < F.col("cut.last"))
    last = chosen.where(F.col("part") == F.col("cut.last")).withColumn("rank", F.expr("row_number() over (partition by source, size order by " + ", ".join(["order", *columns[:-4]]) + ")"))
    return chosen.where("part <> cut.last").select(*columns, (F.col("passes") + whole.cast("long")).alias("copies")).unionByName(
        last.select(*columns, (F.col("passes") + (F.col("rank") <= F.col("cut.left")).cast("long")).alias("copies")))


def document_sizes(docs: DataFrame, keyed: bool = False) -> DataFrame:
    """(doc_id, source, size) of each row: runs of anything but ASCII white space; none in NULL. With its key, if asked."""
    read = docs.select(F.col("doc_id").cast("long"), *[row_key().alias("row_key")] * keyed, F.col("source").cast("string"), "text")
    return stored(read.mapInArrow(_sizes, f"doc_id long, {'row_key long, ' * keyed}source string, size long"), "document-sizes")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns.

    Rows of the same doc_id and text count as one document; a doc_id may be NULL or stand for several texts.
    """
    known = document_sizes(docs, keyed=True).dropDuplicates(["row_key"])
    taken = mix_sources(docs, weights, seed, known).where("copies > 0").select("row_key", "copies")
    taken = taken.select("row_key", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("col")
    return docs.withColumn("row_key", row_key()).dropDuplicates(["row_key"]).join(taken, "row_key").select(*docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
