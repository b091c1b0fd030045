"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Documents with equal shingle sets become one representative with a count of copies.
2. Representatives that share a band of MinHash values meet in a bucket. There, values are compared step by step, and
   a pair is dropped once the posterior probability that it reaches the threshold falls below a tolerance.
3. What is left ties representatives into clusters. Inside each, the similarity of every pair is computed exactly.

Large buckets and clusters are cut into blocks, and each pair of blocks is a task's work; pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components, row_key, stored
from quarry.llm.words import ALNUM, groups, hashed_words, mix, slices
from quarry.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
#: A pair of the threshold's similarity shares no band with a chance of (1 - 0.8**4)**24, 3 in a million.
BANDS, ROWS = 24, 4
#: MinHash values compared before each decision, and the posterior probability below which a pair is dropped.
STEP = 16
TOLERANCE = 1e-6
#: Representatives in one block of a bucket (96 bytes each) and of a cluster (with their shingles).
BUCKET_BLOCK = 8192
CLUSTER_BLOCK = 512

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_ADDENDS = mix(np.arange(1001, 1001 + BANDS * ROWS, dtype=np.uint64))


def shingles(batch: pa.RecordBatch, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where those of each text begin. A shorter text is one run."""
    words = hashed_words(batch.column("text"), ALNUM)
    n = np.diff(words.first)
    counts = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    end = np.repeat(words.first[1:], counts)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < end, padded[at + k], np.uint64(k + 1))
    return mix(out), first


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the shingle set, MinHash values and band keys of each document."""
    for batch in (piece for whole in batches for piece in slices(whole)):
        hashes, first = shingles(batch)
        has = np.flatnonzero(np.diff(first))
        values = np.zeros((batch.num_rows, BANDS * ROWS), np.uint32)
        digest = np.zeros((batch.num_rows, 2), np.uint64)
        if len(has):
            for k in range(BANDS * ROWS):
                values[has, k] = np.minimum.reduceat((hashes * _FACTORS[k] + _ADDENDS[k]) >> np.uint64(32), first[has])
            for i in has:
                own = np.unique(hashes[first[i]:first[i + 1]])
                digest[i] = own.sum(), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum()
        keys = np.zeros((batch.num_rows, BANDS), np.uint64)
        for r in range(ROWS):
            keys = mix(keys + values[:, r::ROWS].astype(np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64))
        bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.view(np.int64).ravel())
        low = pa.FixedSizeBinaryArray.from_buffers(pa.binary(BANDS * ROWS), batch.num_rows, [None, pa.py_buffer((values & 255).astype(np.uint8).tobytes())])
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "d0": digest[:, 0].view(np.int64), "d1": digest[:, 1].view(np.int64),
                                          "has_words": np.diff(first) > 0, "bands": bands, "low": low.cast(pa.binary())})


@cache
def _least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For each number of compared values, the fewest matches with which a pair may still reach the threshold.

    The prior of the similarity is uniform; values cut to a byte also match by chance once in 256 times.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    chance = grid + (1 - grid) / 256
    least = np.zeros(BANDS * ROWS + 1, int)
    for n in range(1, len(least)):
        for m in range(n + 1):
            log = m * np.log(chance) + (n - m) * np.log1p(-chance)
            weight = np.exp(log - log.max())
            if weight[grid >= threshold].sum() >= tolerance * weight.sum():
                least[n] = m
                break
    return least


def may_be_similar(one: np.ndarray, others: np.ndarray, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> np.ndarray:
    """Positions in ``others`` whose MinHash values leave the threshold within reach."""
    least = _least_matches(threshold, tolerance)
    left, matches = np.arange(len(others)), np.zeros(len(others), int)
    for at in range(0, others.shape[1], STEP):
        matches = matches + (others[left, at:at + STEP] == one[at:at + STEP]).sum(axis=1)
        keep = matches >= least[min(at + STEP, others.shape[1])]
        left, matches = left[keep], matches[keep]
        if not len(left):
            break
    return left


def _linked_in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie together what may be similar within a bucket: each row with the first one of its part of the bucket."""
    a, b = [], []
    for table in groups(batches, ["bucket", "i", "j"]):
        ids = table.column("rep").to_numpy()
        low = np.frombuffer(b"".join(table.column("low").to_pylist()), np.uint8).reshape(len(ids), -1)
        left = np.arange(len(ids))
        while len(left) > 1:
            root, todo, left = left[0], [left[0]], left[1:]
            while todo and len(left):
                near = may_be_similar(low[todo.pop()], low[left])
                a += [int(ids[root])] * len(near)
                b += ids[left[near]].tolist()
                todo += left[near].tolist()
                left = np.delete(left, near)
        if len(a) > 50_000:
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
            a, b = [], []
    yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _pair_blocks(rows: DataFrame, block: int, with_itself: bool) -> DataFrame:
    """Give each row to the pairs (i, j) of blocks that its own block belongs to. One block is paired with itself."""
    rows = rows.withColumn("blocks", F.ceil(F.col("size") / block).cast("int")).withColumn("own", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    if not with_itself:
        others = F.when(F.col("blocks") == 1, others).otherwise(F.array_except(others, F.array("own")))
    return rows.withColumn("other", F.explode(others)).withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("blocks", "other")


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in slices(whole)):
        hashes, first = shingles(batch)
        sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names if c != "text"} | {"shingles": pa.array(sets, pa.binary())})


def similar_pairs(sets: list[np.ndarray], threshold: float = THRESHOLD) -> np.ndarray:
    """Matrix of which sets are similar to which, by exact intersections."""
    n = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = np.array([[n[0], x := len(np.intersect1d(*sets, assume_unique=True))], [x, n[1]]])
    else:
        values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Shingles of one document alone take no part in an intersection.
        place = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[column]
        row = np.repeat(np.arange(len(sets)), n)
        order = np.argsort(place, kind="stable")
        place, row = place[order], row[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for at in range(0, int((counts > 1).sum()), 4096):
            a, b = np.searchsorted(place, [at, at + 4096])
            part = np.zeros((len(sets), 4096), np.float32)
            part[row[a:b], place[a:b] - at] = 1
            both += part @ part.T
    union = n[:, None] + n[None, :] - both
    # A quotient of whole numbers that is just the threshold counts.
    found = both >= threshold * union - 1e-6 * np.maximum(union, 1)
    np.fill_diagonal(found, False)
    return found


def _linked_exactly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each row to the other rows of its pair of blocks, copies counted, and ties that join what is similar."""
    for table in groups(batches, ["cluster", "i", "j"]):
        ids, once = np.unique(table.column("rep").to_numpy(), return_index=True)  # repeated rows of a representative are alike
        copies, own = (table.column(c).to_numpy()[once] for c in ("copies", "own"))
        sets = table.column("shingles").take(pa.array(once)).to_pylist()
        found = similar_pairs([np.frombuffer(s, np.uint64) for s in sets])
        if table.column("i")[0] != table.column("j")[0]:
            found &= own[:, None] != own[None, :]
        links = (found @ copies.astype(np.float64)).astype(np.int64)
        a, b = _forest(found, ids)
        yield pa.RecordBatch.from_pydict({"rep": np.concatenate([ids, a]), "links": np.concatenate([links, np.zeros(len(a), np.int64)]),
                                          "tied_to": np.concatenate([ids, b])})


def _forest(found: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One tie from each row to the first row of its part of the group."""
    a, b, left = [], [], np.ones(len(ids), bool)
    for root in range(len(ids)):
        todo = [root] if left[root] else []
        left[root] = False
        while todo:
            near = np.flatnonzero(found[todo.pop()] & left)
            left[near] = False
            todo += near.tolist()
            a += ids[near].tolist()
            b += [ids[root]] * len(near)
    return np.array(a, np.int64), np.array(b, np.int64)


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): ``class_id``, the smallest doc_id that similar documents tie it
    to, ``n_links``, the number of other rows similar to it, and ``copy_of``, the smallest doc_id with the same shingles.

    A text of fewer than five words is one shingle. Texts without words, NULL among them, match nothing and are
    classes of their own. Repeated rows are copies. Other columns play no part.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = stored(texts.mapInArrow(_describe, "doc_id long, d0 long, d1 long, has_words boolean, bands array<long>, low binary"), "described")
    worded = described.where("has_words")
    copies = stored(worded.groupBy("d0", "d1").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "copies")
    reps = worded.withColumnRenamed("doc_id", "rep").join(copies, ["rep", "d0", "d1"], "left_semi").select("rep", "bands", "low")

    keys = reps.select("rep", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = _pair_blocks(keys.join(shared, "bucket"), BUCKET_BLOCK, False).select("bucket", "i", "j", "rep")
    met = met.join(reps.select("rep", "low"), "rep").repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "rep")
    clusters = components(spark, met.mapInArrow(_linked_in_buckets, "a long, b long"))
    clusters = stored(clusters.select(F.col("node").alias("rep"), F.col("root").alias("cluster")), "clusters")

    sized = clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("size")), "cluster").join(copies.select("rep", "copies"), "rep")
    sets = texts.withColumnRenamed("doc_id", "rep").join(sized, "rep").mapInArrow(_shingle_sets, "rep long, cluster long, size long, copies long, shingles binary")
    blocks = _pair_blocks(sets, CLUSTER_BLOCK, True).repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "rep")
    links = stored(blocks.select("cluster", "i", "j", "own", "rep", "copies", "shingles").mapInArrow(_linked_exactly, "rep long, links long, tied_to long"), "links")

    classes = components(spark, links.select(F.col("rep").alias("a"), F.col("tied_to").alias("b")))
    found = (copies.join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
             .join(classes.select(F.col("node").alias("rep"), "root"), "rep", "left"))
    result = described.select("doc_id", "d0", "d1", "has_words").join(
        found.select("d0", "d1", "rep", "copies", "links", "root", F.lit(True).alias("has_words")), ["d0", "d1", "has_words"], "left")
    return result.select("doc_id", F.coalesce("root", "rep", "doc_id").alias("class_id"),
                         F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                         F.coalesce("rep", "doc_id").alias("copy_of"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those similar to a row that stays: of each class, the smallest doc_id, NULL last.

    Rows are told apart by doc_id and text together, so that a doc_id may be NULL or stand for several texts.
    """
    keyed = docs.withColumn("row_key", row_key())
    classes = similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "class_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key"))
    kept = keyed.select("row_key", "doc_id").join(classes, "row_key").groupBy("class_id").agg(first.alias("first")).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document."""
    return similar_documents(read_table(spark, root, "documents"))
