"""Exact nearest neighbours among binary codes by multi-index hashing.

A code's bits are the signs of a vector. Codes are indexed by each of their segments. A search looks up segments that
differ from the query's own in 0, 1, 2, ... bits, one segment at a time, and ends once no code that it has not met can
be nearer than the k-th one it has. Blocks of the index meet blocks of queries in separate tasks, and the best of each
block are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.llm.words import groups
from quarry.sources.tables import read_table

NEIGHBOURS = 10
#: Codes of the index and queries that meet in one task.
INDEX_BLOCK, QUERY_BLOCK = 1 << 18, 1 << 14


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [None if v is None else np.packbits(np.array(v, float) > 0).tobytes() for v in batch.column("vector").to_pylist()]
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "code": pa.array(codes, pa.binary())})


@cache
def _flips(bits: int, radius: int) -> np.ndarray:
    """All values of ``bits`` bits of which ``radius`` are set."""
    values = np.arange(1 << bits, dtype=np.int64)
    return values[np.bitwise_count(values) == radius]


class CodeIndex:
    """Codes (n, bytes) with their places by the value of each segment, of one byte or two."""

    def __init__(self, codes: np.ndarray):
        wide = len(codes) >= 1 << 12 and codes.shape[1] % 2 == 0
        self.codes, self.bits = codes, 16 if wide else 8
        self.order, self.start = [], []
        for values in self.segments(codes).T:
            self.order.append(np.argsort(values, kind="stable"))
            self.start.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << self.bits))]))

    def segments(self, codes: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(codes).view(np.uint16 if self.bits == 16 else np.uint8).astype(np.int64)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of all codes that are as near as the k-th nearest."""
        own = self.segments(query[None, :])[0]
        met = np.zeros(len(self.codes), bool)
        places, distances = [], np.zeros(0, np.int64)
        for radius in range(self.bits + 1):
            for s, value in enumerate(own):
                looked_up = value ^ _flips(self.bits, radius)
                begin, size = self.start[s][looked_up], self.start[s][looked_up + 1] - self.start[s][looked_up]
                at = np.repeat(begin - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
                new = self.order[s][at]
                new = new[~met[new]]
                met[new] = True
                places.append(new)
                distances = np.concatenate([distances, np.bitwise_count(self.codes[new] ^ query).sum(axis=1, dtype=np.int64)])
                # A code not met differs by more than ``radius`` bits in segments up to this one, by ``radius`` in others.
                covered = radius * len(own) + s + 1
                if len(distances) >= k and np.partition(distances, k - 1)[k - 1] < covered:
                    break
            else:
                continue
            break
        places = np.concatenate(places)
        if len(places) > k:
            near = distances <= np.partition(distances, k - 1)[k - 1]
            places, distances = places[near], distances[near]
        return places, distances


def _nearest(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["i", "q"]):
            ids, asked = table.column("id").to_numpy(), table.column("asked").to_numpy()
            codes = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
            if asked.all() or not asked.any():
                continue
            index, known = CodeIndex(codes[~asked]), ids[~asked]
            for query, code in zip(ids[asked], codes[asked]):
                places, distances = index.search(code, k + 1)  # the query itself may be among them
                best = np.lexsort((known[places], distances))
                best = best[known[places[best]] != query][:k]
                yield pa.RecordBatch.from_pydict({"query": np.full(len(best), query), "id": known[places[best]], "distance": distances[best]})

    return search


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query, rank, id, distance): the k nearest other rows of ``vectors`` (id, vector) for each row of ``queries``.

    Distances are numbers of signs that differ; ties go to the smaller id. Rows with a NULL or empty vector, or of another
    length than most, are left out, and so are repeated ids. Fewer than k other rows give fewer neighbours.
    """
    code = lambda df: df.select(F.col("id").cast("long"), "vector").where("id is not null and size(vector) > 0").mapInArrow(_codes, "id long, code binary")
    index, asked = stored(code(vectors).dropDuplicates(["id"]), "codes"), stored(code(queries).dropDuplicates(["id"]), "queries")
    usual = index.groupBy(F.length("code").alias("bytes")).count().orderBy(F.desc("count"), "bytes").first()
    index, asked = (df.where(F.length("code") == (usual["bytes"] if usual else 0)) for df in (index, asked))
    blocks, parts = -(-index.count() // INDEX_BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1
    # Of rows with one code, those beyond the first k + 1 are nobody's neighbours.
    index = index.withColumn("n", F.expr("row_number() over (partition by code order by id)")).where(F.col("n") <= k + 1).drop("n")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.select("id", "code", F.lit(False).alias("asked"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("i"), all_of(parts).alias("q"))
    asked = asked.select("id", "code", F.lit(True).alias("asked"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("q"), all_of(blocks).alias("i"))
    met = index.unionByName(asked).repartition("i", "q").sortWithinPartitions("i", "q")
    best = met.mapInArrow(_nearest(k), "query long, id long, distance long")
    return best.withColumn("rank", F.expr("row_number() over (partition by query order by distance, id)")).where(F.col("rank") <= k).select("query", "rank", "id", "distance")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all of them."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_codes(vectors, vectors.where("id % 100 = 0"))
