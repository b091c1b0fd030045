"""Find the nearest vectors by cosine through directed graphs that greedy searches can follow.

Vectors are dealt to shards. In each shard, a vector is linked to those that a search for it meets, except where a link
would lead almost the same way as a shorter one. Every query then walks the graph of each shard with a beam of candidates,
and the nearest over all shards are kept. Scores are exact; a rare neighbour may be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.llm.words import groups
from quarry.sources.tables import read_table

NEIGHBOURS = 5
#: Vectors of a shard, and queries that one task sends through it, on average.
SHARD, QUERIES = 8192, 16_384
#: Links of a vector when pruned (half as many again may gather before that), and how much longer a way round may be than the link it replaces.
LINKS, SLACK = 32, 1.2
#: Candidates kept during the search for a new vector's links, and for a query.
BEAM, QUERY_BEAM = 48, 128
#: Searches that advance together.
TOGETHER = 512


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]).astype(np.float32)


class VectorGraph:
    """A graph over the rows of ``points``, which have length 1 and are all different."""

    def __init__(self, points: np.ndarray, links: int = LINKS, beam: int = BEAM, slack: float = SLACK, seed: int = 1):
        self.points, self.beam, self.slack = points, beam, slack
        n = len(points)
        self.most, self.links = links, np.full((n, links * 3 // 2), -1, np.int32)
        self.entry = int((points @ points.mean(axis=0)).argmax()) if n else 0
        order = np.random.default_rng(seed).permutation(n)
        order = np.concatenate([[self.entry], order[order != self.entry]]) if n else order
        done = 1
        while done < n:  # a batch is linked through the graph of those before it, and is never larger than that
            new = order[done:done + min(done, TOGETHER)]
            self._insert(new)
            done += len(new)
        for a in range(0, n, TOGETHER):  # once more, now that every vector can be met
            self._insert(order[a:a + TOGETHER])

    @classmethod
    def stored(cls, points: np.ndarray, links: np.ndarray, entry: int, beam: int = QUERY_BEAM) -> VectorGraph:
        """A graph built before."""
        graph = cls.__new__(cls)
        graph.points, graph.links, graph.entry, graph.beam = points, links, entry, beam
        return graph

    def _distance(self, to: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Squared distances of each row of ``to`` from its own row of places, infinite where a place is -1."""
        out = np.full(at.shape, np.inf, np.float32)
        row, column = np.nonzero(at >= 0)
        out[row, column] = 2 - 2 * np.einsum("ij,ij->i", self.points[at[row, column]], to[row])
        return out

    def search(self, queries: np.ndarray) -> np.ndarray:
        """For each query the places of the nearest points met, nearest first, -1 where there are no more."""
        rows = np.arange(len(queries))
        met = np.zeros((len(queries), len(self.points)), bool)
        found = np.full((len(queries), self.beam), -1, np.int32)
        found[:, 0] = self.entry
        met[:, self.entry] = True
        near = self._distance(queries, found)
        walked = found < 0
        while True:
            best = np.where(walked, np.inf, near).argmin(axis=1)
            active = np.flatnonzero(~walked[rows, best])
            if not len(active):
                return found
            best = best[active]
            walked[active, best] = True
            at = self.links[found[active, best]]
            fresh = (at >= 0) & ~met[active[:, None], at]
            met[active[:, None], np.where(fresh, at, self.entry)] = True
            at = np.where(fresh, at, -1)
            here = np.concatenate([near[active], self._distance(queries[active], at)], axis=1)
            keep = np.argsort(here, axis=1)[:, :self.beam]
            near[active] = np.take_along_axis(here, keep, 1)
            found[active] = np.take_along_axis(np.concatenate([found[active], at], axis=1), keep, 1)
            walked[active] = np.take_along_axis(np.concatenate([walked[active], at < 0], axis=1), keep, 1)

    def _prune(self, new: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Links for some points: the nearest candidate, and on without those that it lies much nearer to than the point does."""
        own = self.points[new]
        candidates = np.where(candidates == new[:, None], -1, candidates)
        near = self._distance(own, candidates)
        order = np.argsort(near, axis=1)
        candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
        vectors = self.points[candidates]
        out = np.full((len(new), self.links.shape[1]), -1, np.int32)
        rows = np.arange(len(new))
        for k in range(self.most):
            best = near.argmin(axis=1)
            some = np.isfinite(near[rows, best])
            if not some.any():
                break
            out[some, k] = candidates[rows, best][some]
            between = 2 - 2 * np.matmul(vectors, vectors[rows, best][:, :, None])[:, :, 0]
            near[(self.slack ** 2 * between <= near) | (candidates == candidates[rows, best][:, None])] = np.inf
        return out

    def _insert(self, new: np.ndarray) -> None:
        self.links[new] = self._prune(new, np.concatenate([self.search(self.points[new]), self.links[new]], axis=1))
        # Links lead back, too; a point with too many is pruned again.
        to, source = self.links[new].ravel(), np.repeat(new, self.links.shape[1])
        to, source = to[to >= 0], source[to >= 0]
        known = (self.links[to] == source[:, None]).any(axis=1)
        to, source = to[~known], source[~known]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        points, first, more = np.unique(to, return_index=True, return_counts=True)
        for few, many in ((0, 16), (16, 128), (128, len(new))):  # alike in width, so that no row is padded by much
            own = np.flatnonzero((more > few) & (more <= many))
            for part in np.array_split(own, len(own) * min(many, len(new)) // 50_000 + 1):
                if len(part):
                    back = np.full((len(part), more[part].max()), -1, np.int32)
                    row = np.repeat(np.arange(len(part)), more[part])
                    column = np.arange(len(row)) - np.repeat(np.cumsum(more[part]) - more[part], more[part])
                    back[row, column] = source[first[part][row] + column]
                    all_links = np.concatenate([self.links[points[part]], back], axis=1)
                    full = (all_links >= 0).sum(axis=1) > self.links.shape[1]
                    packed = np.take_along_axis(all_links, np.argsort(all_links < 0, axis=1, kind="stable"), 1)[:, :self.links.shape[1]]
                    packed[full] = self._prune(points[part][full], all_links[full])
                    self.links[points[part]] = packed


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, each divided by a power of two, which leaves cosines as they are and lets no square overflow."""
    values = column.combine_chunks()
    rows = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])


def _link(k: int):
    """The graph of each shard, one row a node: a distinct vector with the k smallest ids that have it."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in groups(batches, ["dims", "shard"]):
            ids, first = np.unique(shard["id"].to_numpy(), return_index=True)
            vectors, first, node = np.unique(_matrix(shard["vector"])[first], axis=0, return_index=True, return_inverse=True)
            graph = VectorGraph(_unit(vectors))
            own = np.split(ids[np.argsort(node, kind="stable")], np.cumsum(np.bincount(node))[:-1])
            for a in range(0, len(vectors), 4096):
                part = slice(a, a + 4096)
                n = len(vectors[part])
                yield pa.RecordBatch.from_pydict({
                    "dims": pa.array(np.full(n, vectors.shape[1], np.int32)), "shard": pa.array(np.full(n, shard["shard"][0].as_py(), np.int32)), "node": np.arange(a, a + n, dtype=np.int32),
                    "ids": pa.array([i[:k] for i in own[part]], pa.list_(pa.int64())), "vector": pa.array(list(vectors[part]), pa.list_(pa.float64())),
                    "links": pa.array(list(graph.links[part]), pa.list_(pa.int32())), "entry": np.arange(a, a + n) == graph.entry})

    return build


def _walk(k: int):
    """The k nearest of a shard for each query of a block. Nodes come before queries."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in groups(batches, ["dims", "shard", "block"]):
            asked = np.flatnonzero(cell["node"].is_null().to_numpy())
            if not len(asked) or not asked[-1] + 1 - len(asked):
                continue
            nodes, asked = cell.filter(cell["node"].is_valid()), cell.take(asked)
            vectors, queries = _matrix(nodes["vector"]), _matrix(asked["vector"])
            graph = VectorGraph.stored(_unit(vectors), np.stack(nodes["links"].to_numpy()), int(np.flatnonzero(nodes["entry"].to_numpy())[0]))
            lists, squares = nodes["ids"].combine_chunks(), (vectors * vectors).sum(axis=1)
            for a in range(0, len(queries), TOGETHER):
                own = [i[0] for i in asked["ids"].slice(a, TOGETHER).to_pylist()]
                out = []
                for query, vector, met in zip(own, queries[a:a + TOGETHER], graph.search(_unit(queries[a:a + TOGETHER]))):
                    met = met[met >= 0]
                    scores = (vectors[met] * vector).sum(axis=1) / np.sqrt(squares[met] * (vector * vector).sum())
                    same = lists.take(pa.array(met))
                    ids, scores = same.flatten().to_numpy(), np.repeat(scores, same.value_lengths().to_numpy())
                    best = np.lexsort((ids, -scores))
                    best = best[ids[best] != query][:k]
                    out.append((np.full(len(best), query), ids[best], scores[best]))
                yield pa.RecordBatch.from_pydict(dict(zip(("query", "id", "score"), map(np.concatenate, zip(*out)))))

    return find


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, shard: int = SHARD) -> DataFrame:
    """(query, rank, id, score): about the k nearest other rows of ``vectors`` (id, vector) for each row of ``queries``.

    ``score`` is the cosine in double precision; ties go to the smaller id. Rows that are NULL, zero or hold a component that is NULL or
    not finite take no part, nor do rows without an id. Vectors meet those of their own length only. A row is nobody's neighbour if its id is
    that of the query; of several rows with one id, any single one counts. Fewer than k other rows give fewer neighbours.
    """
    sound = "id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    read = lambda df: df.select(F.col("id").cast("long"), F.col("vector").cast("array<double>").alias("vector")).where(sound).withColumn("dims", F.size("vector"))
    vectors, queries = read(vectors), read(queries).groupBy("id").agg(F.min(F.struct("dims", "vector")).alias("v")).select("id", "v.*")
    queries = stored(queries, "queries")
    shards, blocks = -(-vectors.count() // shard) or 1, -(-queries.count() // QUERIES) or 1
    dealt = lambda n, name: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)
    all_of = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    node = "dims int, shard int, node int, ids array<long>, vector array<double>, links array<int>, entry boolean"
    graph = vectors.select("dims", dealt(shards, "shard"), "id", "vector").repartition(shards, "dims", "shard").sortWithinPartitions("dims", "shard").mapInArrow(_link(k + 1), node)
    graph = stored(graph, "vector-graph").select("*", all_of(blocks, "block"))
    asked = queries.select("dims", F.array("id").alias("ids"), "vector", dealt(blocks, "block"), all_of(shards, "shard"))
    cells = graph.unionByName(asked, allowMissingColumns=True).repartition(shards * blocks, "dims", "shard", "block").sortWithinPartitions("dims", "shard", "block", F.col("node").asc_nulls_last())
    found = cells.mapInArrow(_walk(k), "query long, id long, score double")
    return found.withColumn("rank", F.expr("row_number() over (partition by query order by score desc, id)")).where(F.col("rank") <= k).select("query", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth embedding among all of them."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_vectors(vectors, vectors.where("id % 50 = 0"))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
